"""Executor-side tokenization of texts into token ids, using a ``tokenizers`` vocabulary file."""

import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelflake.llm.support.arrays import lengths_to_offsets, concat_ranges
from shelflake.llm.support.documents import require
from shelflake.llm.support.words import split_words

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_CACHED_WORDS = 1 << 21
_CACHED_IDS = 1 << 23
_LETTERS = "".join(filter(str.isalpha, map(chr, (*range(0x80), *range(0xC0, 0x100)))))
_PLAIN_WORD = re.compile(f'([{_LETTERS}]+)([.,!?;:)"#$%&*]{{0,4}})')
_SAMPLE_TEXT = f"  It's a Sample,\twith\n\nodd   spacing.\r\n Café: 12.5% (more); why? so! {_LETTERS}; "


def resolve_tokenizer_path(
    name: str = DEFAULT_VOCABULARY, directory: str | None = None
) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    require(
        bool(directory), "Name the folder of the tokenizer files, or set TOKENIZER_DIR"
    )
    return os.path.join(directory, name)


class SharedTokenizer:
    """A tokenizer that is broadcast to executors, so its file only needs to exist on the driver."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.id_count = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text counts of non-null texts, appending ``end_id`` to each if set."""
        # Python workers reuse broadcast values across tasks, so an encoder stored there keeps its word cache.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = _CachingEncoder(state["definition"])
        ids, counts = state["encoder"].encode(texts)
        return (
            (ids, counts)
            if end_id is None
            else (np.insert(ids, np.cumsum(counts), end_id), counts + 1)
        )


class _CachingEncoder:
    """Encodes and caches individual words, provided a sample text shows that the tokenizer ignores whitespace.

    The library spends most of its time on normalization and pre-tokenization. For words of Latin letters, both can
    be done per character, so these words are mapped through a translation table and passed directly to the model.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = {ord(letter): self._spelling(letter) for letter in _LETTERS}
        self._endings: dict[str, list[int]] = {}
        self._forget()
        sample = pa.array([_SAMPLE_TEXT])
        self._goes_by_word = np.array_equal(
            self._by_word(sample)[0], self._by_text(sample)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._by_word(texts) if self._goes_by_word else self._by_text(texts)

    def _spelling(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )

    def _forget(self) -> None:
        self._slots = np.zeros(
            _CACHED_WORDS,
            [("hash", np.uint64), ("start", np.int32), ("count", np.int32)],
        )
        self._ids = np.empty(_CACHED_IDS, np.uint32)
        self._used = 0

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten(self._library_ids(texts.to_pylist()))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used >= _CACHED_IDS:
            self._forget()
        words = split_words(texts)
        hashes = words.hashes()
        slots = (hashes & (_CACHED_WORDS - 1)).view(np.int64)
        entries = self._slots.take(slots)

        cache_misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse_indices = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        unique_misses = cache_misses[first_indices]
        data = words.data.tobytes()
        spans = zip(
            words.starts[unique_misses].tolist(), words.ends[unique_misses].tolist()
        )
        new_entries = self._learn(
            [data[start:end].decode() for start, end in spans], hashes[unique_misses]
        )
        self._slots[slots[unique_misses]], entries[cache_misses] = (
            new_entries,
            new_entries[inverse_indices],
        )

        ids = self._ids.take(concat_ranges(entries["start"], entries["count"]))
        return ids, np.diff(lengths_to_offsets(entries["count"])[words.bounds])

    def _learn(self, words: list[str], hashes: np.ndarray) -> np.ndarray:
        matches = list(map(_PLAIN_WORD.fullmatch, words))
        fallback_ids = iter(
            self._library_ids(
                [word for word, match in zip(words, matches) if not match]
            )
        )
        tokenize = self._tokenizer.model.tokenize

        def encode_plain_word(letters: str, suffix: str) -> list[int]:
            if suffix not in self._endings:
                (self._endings[suffix],) = self._library_ids([suffix])
            return [
                token.id for token in tokenize(letters.translate(self._spellings))
            ] + self._endings[suffix]

        ids, counts = _flatten(
            [
                encode_plain_word(*match.groups()) if match else next(fallback_ids)
                for match in matches
            ]
        )
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = ids
        return np.rec.fromarrays(
            [hashes, start + lengths_to_offsets(counts)[:-1], counts], self._slots.dtype
        )

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _flatten(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
        map(len, id_lists), np.int64
    )
