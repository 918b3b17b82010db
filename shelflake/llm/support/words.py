"""Vectorized word splitting that represents words as byte offsets, to avoid creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelflake.llm.support.arrays import lengths_to_parent_indices, concat_ranges
from shelflake.llm.support.hashing import hash_spans, window_hashes

WHITE_SPACE = " \t\n\v\f\r"

# (UTF-8 prefix, bytes per character) for Latin-1 symbols, general punctuation and CJK punctuation.
_WIDE_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))


@dataclass(frozen=True)
class WordSpans:
    """Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` contains the words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return lengths_to_parent_indices(self.counts())

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of ``window_size`` words within each text, and the n-gram count per text."""
        counts = np.maximum(self.counts() - window_size + 1, 0)
        return (
            window_hashes(self.hashes(), window_size)[
                concat_ranges(self.bounds[:-1], counts)
            ],
            counts,
        )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts, each followed by a space, and their start offsets."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace without normalizing the words."""
    data, offsets = to_utf8_buffer(texts)
    return _runs(data, offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r"))


def split_terms(texts: pa.Array) -> WordSpans:
    """Split texts on whitespace and punctuation into lowercase terms."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    is_word_byte = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    for prefix, width in _WIDE_PUNCTUATION:
        positions = np.flatnonzero(data == prefix[0])
        positions = positions[data[positions + len(prefix) - 1] == prefix[-1]]
        is_word_byte[positions[:, None] + np.arange(width)] = False
    return _runs(data, offsets, is_word_byte)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _runs(data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray) -> WordSpans:
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))
