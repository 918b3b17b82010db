"""Embedders: picklable callables that map a list of texts to one vector per text.

Clients for hosted models use the same interface. Spark distributes the texts across tasks. Vectors from different
models are not comparable, so an embedder that supports multiple models identifies the one in use by its ``name``.
"""

import hashlib
import re
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np

from shelflake.errors import EmbedderError
from shelflake.schema import EMBEDDING_DIMENSIONS

Embedder = Callable[[list[str]], Sequence[Sequence[float]] | np.ndarray]

_TOKEN = re.compile(r"\w+|[^\w\s]")


def tokenize_text(text: str) -> list[str]:
    """Split text into case-folded word and punctuation tokens. Blank text yields a single empty token."""
    return _TOKEN.findall(text.casefold()) or [""]


def hash_word_vectors(words: Sequence[str], dimensions: int) -> np.ndarray:
    """Derive a vector from each word's hash. Vectors of different words are nearly orthogonal."""
    digests = b"".join(
        hashlib.shake_128(word.encode()).digest(dimensions) for word in words
    )
    return np.frombuffer(digests, np.uint8).reshape(len(words), dimensions) - 127.5


def hash_words(texts: list[str]) -> np.ndarray:
    """Embed texts by averaging hashed word vectors. This offline default captures lexical, not semantic, similarity."""
    vectors = np.array(
        [
            hash_word_vectors(tokenize_text(text), EMBEDDING_DIMENSIONS).mean(axis=0)
            for text in texts
        ]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class SentenceEncoder:
    """A pretrained transformer: ``model.onnx`` and ``tokenizer.json`` in a folder that every executor has.

    The vector of a text is the mean of its token vectors. A text longer than the model's ``max_tokens`` is
    read in several windows, so none of it is lost.
    """

    folder: str
    max_tokens: int = 256
    windows_per_run: int = 32

    def __call__(self, texts: list[str]) -> np.ndarray:
        tokenizer, _ = self._runtime
        encodings = enumerate(map(tokenizer.encode, texts))
        text_indices, windows = zip(
            *(
                (i, window.ids)
                for i, encoding in encodings
                for window in (encoding, *encoding.overflowing)
            )
        )
        offsets = range(0, len(windows), self.windows_per_run)
        window_sums = np.concatenate(
            [
                self._token_sums(windows[start : start + self.windows_per_run])
                for start in offsets
            ]
        )
        vectors = np.zeros((len(texts), window_sums.shape[1]))
        np.add.at(vectors, list(text_indices), window_sums)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    @property
    def name(self) -> str:
        return f"encoder:{self.folder.rstrip('/')}"

    def __getstate__(self) -> dict:
        """Exclude the loaded model, which cannot be pickled. Each task loads its own copy."""
        return asdict(self)

    @cached_property
    def _runtime(self) -> tuple:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.folder}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.max_tokens)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return tokenizer, onnxruntime.InferenceSession(
            f"{self.folder}/model.onnx", options
        )

    def _token_sums(self, windows: Sequence[list[int]]) -> np.ndarray:
        _, model = self._runtime
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(lengths.max()) < lengths[:, None]
        input_ids = np.zeros(mask.shape, np.int64)
        input_ids[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        token_vectors = model.run(
            None, {spec.name: inputs[spec.name] for spec in model.get_inputs()}
        )[0]
        return token_vectors.sum(axis=1, where=mask[:, :, None], dtype=np.float64)


@dataclass(frozen=True)
class EmbeddingService:
    """Embedder wrapper with batching and retries. ``max_concurrency`` limits how many tasks call it at once."""

    embedder: Embedder = hash_words
    texts_per_call: int = 100
    attempts: int = 3
    first_wait_seconds: float = 1.0
    max_concurrency: int | None = None

    @property
    def model(self) -> str:
        """Return the model tag: the embedder's ``name`` if present, else its qualified function or class name."""
        func_or_class = (
            self.embedder
            if hasattr(self.embedder, "__qualname__")
            else type(self.embedder)
        )
        return getattr(
            self.embedder,
            "name",
            f"{func_or_class.__module__}:{func_or_class.__qualname__}",
        )

    def embed(self, texts: list[str]) -> np.ndarray:
        offsets = range(0, len(texts), self.texts_per_call)
        return np.concatenate(
            [
                self._checked_call(texts[start : start + self.texts_per_call])
                for start in offsets
            ]
        )

    def _checked_call(self, texts: list[str]) -> np.ndarray:
        """Embed a batch and validate it. Vectors match texts by position, so a missing one would misalign them."""
        response = self._patient_call(texts)
        if len(response) != len(texts):
            raise EmbedderError(
                f"The embedder returned {len(response)} vectors for {len(texts)} texts"
            )
        vectors = np.asarray(response, dtype=np.float64)
        if vectors.ndim != 2 or not np.isfinite(vectors).all():
            raise EmbedderError(
                "The embedder must return equally long vectors of finite numbers"
            )
        return vectors

    def _patient_call(self, texts: list[str]) -> Sequence[Sequence[float]]:
        for attempt in range(self.attempts - 1):
            try:
                return self.embedder(texts)
            except Exception:
                time.sleep(self.first_wait_seconds * 2**attempt)
        try:
            return self.embedder(texts)
        except Exception as error:
            raise EmbedderError(f"The embedder failed {self.attempts} times") from error
