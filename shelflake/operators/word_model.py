"""A word embedding model trained on the catalog, for environments without a pretrained encoder.

Each word vector combines a hash vector of the word, its character trigrams and a co-occurrence vector. Co-occurrence
vectors are learned by random indexing (Sahlgren, 2005): each sums the index vectors of the other words in the same
texts, so words used in similar contexts get similar vectors. Rare words are weighted higher than common ones.

Learned values are stored in a fixed number of hash buckets (the hashing trick), so there is no vocabulary cutoff.
An out-of-vocabulary word still gets its hash vector and trigram components.
"""

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelflake.embedders import hash_word_vectors, tokenize_text
from shelflake.functions.titles import build_embedding_text
from shelflake.operators.centres import to_matrix
from shelflake.schema import EMBEDDING_DIMENSIONS

NUM_WORD_BUCKETS = 1 << 17

_COOCCURRENCE_DIMENSIONS = 64
_SPELLING_WEIGHT = 1.0
_COOCCURRENCE_WEIGHT = 0.75
_TEXT_BATCH_SIZE = 10_000


@dataclass(frozen=True, eq=False)
class WordModel:
    """A text embedder backed by learned word statistics.

    ``slots`` holds the sorted ids of the non-empty hash buckets. For each bucket, ``shares`` holds its relative
    document frequency and ``company`` its co-occurrence vector.
    """

    dimensions: int
    slots: np.ndarray
    shares: np.ndarray
    company: np.ndarray

    @property
    def name(self) -> str:
        digest = hashlib.sha256(
            self.slots.tobytes() + self.shares.tobytes() + self.company.tobytes()
        )
        return f"words-{self.dimensions}-{digest.hexdigest()[:12]}"

    def __call__(self, texts: list[str]) -> np.ndarray:
        tokenized_texts = [tokenize_text(text) for text in texts]
        vectors = {
            word: self._vector(word)
            for word in {word for tokens in tokenized_texts for word in tokens}
        }
        return _l2_normalize(
            np.array(
                [sum(vectors[word] for word in tokens) for tokens in tokenized_texts]
            )
        )

    def _vector(self, word: str) -> np.ndarray:
        padded = f"<{word}>"
        trigrams = [
            f" {padded[start : start + 3]}" for start in range(max(len(word), 1))
        ]
        word_vector, *trigram_vectors = hash_word_vectors(
            [word, *trigrams], self.dimensions
        )
        vector = _l2_normalize(word_vector) + _SPELLING_WEIGHT * _l2_normalize(
            sum(trigram_vectors)
        )
        doc_freq = 0.0
        row = np.searchsorted(self.slots, _hash_to_bucket(word))
        if row < len(self.slots) and self.slots[row] == _hash_to_bucket(word):
            vector += _COOCCURRENCE_WEIGHT * _l2_normalize(
                np.resize(self.company[row], self.dimensions)
            )
            doc_freq = self.shares[row]
        return _l2_normalize(vector) * (1 - 0.9 * np.sqrt(doc_freq))


def get_distinct_texts(fact: DataFrame) -> DataFrame:
    """Return every distinct ``embed_text`` across the full product history."""
    titles = fact.select("title", "subtitle").distinct()
    return titles.select(
        build_embedding_text(col("title"), col("subtitle")).alias("embed_text")
    ).distinct()


def train_word_model(
    texts: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> WordModel:
    """Train on ``embed_text`` in one aggregation. The sums are exact, so the result is independent of partitioning."""
    sums = texts.select("embed_text").mapInArrow(
        _compute_cooccurrence_sums, "slot long, texts long, company array<double>"
    )
    cooccurrence = vector_to_array(Summarizer.sum(array_to_vector("company"))).alias(
        "company"
    )
    stats = (
        sums.groupBy("slot")
        .agg(F.sum("texts").alias("texts"), cooccurrence)
        .toArrow()
        .sort_by("slot")
    )
    if not stats.num_rows:
        return WordModel(
            dimensions,
            np.empty(0, np.int64),
            np.empty(0),
            np.empty((0, _COOCCURRENCE_DIMENSIONS)),
        )

    doc_counts = stats["texts"].to_numpy()
    cooccurrence = _l2_normalize(np.rint(to_matrix(stats["company"])))
    # Mean-center the vectors: the most frequent words co-occur with everything, so they carry no signal.
    cooccurrence = _l2_normalize(
        cooccurrence - np.average(cooccurrence, axis=0, weights=doc_counts)
    ).astype(np.float16)
    return WordModel(
        dimensions,
        stats["slot"].to_numpy(),
        np.minimum(doc_counts / texts.count(), 1),
        cooccurrence,
    )


def _compute_cooccurrence_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for texts in batched(
        (text for batch in batches for text in batch["embed_text"].to_pylist()),
        _TEXT_BATCH_SIZE,
    ):
        buckets_per_text = [
            list({_hash_to_bucket(word) for word in tokenize_text(text)})
            for text in texts
        ]
        buckets, inverse = np.unique(
            np.concatenate(buckets_per_text), return_inverse=True
        )
        lengths = np.array([len(text_buckets) for text_buckets in buckets_per_text])
        index_vectors = np.sign(
            hash_word_vectors(list(map(str, buckets)), _COOCCURRENCE_DIMENSIONS)
        ).astype(np.int32)[inverse]
        text_sums = np.add.reduceat(
            index_vectors, np.cumsum(lengths) - lengths, dtype=np.int32
        )
        context_vectors = (np.repeat(text_sums, lengths, axis=0) - index_vectors)[
            np.argsort(inverse)
        ]
        doc_counts = np.bincount(inverse)
        cooccurrence = np.add.reduceat(
            context_vectors, np.cumsum(doc_counts) - doc_counts, dtype=np.float64
        )
        list_array = pa.ListArray.from_arrays(
            np.arange(len(buckets) + 1) * _COOCCURRENCE_DIMENSIONS, cooccurrence.ravel()
        )
        yield pa.record_batch(
            {"slot": buckets, "texts": doc_counts, "company": list_array}
        )


def _hash_to_bucket(word: str) -> int:
    return zlib.crc32(word.encode()) % NUM_WORD_BUCKETS


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64, copy=False)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)
