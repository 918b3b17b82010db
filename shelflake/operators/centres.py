"""Centroid-based clustering of unit vectors, used by the search index and style segments."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructField, StructType

# Maximum number of scores that a task holds in memory at once.
MAX_SCORES_PER_BATCH = 1 << 20


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def assign_clusters(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add a ``cell`` column with the index of the centroid nearest to each ``vector``."""
    broadcast_centroids = df.sparkSession.sparkContext.broadcast(centroids)
    chunk_size = max(1, MAX_SCORES_PER_BATCH // len(centroids))

    def add_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, batch.num_rows, chunk_size)
        ):
            nearest = remoteness(
                to_matrix(chunk["vector"]), broadcast_centroids.value
            ).argmin(axis=1)
            yield chunk.append_column("cell", pa.array(nearest, pa.int32()))

    return df.mapInArrow(
        add_cell, StructType([*df.schema, StructField("cell", IntegerType())])
    )


def remoteness(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return, for each vector, scores that rank the centroids in the same order as Euclidean distance."""
    return np.einsum("ij,ij->i", centroids, centroids) / 2 - vectors @ centroids.T


def compute_centroids(df: DataFrame) -> np.ndarray:
    """Compute the mean vector of each non-empty ``cell``, weighted by ``weight`` and sorted by cell."""
    mean = vector_to_array(Summarizer.mean(array_to_vector("vector"), col("weight")))
    return to_matrix(
        df.groupBy("cell").agg(mean.alias("mean")).toArrow().sort_by("cell")["mean"]
    )
