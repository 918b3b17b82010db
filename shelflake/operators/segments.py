"""Style segmentation using k-means clustering of normalized product embeddings."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, max_by

from shelflake.functions.vectors import distance
from shelflake.operators.centres import compute_centroids, to_matrix, assign_clusters
from shelflake.operators.search import normalize_embeddings
from shelflake.scaling import collect_if_small
from shelflake.schema import EMBEDDING_DIMENSIONS
from shelflake.sources.files import create_empty_df
from shelflake.workspace import materialize

CENTROIDS_SCHEMA = "segment int, centre array<double>"


def fit_segments(
    embeddings: DataFrame,
    count: int = 12,
    seed: int = 1,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> tuple[DataFrame, DataFrame]:
    """Return each id's ``segment`` and ``distance`` to that segment's mean, and the table of those means.

    Duplicate vectors become one weighted point. With at most ``count`` distinct vectors, each is its own segment.
    """
    spark = embeddings.sparkSession
    vectors = normalize_embeddings(embeddings.select("id", "embedding"), dimensions)
    points = materialize(
        vectors.groupBy("vector").agg(F.count("*").cast("double").alias("weight"))
    )
    collected_points = collect_if_small(points, count)
    if collected_points is None:
        centroids, means = _fit_kmeans(points, count, seed)
    elif collected_points.num_rows:
        centroids = means = np.unique(to_matrix(collected_points["vector"]), axis=0)
    else:
        return create_empty_df(
            spark, "id string, segment int, distance double"
        ), create_empty_df(spark, CENTROIDS_SCHEMA)
    return _assign_to_centroids(vectors, centroids, means), spark.createDataFrame(
        list(enumerate(means.tolist())), CENTROIDS_SCHEMA
    )


def assign_segments(embeddings: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign new products to previously fitted segments."""
    means = to_matrix(centroids.toArrow().sort_by("segment")["centre"])
    return _assign_to_centroids(
        normalize_embeddings(embeddings.select("id", "embedding"), means.shape[1]),
        means,
        means,
    )


def _fit_kmeans(
    points: DataFrame, count: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit k-means and return the centroids of non-empty clusters, along with the means of those clusters."""
    kmeans = KMeans(k=count, weightCol="weight", maxIter=100, tol=1e-3, seed=seed)
    centroids = np.array(
        kmeans.fit(
            points.withColumn("features", array_to_vector("vector"))
        ).clusterCenters()
    )
    return fill_empty_clusters(points, centroids, count)


def fill_empty_clusters(
    points: DataFrame, centroids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """If k-means yields fewer than ``count`` clusters, seed each new one with the point farthest from its mean."""
    means = compute_centroids(assign_clusters(points, centroids))
    for _ in range(count):
        if len(means) == count:
            break
        outlier = (
            assign_clusters(points, means)
            .agg(max_by("vector", _distance_to_cluster_mean(means)))
            .first()[0]
        )
        centroids = np.vstack([means, outlier])
        means = compute_centroids(assign_clusters(points, centroids))
    return centroids if len(centroids) == len(means) else means, means


def _assign_to_centroids(
    vectors: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    assigned = assign_clusters(vectors, centroids)
    return assigned.select(
        "id",
        col("cell").alias("segment"),
        _distance_to_cluster_mean(means).alias("distance"),
    )


def _distance_to_cluster_mean(means: np.ndarray) -> Column:
    means_array = from_json(lit(str(means.tolist())), "array<array<double>>")
    return distance(col("vector"), means_array[col("cell")])
