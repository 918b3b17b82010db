"""Embedding-based semantic search, similar product recommendations and competitor matching."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from shelflake.functions.vectors import is_usable, l2_normalize
from shelflake.operators.history import get_latest_snapshots
from shelflake.operators.neighbours import (
    NeighbourSearch,
    make_inequality_filter,
    pairwise_equal,
)
from shelflake.operators.pricing import has_valid_price
from shelflake.scaling import top_n_per_group
from shelflake.schema import EMBEDDING_DIMENSIONS, PRODUCT_KEY
from shelflake.workspace import materialize

BLOCK_ROWS = NeighbourSearch.block_rows


def normalize_embeddings(
    df: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Keep rows with a valid ``embedding`` and replace that column with its L2-normalized ``vector``."""
    embedding = col("embedding")
    valid_df = df.filter(is_usable(embedding, dimensions))
    return valid_df.withColumn("vector", l2_normalize(embedding)).drop("embedding")


def semantic_search(
    searches: DataFrame,
    fact: DataFrame,
    embeddings: DataFrame,
    top_k: int = 10,
    block_rows: int = BLOCK_ROWS,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Return each search's exact nearest neighbours among the current products that match all of its filters."""
    products = _get_current_product_vectors(fact, embeddings, dimensions)
    return find_nearest_products(
        normalize_embeddings(searches, dimensions), products, top_k, block_rows
    )


def find_nearest_products(
    searches: DataFrame, products: DataFrame, top_k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the ``top_k`` products that match each search's filters, ranked by ``vector`` dot product."""
    queries = searches.select(
        struct("search_id").alias("probe"), "vector", "brand", "gender", "max_price"
    )
    candidates = products.select(
        struct(*PRODUCT_KEY).alias("member"), "vector", "brand", "gender", "price_sale"
    )
    hits = NeighbourSearch(top_k, _matches_filters, block_rows).exact(
        queries, candidates
    )
    return hits.select("probe.search_id", "place", "member.*", "score")


def find_similar_products(
    embeddings: DataFrame,
    top_k: int = 5,
    recall: float = 0.95,
    block_rows: int = BLOCK_ROWS,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Return the ``top_k`` approximate nearest neighbours of each id, excluding the id itself.

    Ties are broken by lowest id, so only ``top_k + 1`` ids per distinct vector can be returned as neighbours.
    Excluding the rest from the index does not change the results and keeps duplicates from skewing one cell.
    """
    vectors = materialize(
        normalize_embeddings(embeddings.select("id", "embedding"), dimensions)
    )
    candidates = _limit_duplicate_vectors(vectors, top_k + 1).withColumn(
        "member", struct("id")
    )
    queries = vectors.withColumn("probe", struct("id"))
    hits = NeighbourSearch(top_k, make_inequality_filter("id"), block_rows).approximate(
        queries, candidates, recall, "id"
    )
    return hits.select(
        "probe.id", "place", col("member.id").alias("neighbour_id"), "score"
    )


def compare_competitor_prices(
    fact: DataFrame,
    embeddings: DataFrame,
    recall: float = 0.95,
    block_rows: int = BLOCK_ROWS,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Match each current, priced product to its nearest neighbour with a different brand and id, and compare prices.

    Indexing two products per brand and vector is enough, as at least one has a different id from the query.
    """
    offers = _get_current_product_vectors(fact, embeddings, dimensions).filter(
        has_valid_price()
    )
    offers = materialize(
        offers.select(
            struct(*PRODUCT_KEY, "price_sale").alias("offer"), *PRODUCT_KEY, "vector"
        )
    )
    candidates = _limit_duplicate_vectors(offers, 2, "brand").withColumnRenamed(
        "offer", "member"
    )
    has_multiple_brands = offers.agg(F.min("brand") != F.max("brand")).scalar()
    queries = offers.filter(has_multiple_brands).withColumnRenamed("offer", "probe")
    hits = NeighbourSearch(
        1, make_inequality_filter(*PRODUCT_KEY), block_rows
    ).approximate(queries, candidates, recall, "brand")
    return hits.select(
        "probe.*",
        col("member.brand").alias("rival_brand"),
        col("member.id").alias("rival_id"),
        col("member.price_sale").alias("rival_price"),
        "score",
        (col("probe.price_sale") / col("member.price_sale")).alias("price_ratio"),
    )


def _limit_duplicate_vectors(df: DataFrame, limit: int, *group_cols: str) -> DataFrame:
    """Keep the ``limit`` lowest ids per vector and group. Sorting by hash first avoids most vector comparisons."""
    hashed = df.withColumn("hash", xxhash64("vector"))
    return top_n_per_group(
        hashed, ["hash", *group_cols, "vector"], ["id"], limit
    ).select(df.columns)


def _get_current_product_vectors(
    fact: DataFrame, embeddings: DataFrame, dimensions: int
) -> DataFrame:
    return normalize_embeddings(
        get_latest_snapshots(fact).join(embeddings.select("id", "embedding"), "id"),
        dimensions,
    )


def _matches_filters(searches: pa.Table, products: pa.Table) -> np.ndarray:
    def is_unset(name: str) -> np.ndarray:
        return searches[name].is_null().to_numpy()[:, None]

    genders = products["gender"].combine_chunks()
    search_indices, gender_indices = np.nonzero(
        pairwise_equal(searches["gender"], pc.list_flatten(genders))
    )
    has_gender = np.zeros((searches.num_rows, products.num_rows), bool)
    has_gender[
        search_indices, pc.list_parent_indices(genders).to_numpy()[gender_indices]
    ] = True

    price = products["price_sale"].to_numpy()
    in_price_range = (price > 0) & (price <= searches["max_price"].to_numpy()[:, None])
    has_brand = pairwise_equal(searches["brand"], products["brand"])
    return (
        (is_unset("brand") | has_brand)
        & (is_unset("gender") | has_gender)
        & (is_unset("max_price") | in_price_range)
    )
