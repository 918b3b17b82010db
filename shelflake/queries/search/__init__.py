"""Queries for vector search and clustering over product embeddings."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.lakehouse import Lakehouse
from shelflake.operators import search
from shelflake.plans.serving import segment_products
from shelflake.plans.text_search import index_catalog, train_text_model, search_catalog
from shelflake.sources.tables import Tables


def semantic_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten nearest current products that match each search's filters."""
    read = Tables(spark, sf_dir).read
    return search.semantic_search(
        read("search_requests"), read("fact_products"), read("product_embeddings")
    )


def search_by_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a word model, index the current catalog with it, and run each search on its query text."""
    read = Tables(spark, sf_dir).read
    lakehouse = Lakehouse.scratch(spark)
    train_text_model(lakehouse, read("fact_products"))
    index_catalog(lakehouse, read("fact_products"))
    return search_catalog(
        lakehouse, read("fact_products"), read("search_requests")
    ).drop("title")


def similar_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return five similar product ids for every valid embedding."""
    return search.find_similar_products(
        Tables(spark, sf_dir).read("product_embeddings")
    )


def rival_price_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each current product to its nearest neighbour from another brand, and compare their prices."""
    read = Tables(spark, sf_dir).read
    return search.compare_competitor_prices(
        read("fact_products"), read("product_embeddings")
    )


def product_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the embedded products into twelve style segments, and store the centroids."""
    return segment_products(
        Lakehouse.scratch(spark), Tables(spark, sf_dir).read("product_embeddings")
    )
