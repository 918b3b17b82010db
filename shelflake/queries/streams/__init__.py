"""Streaming queries, each run until it has processed all available files of its input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelflake.lakehouse import Lakehouse
from shelflake.operators.targets import CrawlConfig
from shelflake.queries.shared import select_flattened, create_lakehouse_with_embeddings
from shelflake.schema import PRICE_FIELDS
from shelflake.sources.tables import Tables
from shelflake.streaming import crawl, embedding, fact, listings


def stream_fact_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally rebuild the fact table as CSV drops arrive."""
    fact_df = fact.ingest_drops(
        Lakehouse.scratch(spark), Tables(spark, sf_dir).stream("lake_objects")
    )
    return fact_df.select("dwid", "brand", "id", "title", *PRICE_FIELDS)


def stream_tile_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the records extracted from tile listings as responses arrive."""
    tables = Tables(spark, sf_dir)
    responses = tables.stream("responses", spread=True)
    tiles = crawl.extract_tiles(
        Lakehouse.scratch(spark), CrawlConfig.read(tables), responses
    )
    return select_flattened(
        tiles,
        "brand",
        "crawl_date",
        "category",
        "card_pos",
        "id",
        "title",
        "url",
        *PRICE_FIELDS,
        "sizes"
    )


def stream_clean_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and deduplicate incoming listings to one priced row per product and day."""
    tables = Tables(spark, sf_dir)
    return listings.clean_new_listings(
        Lakehouse.scratch(spark),
        tables.read("storefronts"),
        tables.stream("raw_listings"),
    )


def stream_catalog_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each product's latest state as listings arrive."""
    return listings.track_latest_products(
        Lakehouse.scratch(spark), Tables(spark, sf_dir).stream("raw_listings")
    )


def stream_quality_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running counts of data quality violations per drop as listings arrive."""
    return listings.count_quality_violations(
        Lakehouse.scratch(spark),
        Tables(spark, sf_dir).stream("raw_listings", spread=True),
    )


def stream_price_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log every sale price change as snapshots are published."""
    return fact.log_price_changes(
        Lakehouse.scratch(spark), Tables(spark, sf_dir).stream("fact_products")
    )


def stream_fetch_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count fetches, errors and blocked requests per brand in ten-minute windows."""
    return crawl.monitor_fetches(
        Lakehouse.scratch(spark), Tables(spark, sf_dir).stream("responses")
    )


def stream_embed_new_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embed each new product id when it first appears in a snapshot, and return the new embeddings."""
    snapshots = Tables(spark, sf_dir).stream("fact_products")
    new_embeddings = embedding.embed_new_products(
        create_lakehouse_with_embeddings(spark, sf_dir), snapshots
    ).filter(col("writes") > 0)
    return new_embeddings.select(
        "id", col("source_dwid").alias("first_dwid"), "embed_text", "embedding"
    )


def stream_embedding_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge staged vectors as they arrive, and return the embedding table with the write count per id."""
    embeddings = embedding.apply_staged_embeddings(
        create_lakehouse_with_embeddings(spark, sf_dir),
        Tables(spark, sf_dir).stream("staged_vectors"),
    )
    return embeddings.select("id", "embedding", "last_updated", "writes")
