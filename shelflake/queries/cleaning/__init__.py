"""Queries that land, clean and publish raw listings. Results are read back from the job outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelflake.lakehouse import Lakehouse
from shelflake.plans.cleaning import clean_drops, clean_lake
from shelflake.plans.extraction import land_listings
from shelflake.plans.publish import publish_catalog
from shelflake.profiles import FEED, GRID, TILE, is_profile
from shelflake.queries.shared import (
    DESCRIPTION_COLUMNS,
    select_flattened,
    create_lakehouse_with_embeddings,
    restore_column_types,
    with_category_and_sizes,
)
from shelflake.schema import DROP_KEY, PRICE_FIELDS, RECORD_FIELDS
from shelflake.sources.tables import Tables


def raw_zone_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land all raw listings as CSV and read them back in a lossless round trip."""
    lakehouse = Lakehouse.scratch(spark)
    land_listings(lakehouse, Tables(spark, sf_dir).listings())
    return lakehouse.raw.read().select(
        col("record_order")[0].alias("row_id"), *DROP_KEY, *RECORD_FIELDS
    )


def clean_tile_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean tile brands, keeping each product's first listing and normalizing prices, title, audience and sizes."""
    return select_flattened(
        with_category_and_sizes(_run_cleaning(spark, sf_dir, TILE)),
        *DROP_KEY,
        *DESCRIPTION_COLUMNS,
        "category",
        "sizes"
    )


def clean_feed_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean feed brands, keeping each product's first listing that is not clothing or an accessory."""
    return select_flattened(
        with_category_and_sizes(_run_cleaning(spark, sf_dir, FEED)),
        *DROP_KEY,
        *DESCRIPTION_COLUMNS,
        "category",
        "sizes"
    )


def clean_grid_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean grid brands, merging each product's duplicate listings field by field."""
    return select_flattened(
        _run_cleaning(spark, sf_dir, GRID), *DROP_KEY, *DESCRIPTION_COLUMNS, "extra"
    )


def clean_all_brands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean every brand with its own rules, and return the row count reconciliation for each drop."""
    tables = Tables(spark, sf_dir)
    return clean_drops(
        Lakehouse.scratch(spark), tables.read("storefronts"), tables.listings()
    ).accounts


def clean_lake_drops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the CSV files of each storefront and day together, and report the file where each product first appears."""
    tables = Tables(spark, sf_dir)
    objects = tables.read("lake_objects", spread=True)
    records = with_category_and_sizes(
        clean_lake(
            Lakehouse.scratch(spark), tables.read("storefronts"), objects
        ).records
    )
    records = select_flattened(
        records,
        *DROP_KEY,
        *DESCRIPTION_COLUMNS,
        "category",
        "sizes",
        "extra",
        "record_order.object_key",
        "profile"
    )
    profile_columns = {
        name: when(~is_profile(GRID), col(name)) for name in ("category", "sizes")
    }
    profile_columns["extra"] = when(is_profile(GRID), col("extra"))
    return (
        records.withColumns(profile_columns)
        .withColumnRenamed("object_key", "source_key")
        .drop("profile")
    )


def catalog_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, validate, publish and embed listings. Return the fact rows and whether each id was embedded in this run."""
    tables = Tables(spark, sf_dir)
    lakehouse = create_lakehouse_with_embeddings(spark, sf_dir)
    publish_catalog(lakehouse, tables.read("storefronts"), tables.listings(spread=True))

    state = when(col("writes") > 0, "new").otherwise("existing")
    embedding_states = lakehouse.embeddings.read().select(
        "id", state.alias("embedding_state")
    )
    published = lakehouse.fact.history().join(embedding_states, "id")
    return select_flattened(
        published,
        "dwid",
        "brand",
        "id",
        "title",
        "subtitle",
        "gender",
        *PRICE_FIELDS,
        "embedding_state"
    )


def _run_cleaning(spark: SparkSession, sf_dir: str, profile: str) -> DataFrame:
    tables = Tables(spark, sf_dir)
    lakehouse = Lakehouse.scratch(spark)
    clean_drops(
        lakehouse, tables.read("storefronts"), tables.listings(), profile=profile
    )
    return restore_column_types(lakehouse.clean.read())
