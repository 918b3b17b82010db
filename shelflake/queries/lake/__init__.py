"""Queries on the schemas and quality of the lake's CSV files, and on the fact table built from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelflake.lakehouse import Lakehouse
from shelflake.operators import lake_audit
from shelflake.operators.fact import CandidateDays, validate_days
from shelflake.operators.quality import explode_checks
from shelflake.plans.cleaning import clean_lake
from shelflake.plans.fact import build_fact_partitions, build_from_clean_zone
from shelflake.plans.quality import check_lake, gate_files
from shelflake.profiles import FEED, GRID, TILE, with_profile
from shelflake.schema import PRICE_FIELDS
from shelflake.sources.lake import get_raw_csv_files
from shelflake.sources.tables import Tables


def quality_tile_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one quality result per file and check for tile brands."""
    return _run_quality_checks(spark, sf_dir, TILE)


def quality_feed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one quality result per file and check for feed brands."""
    return _run_quality_checks(spark, sf_dir, FEED)


def quality_grid_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one quality result per file and check for grid brands."""
    return _run_quality_checks(spark, sf_dir, GRID)


def brand_quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Release or hold the files for each brand and day, and return the decisions."""
    return gate_files(
        Lakehouse.scratch(spark),
        Tables(spark, sf_dir).read("storefronts"),
        _load_lake_objects(spark, sf_dir),
    )


def daily_fact_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish every day in the lake that passes the fact quality gate, and return the fact table."""
    lakehouse = Lakehouse.scratch(spark)
    build_fact_partitions(lakehouse, _load_lake_objects(spark, sf_dir))
    return lakehouse.fact.read()


def fact_from_clean_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the storefronts' files, and publish each day from the clean zone together with the external drops."""
    lakehouse = Lakehouse.scratch(spark)
    storefronts = Tables(spark, sf_dir).read("storefronts")
    clean_lake(lakehouse, storefronts, _load_lake_objects(spark, sf_dir))
    build_from_clean_zone(lakehouse, storefronts, _load_lake_objects(spark, sf_dir))
    origin = (
        when(col("profile").isNull(), "outside").otherwise("cleaned").alias("origin")
    )
    product_columns = ("title", "subtitle", "url", "image", *PRICE_FIELDS, "age_group")
    return with_profile(lakehouse.fact.read(), storefronts, "left").select(
        "dwid", "brand", "id", origin, *product_columns
    )


def fact_gate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all fact quality checks for every day in the lake, without publishing anything."""
    return explode_checks(
        validate_days(CandidateDays.from_lake(_load_lake_objects(spark, sf_dir))),
        "dwid",
    )


def fact_history_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the fact partitions for the lake's days over the existing history, and flag rows as rebuilt or kept."""
    lakehouse = Lakehouse.scratch(spark)
    lakehouse.fact.import_history(Tables(spark, sf_dir).read("fact_products"))
    build = build_fact_partitions(lakehouse, _load_lake_objects(spark, sf_dir))
    origin = when(col("dwid").isin(build.published), "rebuilt").otherwise("kept")
    return lakehouse.fact.read().select(
        "dwid", "brand", "id", "title", *PRICE_FIELDS, origin.alias("origin")
    )


def csv_conform_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform the records of all raw files to the standard typed schema, regardless of source layout."""
    return lake_audit.conform_records(
        get_raw_csv_files(_load_lake_objects(spark, sf_dir))
    )


def csv_header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the CSV headers each brand has delivered and their drift from the standard schema."""
    return lake_audit.detect_header_drift(
        get_raw_csv_files(Tables(spark, sf_dir).read("lake_objects"))
    )


def raw_retention(
    spark: SparkSession, sf_dir: str, as_of: date = date(2025, 5, 16)
) -> DataFrame:
    """Flag objects that are past the raw zone's retention period on the ``as_of`` date."""
    return lake_audit.add_retention_status(
        Tables(spark, sf_dir).read("lake_objects"), as_of
    )


def _load_lake_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Tables(spark, sf_dir).read("lake_objects", spread=True)


def _run_quality_checks(spark: SparkSession, sf_dir: str, profile: str) -> DataFrame:
    return check_lake(
        Tables(spark, sf_dir).read("storefronts"),
        _load_lake_objects(spark, sf_dir),
        [profile],
    )
