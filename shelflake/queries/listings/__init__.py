"""Queries that audit raw listings and the drops in which they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from shelflake.lakehouse import Lakehouse
from shelflake.operators import listing_audit
from shelflake.plans.quality import quarantine_listings
from shelflake.profiles import with_profile
from shelflake.queries.shared import select_flattened
from shelflake.schema import DROP_KEY
from shelflake.sources.tables import Tables


def category_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each listing with its category's current settings, and flag whether the category is configured."""
    tables = Tables(spark, sf_dir)
    listings = with_profile(tables.listings(spread=True), tables.read("storefronts"))
    enriched = listing_audit.enrich_from_categories(listings, tables.read("categories"))
    return select_flattened(
        enriched,
        "row_id",
        "brand",
        "category",
        "known",
        "gender",
        "age_group",
        "subtitle",
    )


def category_crawl_yield(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each crawled category's yield of products not found in the brand's other categories."""
    return listing_audit.compute_category_yield(
        Tables(spark, sf_dir).listings(spread=True)
    )


def listing_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid listings, and return one row per listing and error reason."""
    quarantined = quarantine_listings(
        Lakehouse.scratch(spark), Tables(spark, sf_dir).listings(spread=True)
    )
    return quarantined.select(
        "row_id", explode("reasons").alias("reason"), *DROP_KEY, "id"
    )


def excluded_keyword_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the listings excluded by each clothing keyword for each feed brand."""
    tables = Tables(spark, sf_dir)
    return listing_audit.count_keyword_matches(
        with_profile(tables.listings(spread=True), tables.read("storefronts"))
    )


def duplicate_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return products with duplicate listings in a drop, and the fields with conflicting values."""
    conflicts = listing_audit.find_duplicate_conflicts(Tables(spark, sf_dir).listings())
    return conflicts.withColumnRenamed("first_record", "first_row_id")


def raw_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the nulls, blanks, distinct values and lengths of every field in every drop."""
    return listing_audit.profile_columns(Tables(spark, sf_dir).listings())


def drop_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing and late-arriving drops."""
    tables = Tables(spark, sf_dir)
    return listing_audit.check_drop_freshness(
        tables.listings(), tables.read("storefronts")
    )


def drop_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect drops with far fewer products than the brand's recent drops."""
    return listing_audit.detect_low_volume_drops(Tables(spark, sf_dir).listings())
