"""Queries on product, price and size history across daily snapshots."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.lakehouse import Lakehouse
from shelflake.operators import availability, history, identity, pricing
from shelflake.plans.serving import refresh_catalog
from shelflake.sources.tables import Tables


def catalog_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the serving table: each product's latest state and lifetime."""
    return refresh_catalog(Lakehouse.scratch(spark), _load_fact(spark, sf_dir))


def catalog_daily_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products added, removed and changed in each snapshot."""
    return history.detect_daily_changes(_load_fact(spark, sf_dir))


def listing_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the periods during which each product was continuously listed."""
    return history.listing_spells(_load_fact(spark, sf_dir))


def product_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return groups of ids that refer to the same product."""
    return identity.resolve_identity_groups(_load_fact(spark, sf_dir))


def price_history_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the intervals during which each product's prices were unchanged."""
    return pricing.build_price_intervals(_load_fact(spark, sf_dir))


def price_new_lows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the days on which a product's price fell below its minimum over the previous two weeks."""
    return pricing.find_new_price_lows(_load_fact(spark, sf_dir))


def zero_price_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward-fill the last known price for each row whose price could not be parsed."""
    return pricing.forward_fill_prices(_load_fact(spark, sf_dir))


def discount_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate prices and discounts per day, with subtotals by brand and age group."""
    return pricing.compute_discount_rollup(_load_fact(spark, sf_dir))


def top_discounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten largest current discounts for each brand and gender."""
    return pricing.get_top_discounts(_load_fact(spark, sf_dir))


def brand_price_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each brand's like-for-like price index over time."""
    return pricing.compute_brand_price_index(_load_fact(spark, sf_dir))


def size_availability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute product availability and the minimum price for each brand and size."""
    return availability.compute_size_availability(
        _load_fact(spark, sf_dir, spread=True)
    )


def size_stockouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report when sizes of listed products went out of stock and when they were restocked."""
    return availability.find_size_stockouts(_load_fact(spark, sf_dir, spread=True))


def _load_fact(spark: SparkSession, sf_dir: str, spread: bool = False) -> DataFrame:
    return Tables(spark, sf_dir).read("fact_products", spread)
