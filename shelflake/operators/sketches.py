"""Approximate aggregations. Each task shuffles one bounded-size sketch per group, regardless of skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
)

from shelflake.functions.audiences import age_group_or_unknown
from shelflake.functions.text import is_non_empty
from shelflake.operators.pricing import has_valid_price
from shelflake.schema import DROP_KEY

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def range_sketches(listings: DataFrame, precision: int = 15) -> DataFrame:
    """Build a HyperLogLog sketch of each drop's ids. The default uses at most 32 KiB with a 0.6% standard error."""
    return (
        listings.filter(is_non_empty(col("id")))
        .groupBy(*DROP_KEY)
        .agg(
            count("*").alias("listings"),
            hll_sketch_agg("id", precision).alias("products"),
        )
    )


def estimate_distinct_products(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct products per drop and over its trailing ``window_days``, using only the sketches."""
    exploded = sketches.withColumn(
        "days_later", explode(sequence(lit(0), lit(window_days - 1)))
    )
    is_snapshot_day = col("days_later") == 0
    rolling_counts = exploded.groupBy(
        "brand", date_add("snapshot_date", "days_later").alias("snapshot_date")
    ).agg(
        F.max(when(is_snapshot_day, col("listings"))).alias("listings"),
        F.max(when(is_snapshot_day, _estimate_cardinality(col("products")))).alias(
            "day_products"
        ),
        _estimate_cardinality(hll_union_agg("products")).alias("week_products"),
    )
    return rolling_counts.filter(col("listings").isNotNull())


def estimate_price_quantiles(fact: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate price percentiles per brand and age group, with a rank error of ``1 / accuracy``."""
    quantiles = percentile_approx(
        "price_sale", list(PRICE_QUANTILES.values()), accuracy
    )
    return (
        fact.filter(has_valid_price())
        .groupBy("brand", age_group_or_unknown(col("age_group")).alias("age_group"))
        .agg(
            count("*").alias("prices"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
        )
    )


def find_heavy_hitters(listings: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find the ids with about ``min_share`` or more of their brand's listings, without counting every id.

    A frequent-items sketch that tracks ``m`` items has an error below ``3.5 / m`` of the row count. Tracking
    ``50 / min_share`` items keeps the error below a tenth of the threshold.
    """
    most_frequent = call_function(
        "approx_top_k", col("id"), lit(round(2 / min_share)), lit(round(50 / min_share))
    )
    brands = (
        listings.filter(is_non_empty(col("id")))
        .groupBy("brand")
        .agg(most_frequent.alias("frequent"), count("*").alias("brand_listings"))
    )
    products = brands.select(
        "brand", inline("frequent").alias("id", "estimated_listings"), "brand_listings"
    )
    return products.filter(
        col("estimated_listings") >= col("brand_listings") * min_share
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count after a self-union, since an unmerged sketch's estimate depends on input order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))
