"""Price history, discount and brand-level price analytics.

Cleaning writes 0 for a price that it could not parse, so only a ``price_sale`` above 0 is valid.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    datediff,
    exp,
    explode_outer,
    lag,
    last,
    lead,
    log,
    struct,
    try_divide,
    unix_date,
    when,
)

from shelflake.functions.audiences import UNKNOWN, age_group_or_unknown
from shelflake.functions.dates import from_dwid
from shelflake.operators.history import (
    get_latest_snapshots,
    product_history_window,
    build_snapshot_calendar,
)
from shelflake.scaling import top_n_per_group
from shelflake.schema import PRICE_FIELDS, PRODUCT_KEY


def has_valid_price() -> Column:
    return col("price_sale") > 0


def discount() -> Column:
    """Return the discount as a fraction of the original price, or null if the product is not discounted."""
    sale = col("price_sale")
    original = col("price_original")
    return when(has_valid_price() & (original > sale), (original - sale) / original)


def build_price_intervals(fact: DataFrame) -> DataFrame:
    """Collapse snapshots into SCD Type 2 price intervals. ``valid_to`` is exclusive, and null for the latest."""
    history_window = product_history_window()
    prices = struct(*PRICE_FIELDS)
    change_flag = (~prices.eqNullSafe(lag(prices).over(history_window))).cast("int")
    df = fact.withColumn("starts", change_flag).withColumn(
        "interval_no", F.sum("starts").over(history_window)
    )
    intervals = df.groupBy(*PRODUCT_KEY, "interval_no", *PRICE_FIELDS).agg(
        from_dwid(F.min("dwid")).alias("valid_from"), count("*").alias("days_seen")
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy(*PRODUCT_KEY).orderBy("interval_no")
    )
    return intervals.select(
        *PRODUCT_KEY,
        "valid_from",
        valid_to.alias("valid_to"),
        *PRICE_FIELDS,
        "days_seen",
    )


def with_previous_price(fact: DataFrame) -> DataFrame:
    """Return rows with a valid price, adding ``previous_dwid`` and ``old_price`` from the previous valid row."""
    history_window = product_history_window()
    return fact.filter(has_valid_price()).select(
        *PRODUCT_KEY,
        "dwid",
        lag("dwid").over(history_window).alias("previous_dwid"),
        lag("price_sale").over(history_window).alias("old_price"),
        col("price_sale").alias("new_price"),
    )


def find_new_price_lows(fact: DataFrame, lookback_days: int = 14) -> DataFrame:
    """Find the days on which a product's price is below its minimum over the prior ``lookback_days`` calendar days."""
    day_number = unix_date(from_dwid(col("dwid")))
    lookback_window = (
        Window.partitionBy(*PRODUCT_KEY)
        .orderBy("day_number")
        .rangeBetween(-lookback_days, -1)
    )
    price = col("price_sale")
    prior_low = col("prior_low")
    df = fact.filter(has_valid_price()).withColumn("day_number", day_number)
    df = df.select(
        *PRODUCT_KEY,
        "dwid",
        price,
        F.min(price).over(lookback_window).alias("prior_low"),
        count("*").over(lookback_window).alias("prior_days"),
    )
    return df.filter(price < prior_low).withColumn(
        "drop_rate", (prior_low - price) / prior_low
    )


def forward_fill_prices(fact: DataFrame) -> DataFrame:
    """Return rows with an invalid price, each with the product's last valid price and that price's age in days."""
    valid_observation = when(has_valid_price(), struct("dwid", "price_sale"))
    df = fact.withColumn(
        "source",
        last(valid_observation, ignorenulls=True).over(product_history_window()),
    )
    return df.filter(~has_valid_price()).select(
        *PRODUCT_KEY,
        "dwid",
        col("source.price_sale").alias("repaired_price"),
        col("source.dwid").alias("source_dwid"),
        datediff(from_dwid(col("dwid")), from_dwid(col("source.dwid"))).alias(
            "age_days"
        ),
    )


def compute_discount_rollup(fact: DataFrame) -> DataFrame:
    """Aggregate prices and discounts per day, brand and age group, with subtotals marked ``*``.

    Pre-aggregating at the finest grain avoids expanding every fact row into three grouping sets.
    """
    pre_aggregated = (
        fact.filter(has_valid_price())
        .groupBy(
            "dwid", "brand", age_group_or_unknown(col("age_group")).alias("age_group")
        )
        .agg(
            count("*").alias("rows"),
            count(discount()).alias("marked_down"),
            F.sum(discount()).alias("discounts"),
            F.min("price_sale").alias("lowest"),
            F.sum("price_sale").alias("prices"),
            F.max("price_sale").alias("highest"),
        )
    )
    grouping_sets = [["dwid"], ["dwid", "brand"], ["dwid", "brand", "age_group"]]
    totals = pre_aggregated.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        F.sum("rows").alias("products"),
        F.sum("marked_down").alias("discounted"),
        try_divide(F.sum("discounts"), F.sum("marked_down")).alias("mean_discount"),
        F.min("lowest").alias("min_price"),
        (F.sum("prices") / F.sum("rows")).alias("mean_price"),
        F.max("highest").alias("max_price"),
    )
    level = (
        when(col("brand").isNull(), "day")
        .when(col("age_group").isNull(), "brand")
        .otherwise("age_group")
    )
    return totals.select(level.alias("level"), "*").fillna("*", ["brand", "age_group"])


def get_top_discounts(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the largest current discounts per brand and gender. Rounding keeps float error from breaking ties."""
    genders = explode_outer(array_distinct(array_compact("gender")))
    discounted = (
        get_latest_snapshots(fact)
        .withColumn("discount", discount())
        .filter(col("discount").isNotNull())
    )
    discounted = discounted.withColumn("gender", genders).fillna(UNKNOWN, ["gender"])
    ranked = top_n_per_group(
        discounted, ["brand", "gender"], [F.round("discount", 9).desc(), "id"], top_n
    )
    return ranked.select(
        "brand", "gender", "place", "id", "title", *PRICE_FIELDS, "discount"
    )


def compute_brand_price_index(fact: DataFrame) -> DataFrame:
    """Compute a chained Jevons price index per brand, starting at 100.

    Each link compares only the products priced in both snapshots, so assortment changes do not affect the index.
    """
    join_keys = ["brand", "dwid", "previous_dwid"]
    links = (
        with_previous_price(fact)
        .groupBy(join_keys)
        .agg(
            count("*").alias("matched"),
            avg(log("new_price") - log("old_price")).alias("log_ratio"),
        )
    )
    links = (
        build_snapshot_calendar(fact)
        .join(links, join_keys, "left")
        .fillna(0, ["matched", "log_ratio"])
    )
    log_index = F.sum("log_ratio").over(Window.partitionBy("brand").orderBy("dwid"))
    return links.select(
        "brand",
        "dwid",
        "matched",
        exp("log_ratio").alias("price_ratio"),
        (100 * exp(log_index)).alias("price_index"),
    )
