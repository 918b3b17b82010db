"""Product history across the daily snapshots of the fact table.

A product has at most one row per day, so a window partitioned by product is bounded by the number of days.
Brand-level values are computed on the brand's snapshot dates and joined back, never in a window over all its rows.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from shelflake.functions.dates import from_dwid
from shelflake.functions.text import join_with_commas, get_matching_names
from shelflake.scaling import broadcast_join_if_small
from shelflake.schema import PRODUCT_FIELDS, PRODUCT_KEY


def product_history_window() -> WindowSpec:
    return Window.partitionBy(*PRODUCT_KEY).orderBy("dwid")


def build_snapshot_calendar(fact: DataFrame) -> DataFrame:
    """Return each brand's distinct snapshot days, with a sequence number and the previous and next ``dwid``."""
    brand_window = Window.partitionBy("brand").orderBy("dwid")
    return (
        fact.select("brand", "dwid")
        .distinct()
        .withColumns(
            {
                "snapshot_no": row_number().over(brand_window),
                "previous_dwid": lag("dwid").over(brand_window),
                "next_dwid": lead("dwid").over(brand_window),
            }
        )
    )


def get_latest_snapshots(fact: DataFrame) -> DataFrame:
    """Return the rows of each brand's latest snapshot, so a brand that missed today's drop is still included."""
    return broadcast_join_if_small(
        fact, fact.groupBy("brand").agg(F.max("dwid").alias("dwid")), ["brand", "dwid"]
    )


def summarize_products(
    fact: DataFrame, fields: tuple[str, ...] = PRODUCT_FIELDS
) -> DataFrame:
    """Return one row per product with its latest ``fields``, first and last dates, days seen and lowest positive price."""
    products = fact.groupBy(*PRODUCT_KEY).agg(
        max_by(struct(*fields), "dwid").alias("latest"),
        from_dwid(F.min("dwid")).alias("first_seen"),
        from_dwid(F.max("dwid")).alias("last_seen"),
        count("*").alias("days_seen"),
        F.min(when(col("price_sale") > 0, col("price_sale"))).alias("lowest_price"),
    )
    return products.select(
        *PRODUCT_KEY, "latest.*", "first_seen", "last_seen", "days_seen", "lowest_price"
    )


def build_current_catalog(fact: DataFrame) -> DataFrame:
    """Return each product's latest state, marked ``active`` if it appears in its brand's latest snapshot."""
    products = summarize_products(
        fact, ("title", "subtitle", "url", "image", "price_sale", "price_original")
    )
    brands = fact.groupBy("brand").agg(
        from_dwid(F.max("dwid")).alias("brand_last_seen")
    )
    products = broadcast_join_if_small(products, brands, ["brand"])
    return products.withColumn(
        "active", col("last_seen") == col("brand_last_seen")
    ).drop("brand_last_seen")


def detect_daily_changes(fact: DataFrame) -> DataFrame:
    """Detect the products added, changed or removed between consecutive snapshots of a brand.

    Uses ``lag`` to find added and changed products, and ``lead`` to find those missing from the next snapshot.
    This takes one shuffle, whereas a self-join would take two.
    """
    product_window = product_history_window()
    changed_fields = get_matching_names(
        {
            name: ~col(name).eqNullSafe(lag(name).over(product_window))
            for name in PRODUCT_FIELDS
        }
    )
    history = fact.select(
        *PRODUCT_KEY,
        "dwid",
        lag("dwid").over(product_window).alias("seen_before"),
        lead("dwid").over(product_window).alias("seen_next"),
        join_with_commas(changed_fields).alias("differing"),
    )
    history = broadcast_join_if_small(
        history, build_snapshot_calendar(fact), ["brand", "dwid"]
    )

    is_added = ~col("seen_before").eqNullSafe(col("previous_dwid"))
    is_removed = ~col("seen_next").eqNullSafe(col("next_dwid"))
    is_changed = col("previous_dwid").isNotNull() & (col("differing") != "")
    event_schema = "struct<dwid: string, previous_dwid: string, change: string, changed_fields: string>"
    added = struct("dwid", "previous_dwid", lit("added"), lit("")).cast(event_schema)
    changed = struct("dwid", "previous_dwid", lit("changed"), "differing").cast(
        event_schema
    )
    removed = struct("next_dwid", "dwid", lit("removed"), lit("")).cast(event_schema)
    events = array(
        when(is_added, added).when(is_changed, changed), when(is_removed, removed)
    )
    changes = history.select(*PRODUCT_KEY, inline(events)).filter(
        col("change").isNotNull()
    )
    return changes.select(
        "brand", "dwid", "id", "previous_dwid", "change", "changed_fields"
    )


def listing_spells(fact: DataFrame) -> DataFrame:
    """Find each product's runs of consecutive snapshots (gaps and islands). Days with no brand snapshot are not gaps."""
    history = broadcast_join_if_small(
        fact.select(*PRODUCT_KEY, "dwid"),
        build_snapshot_calendar(fact),
        ["brand", "dwid"],
    )
    history = history.withColumn(
        "missed", col("snapshot_no") - row_number().over(product_history_window())
    )
    spells = history.groupBy(*PRODUCT_KEY, "missed").agg(
        from_dwid(F.min("dwid")).alias("start_date"),
        from_dwid(F.max("dwid")).alias("end_date"),
        count("*").alias("snapshots"),
        from_dwid(max_by("next_dwid", "dwid")).alias("gone_on"),
    )
    spell_no = row_number().over(Window.partitionBy(*PRODUCT_KEY).orderBy("missed"))
    return spells.select(
        *PRODUCT_KEY,
        spell_no.alias("spell_no"),
        "start_date",
        "end_date",
        "snapshots",
        "gone_on",
    )
