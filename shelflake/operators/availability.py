"""Size availability and stockout metrics. Rows whose ``extra`` has no size list are ignored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    col,
    concat,
    count,
    datediff,
    explode,
    lag,
    lead,
    lit,
    when,
)

from shelflake.functions.dates import from_dwid
from shelflake.functions.extra import unpack_extra
from shelflake.operators.history import product_history_window
from shelflake.operators.pricing import has_valid_price
from shelflake.schema import PRODUCT_KEY


def compute_size_availability(fact: DataFrame) -> DataFrame:
    """Compute the product count, share of the assortment and minimum price per day, brand and size."""
    # Also count every row under a null label to get the total product count in the same pass.
    labels = explode(array_append("sizes", lit(None).cast("string"))).alias(
        "size_label"
    )
    offers = _rows_with_sizes(fact).select("dwid", "brand", "price_sale", labels)
    offers = offers.groupBy("dwid", "brand", "size_label").agg(
        count("*").alias("products"),
        F.min(when(has_valid_price(), col("price_sale"))).alias("min_price"),
    )
    share = col("products") / F.max("products").over(
        Window.partitionBy("dwid", "brand")
    )
    offers = offers.select(
        "dwid", "brand", "size_label", "products", share.alias("share"), "min_price"
    )
    return offers.filter(col("size_label").isNotNull())


def find_size_stockouts(fact: DataFrame) -> DataFrame:
    """Find the dates on which a size of a still-listed product goes out of stock and is restocked.

    Only sizes that changed since the product's previous row are exploded, which avoids a row per size per day.
    """
    sizes = col("sizes")
    previous_sizes = col("before")
    changed_sizes = concat(
        array_except(previous_sizes, sizes), array_except(sizes, previous_sizes)
    )
    changes = (
        _rows_with_sizes(fact)
        .withColumn("before", lag(sizes).over(product_history_window()))
        .select(*PRODUCT_KEY, "dwid", sizes, explode(changed_sizes).alias("size_label"))
    )
    next_change_dwid = lead("dwid").over(
        Window.partitionBy(*PRODUCT_KEY, "size_label").orderBy("dwid")
    )
    changes = changes.withColumns(
        {"out_on": from_dwid(col("dwid")), "back_on": from_dwid(next_change_dwid)}
    )
    return changes.filter(~array_contains(sizes, col("size_label"))).select(
        *PRODUCT_KEY,
        "size_label",
        "out_on",
        "back_on",
        datediff("back_on", "out_on").alias("days_out")
    )


def _rows_with_sizes(fact: DataFrame) -> DataFrame:
    sizes = array_except(
        unpack_extra(col("extra"))["sizes"], array(lit(None).cast("string"))
    )
    # The explode blocks predicate pushdown. Otherwise the filter moves below the projection and parses each row twice.
    return fact.withColumn("sizes", explode(array(sizes))).filter(
        col("sizes").isNotNull()
    )
