"""Streaming jobs over incoming raw listings. Results do not depend on arrival order or batch boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    least,
    lit,
    max_by,
    min_by,
    struct,
)

from shelflake.functions.prices import to_price
from shelflake.functions.text import is_non_empty
from shelflake.lakehouse import Lakehouse
from shelflake.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_prices,
    discard_reason,
)
from shelflake.operators.quality import fault_counts
from shelflake.profiles import with_profile
from shelflake.schema import DROP_KEY, PRICE_FIELDS, PRODUCT_KEY
from shelflake.session import using_settings
from shelflake.streaming.runner import (
    ROCKSDB_STATE_STORE_CONF,
    upsert_aggregate,
    build_date_filter,
    run_available_now,
)

_PRICED_KEY = (*DROP_KEY, "id")
_PRICED_SCHEMA = (
    "brand string, snapshot_date date, id string, first_row_id bigint, listings bigint, "
    "price_sale double, price_original double"
)


def count_quality_violations(lakehouse: Lakehouse, listings: DataFrame) -> DataFrame:
    """Maintain running counts of data quality violations for each drop as its records arrive."""
    return upsert_aggregate(lakehouse, "fault_counts", fault_counts(listings), DROP_KEY)


def track_latest_products(lakehouse: Lakehouse, listings: DataFrame) -> DataFrame:
    """Maintain each product's latest state by snapshot date, so a late drop never overwrites newer data."""
    recency = struct("snapshot_date", bitwise_not("row_id"))
    products = (
        listings.filter(is_non_empty(col("id")))
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            count("*").alias("listings"),
            max_by(struct("row_id", "title", "url", "price_sale"), recency).alias(
                "current"
            ),
        )
    )
    products = (
        products.select("*", "current.*")
        .drop("current")
        .withColumn("price_sale", to_price(col("price_sale")))
    )
    with using_settings(lakehouse.spark, ROCKSDB_STATE_STORE_CONF):
        return upsert_aggregate(lakehouse, "latest_products", products, PRODUCT_KEY)


def clean_new_listings(
    lakehouse: Lakehouse,
    storefronts: DataFrame,
    listings: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Deduplicate listings to one priced row per product and day, updating it if an earlier listing arrives late."""
    table = lakehouse.table(
        "priced_listings", _PRICED_SCHEMA, _PRICED_KEY, partition_by=("snapshot_date",)
    )

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        updates = batch_df.groupBy(*_PRICED_KEY, "profile").agg(
            F.min("row_id").alias("first_row_id"),
            count("*").alias("listings"),
            *(min_by(name, "row_id").alias(name) for name in PRICE_FIELDS),
        )
        first_listing = struct("first_row_id", *PRICE_FIELDS)
        stored = table.read(build_date_filter(batch_df, "snapshot_date"))
        stored = stored.select(
            *_PRICED_KEY,
            first_listing.alias("stored_first"),
            col("listings").alias("stored_listings"),
        )
        merged = (
            clean_prices(updates)
            .join(stored, list(_PRICED_KEY), "left")
            .select(
                *_PRICED_KEY,
                (col("listings") + coalesce("stored_listings", lit(0))).alias(
                    "listings"
                ),
                least(first_listing, "stored_first").alias("first"),
            )
        )
        table.upsert(merged.select("*", "first.*"), batch_id)

    valid_listings = with_profile(listings, storefronts).filter(
        discard_reason(rules).isNull()
    )
    run_available_now(
        lakehouse,
        "priced_listings",
        valid_listings.select(*_PRICED_KEY, "profile", "row_id", *PRICE_FIELDS),
        merge_batch,
    )
    return table.read()
