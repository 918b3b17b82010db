"""Streaming jobs that process responses while the crawl is still running."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    window,
)

from shelflake.lakehouse import Lakehouse
from shelflake.operators import tile
from shelflake.operators.targets import (
    CrawlConfig,
    build_all_targets,
    get_crawl_days,
    build_listing_url,
)
from shelflake.plans.extraction import parse_final_pages
from shelflake.profiles import TILE, is_profile
from shelflake.schema import PAGE_KEY
from shelflake.streaming.runner import upsert_aggregate, run_available_now
from shelflake.workspace import materialize

# HTTP status codes indicating that a storefront is blocking or rate limiting the crawler.
BLOCKING_STATUSES = (403, 429)

_LISTING_KEY = ("brand", "crawl_date", "category")
_CARDS_SCHEMA = (
    "brand string, crawl_date date, category string, card_pos int, id string, title string, subtitle string, "
    "url string, image string, price_sale double, price_original double, gender array<string>, "
    "age_group string, sizes array<string>, extra string"
)


def monitor_fetches(
    lakehouse: Lakehouse, responses: DataFrame, window_duration: str = "10 minutes"
) -> DataFrame:
    """Count fetches, failures and blocked requests per brand and tumbling window of fetch time."""
    status = col("status")
    metrics = responses.groupBy("brand", window("fetched_at", window_duration)).agg(
        count("*").alias("fetches"),
        count_if(status.isNull()).alias("timeouts"),
        count_if(status >= 400).alias("errors"),
        count_if(status.isin(*BLOCKING_STATUSES)).alias("blocked"),
        F.sum(coalesce(octet_length("body"), lit(0))).alias("body_bytes"),
    )
    metrics = metrics.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "window_start"
    )
    return upsert_aggregate(
        lakehouse, "fetch_health", metrics, ("brand", "window_start")
    )


def extract_tiles(
    lakehouse: Lakehouse, config: CrawlConfig, responses: DataFrame
) -> DataFrame:
    """Incrementally extract tile listing records as listing pages, retries and detail pages arrive.

    Each response is parsed once, on arrival, and the result is upserted unless a later attempt is already stored.
    A listing is re-extracted if the batch contains its page or a page that one of its cards links to.
    """
    cards_table = lakehouse.table(
        "tile_cards", _CARDS_SCHEMA, _LISTING_KEY, partition_by=("crawl_date",)
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        new_pages = parse_final_pages(batch_df, config, [TILE])
        days = get_crawl_days(new_pages)
        date_filter = col("crawl_date").isin(days)
        pages_table = lakehouse.table_like(
            "tile_pages", new_pages, PAGE_KEY, partition_by=("crawl_date",)
        )
        stored_pages = pages_table.read(date_filter).select(
            *PAGE_KEY, col("response_id").alias("stored_id")
        )
        is_latest = col("response_id") >= coalesce("stored_id", "response_id")
        pages_table.upsert(
            new_pages.join(stored_pages, list(PAGE_KEY), "left").filter(is_latest),
            batch_id,
        )

        targets = build_all_targets(config, days).filter(is_profile(TILE))
        dependencies = targets.select(*_LISTING_KEY, build_listing_url().alias("url"))
        dependencies = dependencies.union(
            cards_table.read(date_filter).select(*_LISTING_KEY, "url")
        )
        affected_listings = dependencies.join(new_pages, list(PAGE_KEY), "left_semi")
        targets = materialize(
            targets.join(affected_listings, list(_LISTING_KEY), "left_semi")
        )

        # A listing with no cards gets a tombstone row (null card_pos), so the upsert removes its previous cards.
        records = tile.extract(targets, pages_table.read(date_filter))
        cards_table.upsert(
            targets.select(*_LISTING_KEY).join(records, list(_LISTING_KEY), "left"),
            batch_id,
        )

    run_available_now(lakehouse, "tile_cards", responses, process_batch)
    return cards_table.read().filter(col("card_pos").isNotNull())
