"""Extract product records from captured responses, for any mix of storefronts.

Response bodies dominate the data volume, so they are read once and never shuffled. A single scan parses each response
into a small *digest*. Retry deduplication, link resolution and pagination then operate only on the digests.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    max_by,
    octet_length,
    size,
    struct,
    when,
    xxhash64,
)

from shelflake.operators import feed, grid, tile
from shelflake.operators.targets import ALL, SELECTION_KEY, plan_initial_fetches
from shelflake.profiles import FEED, GRID, PROFILES, TILE, is_profile, with_profile
from shelflake.scaling import broadcast_join_if_small, skew_aware_join
from shelflake.schema import PAGE_KEY, PRODUCT_FIELDS
from shelflake.sources.lake import build_object_key

_PAGE_PARSERS = {TILE: tile.page_digest, FEED: feed.page_digest, GRID: grid.page_digest}

# Together, these limits cap the broadcast list of retried pages at 16 MB.
_MAX_RETRIED_PAGES = 16_384
_MAX_URL_BYTES = 1_024

_RECORD_COLUMNS = (
    *SELECTION_KEY,
    "profile",
    "category",
    "record_order",
    "id",
    *PRODUCT_FIELDS,
)
_PROFILE_COLUMNS = {
    TILE: ("card_pos", "sizes"),
    FEED: ("sizes", "colour", "best_seller", "out_of_stock"),
    GRID: ("page_no", "card_pos"),
}


def parse_responses(
    responses: DataFrame, storefronts: DataFrame, profiles: Sequence[str] = PROFILES
) -> DataFrame:
    """Replace each response body with the parsed fields that extraction needs."""
    digest_cols = [
        value.alias(name)
        for profile in profiles
        for name, value in _PAGE_PARSERS[profile]().items()
    ]
    return with_profile(responses, storefronts.filter(is_profile(*profiles))).select(
        *PAGE_KEY, "response_id", *digest_cols
    )


def estimate_attempts_per_page(responses: DataFrame) -> dict[date, float]:
    """Estimate the average number of fetch attempts per page for each crawl date that has responses."""
    page_count = approx_count_distinct(xxhash64("brand", "url"), rsd=0.1)
    return dict(responses.groupBy("crawl_date").agg(count("*") / page_count).collect())


def prune_retries(
    responses: DataFrame, max_pages: int = _MAX_RETRIED_PAGES
) -> DataFrame:
    """Drop all but the latest attempt for the most retried pages, to avoid parsing a retry storm.

    These pages are identified without reading bodies. All other pages are left for ``get_latest_attempts``.
    """
    pages = responses.groupBy(*PAGE_KEY).agg(
        count("*").alias("attempts"), F.max("response_id").alias("last_id")
    )
    retried = pages.filter(
        (col("attempts") > 1) & (octet_length(concat("brand", "url")) <= _MAX_URL_BYTES)
    )
    most_retried = retried.orderBy(desc("attempts")).limit(max_pages).drop("attempts")
    joined = responses.join(broadcast(most_retried), list(PAGE_KEY), "left")
    return joined.filter(
        col("last_id").isNull() | (col("response_id") == col("last_id"))
    ).drop("last_id")


def get_latest_attempts(responses: DataFrame) -> DataFrame:
    """Keep the latest attempt for each page, even if it failed and an earlier one succeeded."""
    values = struct(*(name for name in responses.columns if name not in PAGE_KEY))
    return (
        responses.groupBy(*PAGE_KEY)
        .agg(max_by(values, "response_id").alias("final"))
        .select(*PAGE_KEY, "final.*")
    )


def extract_records(
    targets: DataFrame,
    size_facets: DataFrame,
    pages: DataFrame,
    profiles: Sequence[str] = PROFILES,
) -> DataFrame:
    """Extract the targets' records from the latest page digests. Columns specific to other profiles are null."""
    extractors = {
        TILE: lambda: tile.extract(targets, pages),
        FEED: lambda: feed.extract(targets, size_facets, pages),
        GRID: lambda: grid.extract(targets, pages),
    }
    profile_dfs = [
        extractors[profile]().select(*_RECORD_COLUMNS, *_PROFILE_COLUMNS[profile])
        for profile in profiles
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        profile_dfs,
    )


def records_to_listings(records: DataFrame) -> DataFrame:
    """Convert extracted records to listings, using the crawl date as the snapshot date."""
    return records.withColumns(
        {"snapshot_date": col("crawl_date"), "row_brand": col("brand")}
    )


def add_request_outcomes(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``outcome``, ``records`` and ``object_key`` to validated requests.

    Records are counted once per selection and page number. The distinct page caps are unioned with those counts
    and take their totals from a running sum, which avoids a join fan-out between requests and records.
    """
    join_keys = [*SELECTION_KEY, "page_cap"]
    is_valid = col("rejection").isNull()
    page_counts = records.groupBy(
        *SELECTION_KEY, col("page_no").alias("page_cap")
    ).count()
    page_caps = requests.filter(is_valid).select(join_keys).distinct()
    cumulative_window = Window.partitionBy(*SELECTION_KEY).orderBy(
        col("page_cap").asc_nulls_last()
    )
    counts = (
        page_counts.unionByName(page_caps, allowMissingColumns=True)
        .withColumn("records", F.sum("count").over(cumulative_window))
        .filter(col("count").isNull())
        .drop("count")
    )

    is_ok = is_valid & col("records").isNotNull()
    return skew_aware_join(requests, counts, join_keys).withColumns(
        {
            "outcome": when(is_ok, "ok")
            .when(is_valid, "empty")
            .otherwise(col("rejection")),
            "records": when(is_valid, coalesce("records", lit(0))),
            "object_key": when(
                is_ok,
                build_object_key(col("crawl_date"), col("brand"), col("category")),
            ),
        }
    )


def get_latest_per_object_key(outcomes: DataFrame) -> DataFrame:
    """Return the latest successful request for each object key, which determines the object's contents."""
    request = struct("request_id", *SELECTION_KEY, "page_cap")
    successful = outcomes.filter(col("outcome") == "ok")
    latest = successful.groupBy("object_key").agg(
        max_by(request, "request_id").alias("request")
    )
    return latest.select("object_key", "request.*")


def get_requested_records(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records of each request's selection, up to its page cap.

    The ``all`` selections are the largest but have only a few object keys per brand and day, so their requests are
    broadcast if small enough. Single-category requests can be numerous, so they use a shuffle join.
    """
    selects_all = (
        col("selector").eqNullSafe(ALL)
        & col("brand").isNotNull()
        & col("crawl_date").isNotNull()
    )
    catalog_records = broadcast_join_if_small(
        records.filter(selects_all), requests.filter(selects_all), SELECTION_KEY
    )
    other_records = skew_aware_join(
        records.filter(~selects_all),
        requests.filter(~selects_all),
        SELECTION_KEY,
        "inner",
    )
    return _filter_within_page_cap(other_records.unionByName(catalog_records))


def get_fetch_outcomes(
    targets: DataFrame, size_facets: DataFrame, responses: DataFrame
) -> DataFrame:
    """Join the planned listing URLs to their fetch attempts and classify each outcome, without reading bodies."""
    planned = (
        plan_initial_fetches(targets, size_facets)
        .select(*PAGE_KEY, "profile")
        .distinct()
    )
    attempts = responses.groupBy(*PAGE_KEY).agg(
        count("*").alias("attempts"), max_by("status", "response_id").alias("status")
    )
    outcome = (
        when(col("attempts").isNull(), "missing")
        .when(col("status").isNull(), "timeout")
        .when(
            tile.is_usable_page() | grid.is_usable_page() | is_profile(FEED), "usable"
        )
        .otherwise("failed")
    )
    return planned.join(attempts, list(PAGE_KEY), "left").select(
        *PAGE_KEY,
        coalesce("attempts", lit(0)).alias("attempts"),
        "status",
        outcome.alias("outcome"),
    )


def crawl_frontier(
    targets: DataFrame, size_facets: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return the URLs that extraction needs next and that have no fetch attempt yet.

    A fetcher can complete a crawl without any storefront-specific logic by fetching these URLs and repeating
    until the frontier is empty. ``kind`` is ``listing``, ``feed``, ``page`` or ``detail``.
    """
    next_page_url = concat(
        "url", lit(grid.PAGE_PARAMETER), (col("pages_read") + 1).cast("string")
    )
    incomplete = grid.resolve_pagination(targets, pages).filter(
        col("stop_reason") == "page_failed"
    )
    urls_by_kind = {
        "listing": plan_initial_fetches(targets, size_facets),
        "feed": feed.resolve_facet_feeds(targets, size_facets, pages).withColumn(
            "url", col("feed_url")
        ),
        "page": incomplete.withColumn("url", next_page_url),
        "detail": tile.get_listing_cards(targets, pages).filter(size("sizes") == 0),
    }
    urls = reduce(
        DataFrame.union,
        (
            df.select(*PAGE_KEY, lit(kind).alias("kind"))
            for kind, df in urls_by_kind.items()
        ),
    )
    return (
        urls.filter(col("url") != "")
        .distinct()
        .join(pages, list(PAGE_KEY), "left_anti")
    )


def _filter_within_page_cap(df: DataFrame) -> DataFrame:
    return df.filter(col("page_cap").isNull() | (col("page_no") <= col("page_cap")))
