"""Jobs that extract and land product records."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index

from shelflake.errors import NoInputError
from shelflake.lakehouse import Lakehouse
from shelflake.operators.extraction import (
    records_to_listings,
    estimate_attempts_per_page,
    crawl_frontier,
    parse_responses,
    extract_records,
    get_latest_attempts,
    get_latest_per_object_key,
    add_request_outcomes,
    get_requested_records,
    prune_retries,
)
from shelflake.operators.grid import PAGE_PARAMETER
from shelflake.operators.targets import (
    ALL,
    SELECTION_KEY,
    CrawlConfig,
    build_all_targets,
    get_crawl_days,
    cross_join_crawl_days,
    plan_initial_fetches,
    build_selected_targets,
    validate_requests,
)
from shelflake.profiles import PROFILES, is_profile
from shelflake.scaling import (
    collect_if_small,
    broadcast_join_collected,
    broadcast_join_if_small,
)
from shelflake.schema import PAGE_KEY
from shelflake.sources.formats import WriteResult
from shelflake.sources.lake import matches_object_key
from shelflake.sources.zones import (
    cast_fields_to_string,
    from_file_layout,
    to_file_layout,
)
from shelflake.workspace import materialize

_log = logging.getLogger(__name__)

REQUEST_COLUMNS = ("object_key", "request_id")
_CRAWL_KEY = ("brand", "crawl_date")

# At or above this many attempts per page, pruning superseded attempts is worth an extra scan of the URLs.
_RETRY_STORM_THRESHOLD = 1.5


@dataclass(frozen=True)
class Extraction:
    """The landed ``records`` and all attempted ``drops``. Empty drops have a ``rows_in`` of 0."""

    records: DataFrame
    drops: DataFrame
    written: WriteResult


def parse_final_pages(
    responses: DataFrame, config: CrawlConfig, profiles: Sequence[str] = PROFILES
) -> DataFrame:
    """Parse the responses once and materialize the latest attempt per page for downstream joins."""
    return materialize(
        get_latest_attempts(parse_responses(responses, config.storefronts, profiles))
    )


def parse_required_pages(
    responses: DataFrame, config: CrawlConfig, targets: DataFrame
) -> DataFrame:
    """Like ``parse_final_pages``, but for category-level requests, parse only pages reachable from those categories.

    If there are too many URLs to broadcast, parse the brand's whole day instead to avoid shuffling response bodies.
    Both paths produce the same records.
    """

    def parse_full_crawls(crawls: DataFrame) -> DataFrame:
        return parse_final_pages(
            prune_retries(broadcast_join_if_small(responses, crawls, _CRAWL_KEY)),
            config,
        )

    full_crawls = targets.filter(col("selector") == ALL).select(*_CRAWL_KEY).distinct()
    category_targets = broadcast_join_if_small(
        targets, full_crawls, _CRAWL_KEY, "left_anti"
    )
    linked_pages = (
        None
        if category_targets.isEmpty()
        else _parse_linked_pages(responses, config, category_targets)
    )
    if linked_pages is None:
        return parse_full_crawls(targets.select(*_CRAWL_KEY).distinct())
    return linked_pages.unionByName(parse_full_crawls(full_crawls))


def extract_catalog(
    house: Lakehouse,
    config: CrawlConfig,
    responses: DataFrame,
    profiles: Sequence[str] = PROFILES,
    day: date | None = None,
) -> Extraction:
    """Extract all categories for one day, or for every captured day, and land the records in the raw zone.

    Failed pages are skipped. A drop with no records is reported, and its existing partition is left unchanged.
    """
    responses, days = _select_responses_to_parse(responses, day)
    pages = parse_final_pages(responses, config, profiles)
    records = materialize(
        extract_records(
            build_all_targets(config, days), config.size_facets, pages, profiles
        )
    )
    if records.isEmpty():
        _log.warning(
            "Extraction found no records for the profiles %s; nothing is landed",
            ", ".join(profiles),
        )
        write_result = WriteResult(0, house.raw.path)
    else:
        write_result = house.raw.write(records_to_listings(records))

    attempted = cross_join_crawl_days(
        config.storefronts.filter(is_profile(*profiles)), days
    )
    drops = attempted.join(
        records.groupBy("brand", "crawl_date").count(), ["brand", "crawl_date"], "left"
    ).select(
        "brand",
        col("crawl_date").alias("snapshot_date"),
        coalesce("count", lit(0)).alias("rows_in"),
    )
    return Extraction(records, drops, write_result)


def serve_requests(
    house: Lakehouse, config: CrawlConfig, responses: DataFrame, requests: DataFrame
) -> DataFrame:
    """Run a batch of extraction requests and return each with its ``outcome``, ``records`` and ``object_key``.

    Each distinct selection is extracted once. Its records are upserted under the object key of its latest request,
    within and across runs. Rejected and empty requests write nothing.
    """
    requests = materialize(validate_requests(requests, config))
    selections = (
        requests.filter(col("rejection").isNull()).select(*SELECTION_KEY).distinct()
    )
    targets = materialize(build_selected_targets(config, selections))
    records = materialize(
        extract_records(
            targets,
            config.size_facets,
            parse_required_pages(responses, config, targets),
        )
    )
    outcomes = materialize(add_request_outcomes(requests, records))

    if days := get_crawl_days(records):
        landed = house.requested.read(col("snapshot_date").isin(days))
        landed = landed.groupBy("object_key").agg(
            F.max("request_id").alias("landed_id")
        )
        latest = get_latest_per_object_key(outcomes).join(landed, "object_key", "left")
        latest = materialize(
            latest.filter(col("request_id") >= coalesce("landed_id", "request_id"))
        )
        house.requested.upsert(
            to_file_layout(
                records_to_listings(get_requested_records(latest, records)),
                REQUEST_COLUMNS,
            )
        )
    return outcomes


def find_listings_by_key(house: Lakehouse, object_key: str) -> DataFrame:
    """Return the listings stored under an object key, reading only the partitions for its date."""
    return from_file_layout(
        house.requested.read(matches_object_key(object_key)), REQUEST_COLUMNS
    )


def get_pending_fetches(
    config: CrawlConfig, responses: DataFrame, day: date | None = None
) -> DataFrame:
    """Return the pages still to fetch for one day (even if it has no responses yet), or for every captured day."""
    responses, days = _select_responses_to_parse(responses, day)
    return crawl_frontier(
        build_all_targets(config, days),
        config.size_facets,
        parse_final_pages(responses, config),
    )


def land_listings(house: Lakehouse, listings: DataFrame) -> WriteResult:
    """Land listings from any source in the raw zone, overwriting their drops. Empty strings are stored as null."""
    if listings.isEmpty():
        raise NoInputError("There are no listings to land")
    return house.raw.write(cast_fields_to_string(listings))


def _select_responses_to_parse(
    responses: DataFrame, day: date | None
) -> tuple[DataFrame, list[date]]:
    """Return the responses for one day or all days, and the days to extract. Prune retries if they are frequent."""
    if day:
        responses = responses.filter(col("crawl_date") == day)
    attempts_by_day = estimate_attempts_per_page(responses)
    if max(attempts_by_day.values(), default=0) >= _RETRY_STORM_THRESHOLD:
        responses = prune_retries(responses)
    return responses, [day] if day else sorted(attempts_by_day)


def _parse_linked_pages(
    responses: DataFrame, config: CrawlConfig, targets: DataFrame
) -> DataFrame | None:
    """Parse the targets' paginated listings, then the feeds and detail pages they link to.

    Returns None if there are too many URLs to broadcast.
    """
    url_stem = substring_index("url", PAGE_PARAMETER, 1).alias("stem")
    seed_urls = collect_if_small(
        plan_initial_fetches(targets, config.size_facets)
        .select(*_CRAWL_KEY, url_stem)
        .distinct()
    )
    if seed_urls is None:
        return None
    listings = parse_final_pages(
        broadcast_join_collected(
            responses.select("*", url_stem), seed_urls, seed_urls.column_names
        ),
        config,
    )
    links = collect_if_small(
        crawl_frontier(targets, config.size_facets, listings)
        .select(*PAGE_KEY)
        .distinct()
    )
    if links is None:
        return None
    return listings.unionByName(
        parse_final_pages(broadcast_join_collected(responses, links, PAGE_KEY), config)
    )
