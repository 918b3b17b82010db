"""Queries that extract records from captured responses and report on the crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit

from shelflake.lakehouse import Lakehouse
from shelflake.operators import extraction, feed, grid, targets, tile
from shelflake.operators.targets import CrawlConfig, build_all_targets, get_crawl_days
from shelflake.plans.by_key import run_requests
from shelflake.plans.daily_run import run_daily_pipeline
from shelflake.plans.extraction import (
    extract_catalog,
    parse_final_pages,
    get_pending_fetches,
    serve_requests,
)
from shelflake.profiles import FEED, GRID, TILE
from shelflake.queries.shared import (
    DESCRIPTION_COLUMNS,
    select_flattened,
    restore_column_types,
    with_category_and_sizes,
)
from shelflake.scaling import skew_aware_join
from shelflake.schema import PRICE_FIELDS
from shelflake.sources.tables import Tables
from shelflake.sources.zones import from_file_layout


def extract_on_request(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate and run every extraction request, land its records and return its outcome."""
    requests = Tables(spark, sf_dir).read("extract_requests")
    outcomes = serve_requests(
        Lakehouse.scratch(spark), *_load_crawl_inputs(spark, sf_dir), requests
    )
    return outcomes.select("request_id", "outcome", "records", "object_key")


def run_on_request(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract, clean and validate each request by object key, and return the stored records joined to the report."""
    lakehouse = Lakehouse.scratch(spark)
    report = run_requests(
        lakehouse,
        *_load_crawl_inputs(spark, sf_dir),
        Tables(spark, sf_dir).read("extract_requests")
    )
    stored = from_file_layout(
        lakehouse.cleaned_files.read(), ["object_key"]
    ).withColumnRenamed("object_key", "cleaned_key")
    records = with_category_and_sizes(
        restore_column_types(stored.filter(col("record_order").isNotNull()))
    )
    product_columns = (
        "id",
        "title",
        "subtitle",
        *PRICE_FIELDS,
        "gender",
        "age_group",
        "sizes",
    )
    joined = skew_aware_join(
        records, report, ["brand", "snapshot_date", "cleaned_key"], "inner"
    )
    return select_flattened(
        joined,
        "object_key",
        "request_id",
        "brand",
        *product_columns,
        "extracted",
        "cleaned",
        "passed"
    )


def extract_tile_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract and land one record per card of every tile listing."""
    records = _extract(spark, sf_dir, TILE)
    return select_flattened(
        records,
        "brand",
        "crawl_date",
        "category",
        "card_pos",
        *DESCRIPTION_COLUMNS,
        "sizes"
    )


def extract_feed_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract and land one record per product of every feed brand, merging its size variants."""
    records = _extract(spark, sf_dir, FEED)
    extra_columns = ("category", "sizes", "colour", "best_seller", "out_of_stock")
    return select_flattened(
        records, "brand", "crawl_date", *DESCRIPTION_COLUMNS, *extra_columns
    )


def extract_grid_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract and land one record per card on the pages of every grid category."""
    records = _extract(spark, sf_dir, GRID)
    return select_flattened(
        records,
        "brand",
        "crawl_date",
        "category",
        "page_no",
        "card_pos",
        *DESCRIPTION_COLUMNS
    )


def daily_brand_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract, clean and validate all brands, and return the records written to the clean zone."""
    records = run_daily_pipeline(
        Lakehouse.scratch(spark), *_load_crawl_inputs(spark, sf_dir)
    ).records
    records = with_category_and_sizes(records).withColumnRenamed(
        "snapshot_date", "crawl_date"
    )
    return select_flattened(
        records, "brand", "crawl_date", *DESCRIPTION_COLUMNS, "category", "sizes"
    )


def daily_run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily job and return its stored report: each drop's status, row counts and failed checks."""
    lakehouse = Lakehouse.scratch(spark)
    run_daily_pipeline(lakehouse, *_load_crawl_inputs(spark, sf_dir))
    failed_checks = F.filter("checks", lambda check: ~check["passed"])["check_name"]
    report = lakehouse.drop_reports.read().withColumn("failed_checks", failed_checks)
    return select_flattened(
        report,
        "brand",
        "snapshot_date",
        "status",
        "rows_in",
        "rows_cleaned",
        "failed_checks",
    )


def tile_card_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the absolute product and image URLs of every captured tile card."""
    return _load_tile_cards(spark, sf_dir, "url", "image")


def tile_card_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the title of every captured tile card and its source in the markup."""
    return _load_tile_cards(spark, sf_dir, "title", "title_source")


def tile_card_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the prices of every captured tile card and the markup variant each was parsed from."""
    return _load_tile_cards(
        spark, sf_dir, *PRICE_FIELDS, "sale_source", "original_source"
    )


def detail_page_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the available sizes on each captured detail page."""
    config, responses = _load_crawl_inputs(spark, sf_dir)
    return select_flattened(
        tile.parse_captured_sizes(responses, config.storefronts),
        "response_id",
        "url",
        "scoped",
        "sizes",
    )


def feed_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every entry of every captured feed, before size variants are merged."""
    config, responses = _load_crawl_inputs(spark, sf_dir)
    text_columns = ("id", "title", "subtitle", "url", "image")
    return feed.parse_captured_entries(responses, config.storefronts).select(
        "response_id",
        "entry_pos",
        *text_columns,
        *PRICE_FIELDS,
        "colour",
        "best_seller",
        "out_of_stock"
    )


def feed_endpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feed URL for each size page, and the reason if it yielded no products."""
    config, responses = _load_crawl_inputs(spark, sf_dir)
    pages = parse_final_pages(responses, config, [FEED])
    facets = feed.resolve_facet_feeds(
        build_all_targets(config, get_crawl_days(responses)), config.size_facets, pages
    )
    entry_count = coalesce(array_size("feed_entries"), lit(0)).cast("bigint")
    return facets.select(
        "facet_id", "crawl_date", "feed_url", "outcome", entry_count.alias("entries")
    )


def grid_page_walk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the pages read and the pagination stop reason for each grid category, to detect truncated catalogs."""
    config, responses = _load_crawl_inputs(spark, sf_dir)
    report = grid.build_pagination_report(
        build_all_targets(config, get_crawl_days(responses)),
        parse_final_pages(responses, config, [GRID]),
    )
    return report.select(
        "brand",
        "crawl_date",
        "category",
        "total_pages",
        "pages_read",
        "cards",
        "stop_reason",
    )


def request_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the listing URLs for each extraction request, in fetch order."""
    tables = Tables(spark, sf_dir)
    return targets.build_request_plan(
        tables.read("extract_requests"), CrawlConfig.read(tables)
    )


def fetch_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which listing URLs of a full crawl are missing, failed or needed retries."""
    tables = Tables(spark, sf_dir)
    config = CrawlConfig.read(tables)
    responses = tables.read("responses")
    return extraction.get_fetch_outcomes(
        build_all_targets(config, get_crawl_days(responses)),
        config.size_facets,
        responses,
    )


def crawl_frontier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the listings, feeds, paginated pages and detail pages still to be fetched for a complete crawl."""
    return get_pending_fetches(*_load_crawl_inputs(spark, sf_dir))


def _load_crawl_inputs(
    spark: SparkSession, sf_dir: str
) -> tuple[CrawlConfig, DataFrame]:
    tables = Tables(spark, sf_dir)
    return CrawlConfig.read(tables), tables.read("responses", spread=True)


def _extract(spark: SparkSession, sf_dir: str, profile: str) -> DataFrame:
    return extract_catalog(
        Lakehouse.scratch(spark), *_load_crawl_inputs(spark, sf_dir), [profile]
    ).records


def _load_tile_cards(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    config, responses = _load_crawl_inputs(spark, sf_dir)
    return tile.parse_captured_cards(responses, config.storefronts).select(
        "response_id", "card_pos", "id", *columns
    )
