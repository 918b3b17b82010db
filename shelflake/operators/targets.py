"""Resolve the crawl configuration and requests into crawl targets and listing page URLs.

A *selection* is a brand, a day and a ``selector``, which is ``all`` or the name of one category. A *target* is
one category of a selection, with the settings of its storefront and category.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    lit,
    lower,
    when,
)

from shelflake.functions.text import is_non_empty, trim
from shelflake.profiles import FEED, GRID, when_profile, is_profile
from shelflake.scaling import collect_distinct_days, skew_aware_join, add_row_numbers
from shelflake.sources.tables import Tables

ALL = "all"
SELECTION_KEY = ("brand", "crawl_date", "selector")

# URL components of a storefront's category listing page.
TILE_LISTING_SUFFIX = "/?sz=200"
GRID_COLLECTIONS_PATH = "/collections"

_CATEGORY_COLUMNS = ("category_id", "category", "gender", "age_group", "subtitle")


@dataclass(frozen=True)
class CrawlConfig:
    storefronts: DataFrame
    categories: DataFrame
    size_facets: DataFrame

    @classmethod
    def read(cls, tables: Tables) -> "CrawlConfig":
        return cls(
            tables.read("storefronts"),
            tables.read("categories"),
            tables.read("size_facets"),
        )


def get_crawl_days(responses: DataFrame) -> list[date]:
    """Return the distinct crawl dates in ``responses``."""
    return collect_distinct_days(responses, "crawl_date")


def cross_join_crawl_days(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Cross join configuration rows with ``days``, added as ``crawl_date``."""
    return df.withColumn("crawl_date", explode(lit(list(days)).cast("array<date>")))


def build_all_targets(config: CrawlConfig, days: Sequence[date]) -> DataFrame:
    """Build a target for every category of every storefront on each of the given days."""
    targets = config.categories.select("brand", *_CATEGORY_COLUMNS).join(
        config.storefronts, "brand"
    )
    return cross_join_crawl_days(targets.withColumn("selector", lit(ALL)), days)


def build_selected_targets(config: CrawlConfig, selections: DataFrame) -> DataFrame:
    """Expand rows of ``brand`` and ``selector`` into targets.

    Tile and grid storefronts accept any path, so for those profiles an unconfigured category becomes a target
    with empty settings.
    """
    selections = selections.join(config.storefronts, "brand")
    wildcard_targets = selections.filter(col("selector") == ALL)
    wildcard_targets = skew_aware_join(
        config.categories.select("brand", *_CATEGORY_COLUMNS),
        wildcard_targets,
        ["brand"],
        "inner",
    )

    is_configured = col("category_id").isNotNull()
    named_targets = (
        selections.filter(col("selector") != ALL)
        .join(_get_categories_by_selector(config), ["brand", "selector"], "left")
        .filter(is_configured | ~is_profile(FEED))
    )
    defaults = {
        "category": col("selector"),
        "gender": array(),
        "age_group": "",
        "subtitle": "",
    }
    named_targets = named_targets.withColumns(
        {
            name: when(is_configured, col(name)).otherwise(value)
            for name, value in defaults.items()
        }
    )
    return wildcard_targets.unionByName(named_targets)


def build_listing_url() -> Column:
    """Build the URL of the first listing page of a tile or grid target."""
    base_url = col("base_url")
    category = col("category")
    return when_profile(
        tile=concat(base_url, category, lit(TILE_LISTING_SUFFIX)),
        grid=concat(base_url, lit(GRID_COLLECTIONS_PATH), category),
    )


def plan_facet_fetches(targets: DataFrame, size_facets: DataFrame) -> DataFrame:
    """Return one row per feed target and size facet, with the ``url`` of that facet's page."""
    facets = targets.filter(is_profile(FEED)).join(size_facets, "category_id")
    return facets.withColumn("url", concat("base_url", "facet_path"))


def plan_initial_fetches(targets: DataFrame, size_facets: DataFrame) -> DataFrame:
    """Return one row per seed ``url`` of each target."""
    listings = targets.filter(~is_profile(FEED)).withColumn("url", build_listing_url())
    return listings.unionByName(
        plan_facet_fetches(targets, size_facets), allowMissingColumns=True
    )


def resolve_requests(requests: DataFrame, config: CrawlConfig) -> DataFrame:
    """Deduplicate requests and resolve each to its selection, with a ``rejection`` reason if it is invalid."""
    raw_category = col("category")
    lower_category = lower("category")
    selector = when(
        (lower_category == ALL) | is_profile(FEED), lower_category
    ).otherwise(raw_category)
    requests = (
        requests.distinct()
        .withColumns({"brand": lower("brand"), "crawl_date": col("run_date")})
        .join(config.storefronts.select("brand", "profile"), "brand", "left")
        .withColumn("selector", selector)
    )
    category_lookup = _get_categories_by_selector(config).select(
        "brand", "selector", "category_id"
    )
    rejection = (
        when(~is_non_empty(raw_category), "no_category")
        .when(col("profile").isNull(), "unknown_brand")
        .when(
            is_profile(FEED) & (lower_category != ALL) & col("category_id").isNull(),
            "unknown_category",
        )
    )
    return (
        skew_aware_join(requests, category_lookup, ["brand", "selector"])
        .withColumn("rejection", rejection)
        .drop("category_id")
    )


def validate_requests(requests: DataFrame, config: CrawlConfig) -> DataFrame:
    """Resolve requests and validate their page limit. A null ``page_cap`` means no limit."""
    max_pages = trim(col("max_pages"))
    limit = max_pages.try_cast("bigint")
    return resolve_requests(requests, config).withColumns(
        {
            "rejection": when(
                ~max_pages.rlike(r"\A[+-]?[0-9]+\z"), "bad_pages"
            ).otherwise(col("rejection")),
            "page_cap": when(is_profile(GRID) & (limit > 0), limit),
        }
    )


def build_request_plan(requests: DataFrame, config: CrawlConfig) -> DataFrame:
    """Return the URLs to fetch for each valid request, numbered in crawl order.

    Each distinct selection is expanded and numbered once, regardless of how many requests share it.
    """
    selection_keys = ["brand", "selector"]
    valid_requests = (
        resolve_requests(requests, config)
        .filter(col("rejection").isNull())
        .select("request_id", *selection_keys)
    )
    targets = build_selected_targets(
        config, valid_requests.select(selection_keys).distinct()
    )
    fetches = plan_initial_fetches(targets, config.size_facets)
    fetches = fetches.select(
        *selection_keys, "category_id", "facet_id", "category", "size_label", "url"
    )
    fetches = add_row_numbers(
        fetches, selection_keys, ["category_id", "facet_id"], "fetch_pos"
    )
    return skew_aware_join(valid_requests, fetches, selection_keys, "inner").select(
        "request_id",
        col("fetch_pos").cast("int"),
        "brand",
        "category",
        "size_label",
        "url",
    )


def _get_categories_by_selector(config: CrawlConfig) -> DataFrame:
    """Return one row per category and matching ``selector``. Feed categories also match their legacy path."""
    selectors = array_compact(
        array("category", when(is_profile(FEED), col("legacy_path")))
    )
    categories = config.categories.join(
        config.storefronts.select("brand", "profile"), "brand"
    )
    return categories.select(
        "brand", explode(selectors).alias("selector"), *_CATEGORY_COLUMNS
    )
