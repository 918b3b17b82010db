"""Extraction for feed storefronts, where each size page links to a JSON feed. Runs entirely in the JVM."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_set,
    flatten,
    from_json,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)

from shelflake.functions.extra import pack_extra
from shelflake.functions.json_text import is_json, parse_object, text_value
from shelflake.functions.sizes import sort_sizes
from shelflake.functions.text import null_if_empty, or_empty
from shelflake.functions.urls import resolve_feed_url
from shelflake.operators.targets import SELECTION_KEY, plan_facet_fetches
from shelflake.profiles import FEED, is_profile, with_profile
from shelflake.scaling import skew_aware_join
from shelflake.schema import PAGE_KEY, PRICE_FIELDS

# The script tag holding a size page's state, the JSON path to the feed link within it, and the feed schema.
_STATE_SCRIPT = '<script id="__NEXT_DATA__"'
_LINK_PATH = ("props", "pageProps", "initialState", "Wall", "pageData", "next")
_FEED_SCHEMA = """
    productGroupings array<struct<products: array<struct<
        productCode: string,
        copy: struct<title: string, subTitle: string>,
        pdpUrl: struct<url: string>,
        colorwayImages: struct<portraitURL: string>,
        prices: struct<currentPrice: double, initialPrice: double>,
        displayColors: struct<colorDescription: string>,
        featuredAttributes: array<string>
    >>>>
"""
_FLAGS = {"best_seller": "BEST_SELLER", "out_of_stock": "OUT_OF_STOCK"}

# Captures the content of the first state script that is not nested in a comment or another script.
_STATE_PATTERN = (
    rf"(?s)\A(?:[^<]++|(?!{_STATE_SCRIPT})(?:<!--.*?(?:-->|\z)|(?i:<script\b.*?(?:</script|\z))|<))*+"
    rf"{_STATE_SCRIPT}[^>]*>(.*?)</script>"
)


def page_digest() -> dict[str, Column]:
    """Return the columns parsed from a response, regardless of status: feed link, HTML flag and feed entries."""
    body = when(is_profile(FEED), col("body"))
    return {
        "feed_link": _extract_feed_link(body),
        "is_html": _is_html(),
        "feed_entries": _parse_raw_entries(body),
    }


def parse_captured_entries(responses: DataFrame, storefronts: DataFrame) -> DataFrame:
    """Parse the entries of every captured feed, keeping the per-size prices and flags that merging discards."""
    feeds = with_profile(responses, storefronts).filter(is_profile(FEED)).drop("url")
    entries = _explode_entries(feeds, _parse_raw_entries(col("body")))
    return entries.fillna(0.0, list(PRICE_FIELDS)).drop("body")


def resolve_facet_feeds(
    targets: DataFrame, size_facets: DataFrame, pages: DataFrame
) -> DataFrame:
    """Resolve each size page to its ``feed_url`` and ``feed_entries``. ``outcome`` is ``ok`` or the failure reason."""
    links = pages.select(*PAGE_KEY, "feed_link", lit(True).alias("has_page"))
    feeds = pages.select(
        "brand", "crawl_date", col("url").alias("feed_url"), "is_html", "feed_entries"
    )
    facets = plan_facet_fetches(targets, size_facets).join(
        links, list(PAGE_KEY), "left"
    )
    facets = facets.withColumn(
        "feed_url", resolve_feed_url(col("feed_link"), col("api_base"))
    )
    outcome = (
        when(col("has_page").isNull(), "no_page")
        .when(col("feed_url").isNull(), "no_link")
        .when(col("is_html").isNull(), "no_feed")
        .when(col("is_html"), "blocked")
        .when(col("feed_entries").isNull(), "bad_json")
        .otherwise("ok")
    )
    return skew_aware_join(
        facets, feeds, ["brand", "crawl_date", "feed_url"]
    ).withColumn("outcome", outcome)


def extract(targets: DataFrame, size_facets: DataFrame, pages: DataFrame) -> DataFrame:
    """Extract one record per selection and id, merging the entries that feeds list for each available size."""
    facets = resolve_facet_feeds(targets, size_facets, pages).drop("url", "subtitle")
    entries = _explode_entries(facets, col("feed_entries"))
    return merge_variants(
        entries.withColumn(
            "record_order", array("category_id", "facet_id", "entry_pos")
        )
    )


def merge_variants(entries: DataFrame) -> DataFrame:
    """Aggregate per-size entries into products, keeping the first entry's fields, the lowest prices and all sizes."""
    record_order = col("record_order")
    attributes = struct(
        "title", "subtitle", "url", "image", "category", "gender", "age_group"
    )
    products = entries.groupBy(*SELECTION_KEY, "profile", "id").agg(
        F.min(record_order).alias("record_order"),
        min_by(attributes, record_order).alias("first"),
        sort_sizes(collect_set("size_label")).alias("sizes"),
        *(coalesce(F.min(name), lit(0.0)).alias(name) for name in PRICE_FIELDS),
        *(
            min_by(name, when(col(name).isNotNull(), record_order)).alias(name)
            for name in ("colour", *_FLAGS)
        ),
    )
    extra = pack_extra(
        category=col("first.category"),
        sizes=col("sizes"),
        colorDescription=col("colour"),
        **{name: col(name) for name in _FLAGS},
    )
    return products.select("*", "first.*", extra.alias("extra")).drop("first")


def _is_html() -> Column:
    """Check whether the response is HTML. For a feed URL, this means the crawler was blocked."""
    return or_empty(col("content_type")).startswith("text/html")


def _extract_feed_link(body: Column) -> Column:
    schema = reduce(
        lambda inner, name: f"struct<{name}: {inner}>", reversed(_LINK_PATH), "variant"
    )

    def parse_link(state: Column) -> Column:
        return reduce(operator.getitem, _LINK_PATH, parse_object(state, schema))

    # Wrap the script in an array so it is extracted and parsed only once, however often the checks reference it.
    states = array(regexp_extract(body, _STATE_PATTERN, 1))
    return when(
        body.contains(_STATE_SCRIPT),
        transform(transform(states, parse_link), text_value)[0],
    )


def _parse_raw_entries(body: Column) -> Column:
    """Return all entries of a feed in order, or null if the response is blocked or is not JSON."""
    groupings = from_json(body, _FEED_SCHEMA)["productGroupings"]
    entries = flatten(array_compact(groupings["products"]))
    return when(~_is_html() & is_json(body), coalesce(entries, array()))


def _explode_entries(feeds: DataFrame, raw_entries: Column) -> DataFrame:
    """Explode feeds into one row per entry. Missing prices stay null so that ``min`` ignores them."""
    entry = col("entry")
    featured_attributes = entry["featuredAttributes"]
    flags = {
        name: array_position(featured_attributes, flag) > 0
        for name, flag in _FLAGS.items()
    }
    return (
        feeds.select("*", posexplode(raw_entries).alias("entry_pos", "entry"))
        .withColumns(
            {
                "entry_pos": col("entry_pos") + 1,
                "id": or_empty(entry["productCode"]),
                "title": or_empty(entry["copy"]["title"]),
                "subtitle": entry["copy"]["subTitle"],
                "url": or_empty(entry["pdpUrl"]["url"]),
                "image": or_empty(entry["colorwayImages"]["portraitURL"]),
                "price_sale": entry["prices"]["currentPrice"],
                "price_original": entry["prices"]["initialPrice"],
                "colour": null_if_empty(entry["displayColors"]["colorDescription"]),
                **{
                    name: when(size(featured_attributes) > 0, has_flag)
                    for name, has_flag in flags.items()
                },
            }
        )
        .drop("entry")
    )
