"""Deduplicate and normalize raw text listings into one typed record per product and drop.

All brands are processed in one scan and one shuffle. Listings are deduplicated first, with map-side aggregation to
handle skew from heavily repeated products, so parsing and normalization run only on the deduplicated rows.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from shelflake.errors import InvalidRequestError
from shelflake.functions.audiences import to_genders, unisex_if_only_both, unite_genders
from shelflake.functions.extra import pack_extra, unpack_extra
from shelflake.functions.prices import original_or_sale, price_or_zero
from shelflake.functions.sizes import TILE_SIZES, keep_allowed_sizes
from shelflake.functions.text import is_non_empty, or_empty, trim
from shelflake.functions.titles import (
    CLOTHING_KEYWORDS,
    clean_title,
    contains_any_keyword,
    build_search_text,
)
from shelflake.functions.urls import PLACEHOLDER_IMAGE
from shelflake.profiles import FEED, GRID, PROFILES, TILE, when_profile, is_profile
from shelflake.schema import DROP_KEY, PRICE_FIELDS, PRODUCT_FIELDS, RECORD_FIELDS
from shelflake.sources.zones import cast_fields_to_string

DISCARD_REASONS = ("rejected", "missing_id", "excluded")

# The id comes first because Spark sorts by these columns and comparisons short-circuit on the first difference.
_PRODUCT_GROUP_KEY = ("id", *DROP_KEY, "profile", "reason")

# For these fields, a grid record takes the first non-null value instead of the first listing's value.
_COALESCED_FIELDS = ("title", "subtitle", "url", "image", "age_group", "extra")


@dataclass(frozen=True)
class CleaningRules:
    excluded_keywords: tuple[str, ...] = CLOTHING_KEYWORDS
    allowed_sizes: tuple[str, ...] = TILE_SIZES
    placeholder_image: str = PLACEHOLDER_IMAGE


DEFAULT_RULES = CleaningRules()


def discard_reason(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return the reason a listing is discarded, or null if it is valid."""
    is_clothing = contains_any_keyword(
        build_search_text(col("title"), col("subtitle")), rules.excluded_keywords
    )
    return (
        when(col("profile").isNull(), "rejected")
        .when(~is_non_empty(col("id")), "missing_id")
        .when(is_profile(FEED) & is_clothing, "excluded")
    )


def clean_listings(
    listings: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    profiles: Sequence[str] = PROFILES,
) -> DataFrame:
    """Clean the listings whose ``profile`` is in ``profiles``. Missing columns other than ``id`` default to null."""
    counted = clean_and_count(listings.filter(is_profile(*profiles)), rules, profiles)
    return counted.filter(col("reason").isNull()).drop("reason", "listings")


def clean_and_count(
    listings: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    profiles: Sequence[str] = PROFILES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the cleaned records plus one row per drop and discard ``reason``, each with its ``listings`` count.

    The columns in ``within`` extend the deduplication key, so listings that differ in them are never merged.
    """
    if "id" not in listings.columns:
        raise InvalidRequestError("Listings without an id column cannot be cleaned")
    flagged = cast_fields_to_string(listings).withColumn(
        "reason", discard_reason(rules)
    )
    groups = flagged.withColumn("id", when(col("reason").isNull(), col("id"))).groupBy(
        *_PRODUCT_GROUP_KEY, *within
    )
    products = clean_prices(
        merge_listings(groups) if GRID in profiles else keep_first_listings(groups)
    )

    parsed_columns = {
        "gender": to_genders(col("gender")),
        "unpacked": unpack_extra(col("extra")),
    }
    products = products.withColumns(
        {name: when(~is_profile(GRID), value) for name, value in parsed_columns.items()}
    )
    field_exprs = defaultdict(dict)
    for profile in profiles:
        for name, value in _FIELD_CLEANERS[profile](rules).items():
            field_exprs[name][profile] = value
    products = products.withColumns(
        {
            name: when_profile(col(name), **values)
            for name, values in field_exprs.items()
        }
    )
    products = products.withColumn("row_brand", col("brand"))
    return products.select(
        *DROP_KEY,
        *within,
        "profile",
        "record_order",
        *RECORD_FIELDS,
        "reason",
        "listings",
    )


def keep_first_listings(groups: GroupedData) -> DataFrame:
    """Keep the first listing of each product, including its null values."""
    first_listing = min_by(struct("record_order", *PRODUCT_FIELDS), "record_order")
    return groups.agg(
        count("record_order").alias("listings"), first_listing.alias("first")
    ).select("*", "first.*")


def merge_listings(groups: GroupedData) -> DataFrame:
    """Like ``keep_first_listings``, but grid products fill nulls from later listings and collect ``all_genders``."""
    order = col("record_order")
    is_grid = is_profile(GRID)
    return groups.agg(
        count(order).alias("listings"),
        F.min(order).alias("record_order"),
        collect_set(when(is_grid & col("reason").isNull(), col("gender"))).alias(
            "all_genders"
        ),
        *(min_by(name, order).alias(name) for name in (*PRICE_FIELDS, "gender")),
        *(
            min_by(name, when(~is_grid | col(name).isNotNull(), order)).alias(name)
            for name in _COALESCED_FIELDS
        ),
    )


def clean_prices(listings: DataFrame) -> DataFrame:
    """Parse both price columns as numbers. Only tile keeps negative prices; only grid keeps a zero original price."""
    parsed = listings.withColumns(
        {name: price_or_zero(col(name), is_profile(TILE)) for name in PRICE_FIELDS}
    )
    sale = col("price_sale")
    original = col("price_original")
    return parsed.withColumn(
        "price_original",
        when_profile(grid=original, otherwise=original_or_sale(original, sale)),
    )


def summarize_cleaning_outcomes(counted: DataFrame) -> DataFrame:
    """Summarize the output of ``clean_and_count`` per drop. The five outcome counts sum to ``rows_in``."""
    reason = col("reason")
    listing_count = col("listings")
    return counted.groupBy(
        *DROP_KEY, coalesce("profile", lit("unsupported")).alias("profile")
    ).agg(
        F.sum(listing_count).alias("rows_in"),
        *(
            F.sum(when(reason == name, listing_count).otherwise(0)).alias(name)
            for name in DISCARD_REASONS
        ),
        F.sum(when(reason.isNull(), listing_count - 1).otherwise(0)).alias(
            "duplicates"
        ),
        count_if(reason.isNull()).alias("rows_out"),
    )


def _clean_tile_fields(rules: CleaningRules) -> dict[str, Column]:
    sizes = keep_allowed_sizes(coalesce("unpacked.sizes", array()), rules.allowed_sizes)
    return {
        "title": clean_title(col("title")),
        "image": coalesce("image", lit(rules.placeholder_image)),
        "extra": pack_extra(
            category=trim(or_empty(col("unpacked.category"))), sizes=sizes
        ),
    }


def _clean_feed_fields(rules: CleaningRules) -> dict[str, Column]:
    sizes = array_compact(coalesce("unpacked.sizes", array()))
    return {
        "gender": unisex_if_only_both(col("gender")),
        "extra": pack_extra(category=or_empty(col("unpacked.category")), sizes=sizes),
    }


def _clean_grid_fields(rules: CleaningRules) -> dict[str, Column]:
    return {"gender": unite_genders(transform("all_genders", to_genders))}


_FIELD_CLEANERS = {
    TILE: _clean_tile_fields,
    FEED: _clean_feed_fields,
    GRID: _clean_grid_fields,
}
