"""Extraction for grid storefronts: paginated product cards, read up to the first missing, failed or empty page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    inline,
    least,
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
from shelflake.functions.prices import parse_displayed_prices
from shelflake.functions.text import or_empty, trim
from shelflake.functions.urls import resolve_asset_url, prepend_base_url
from shelflake.operators.targets import build_listing_url
from shelflake.profiles import GRID, is_profile
from shelflake.scaling import skew_aware_join
from shelflake.schema import PAGE_KEY
from shelflake.sources.html import (
    Attribute,
    Each,
    Inside,
    Selector,
    Text,
    select_elements,
)

# Pagination query parameter and HTML selectors for a page of product cards.
PAGE_PARAMETER = "?page="
_CARDS = Each(
    Selector(("div",), ("grid__item",)),
    {
        "id": Attribute("data-product-id"),
        "href": Attribute("href", Selector(("a",), ("grid-product__link",))),
        "src": Attribute("src", Selector(("img",), ("grid-product__image",))),
        "title": Text(Selector(("div",), ("grid-product__title",))),
        "price": Text(Selector(("div",), ("grid-product__price",)), separator=" "),
    },
)
_LINKS = Each(
    Selector(("a",)),
    {
        "text": Text(verbatim=True),
        "in_pagination": Inside(Selector(("div",), ("pagination",))),
    },
)

_NUMBERED_URL = rf"(?s)\A(.*)\Q{PAGE_PARAMETER}\E([1-9][0-9]{{0,8}})\z"
_MAX_INT = 2**31 - 1


def is_usable_page() -> Column:
    return is_profile(GRID) & (col("status") == 200)


def page_digest() -> dict[str, Column]:
    """Return the columns parsed from a response: cards and highest linked page number. Null if the request failed."""
    page = select_elements(
        when(is_usable_page(), col("body")), cards=_CARDS, links=_LINKS
    )

    def parse_page_number(link: Column) -> Column:
        is_page_link = link["in_pagination"] & link["text"].rlike(r"\A[0-9]+\z")
        return when(is_page_link, coalesce(link["text"].try_cast("int"), lit(_MAX_INT)))

    total_pages = coalesce(
        array_max(transform(page["links"], parse_page_number)), lit(1)
    )
    cards = F.filter(page["cards"], lambda card: card["id"].isNotNull())
    return {
        "total_pages": when(is_usable_page(), total_pages),
        "grid_cards": when(is_usable_page(), cards),
    }


def resolve_pagination(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each grid target's landing ``url``, ``total_pages``, ``pages_read`` and ``stop_reason``."""
    landing_pages = targets.filter(is_profile(GRID)).withColumn(
        "url", build_listing_url()
    )
    pagination = landing_pages.join(
        _compute_pagination_limits(pages), list(PAGE_KEY), "left"
    )

    total_pages = col("total_pages")
    valid_page_count = coalesce(col("bad_page") - 1, lit(0))
    stop_reason = (
        when(total_pages.isNull(), "landing_failed")
        .when(valid_page_count >= total_pages, "complete")
        .when(col("bad_page_is_empty"), "empty_page")
        .otherwise("page_failed")
    )
    pages_read = least(valid_page_count, coalesce(total_pages, lit(0)))
    pagination = pagination.withColumns(
        {"pages_read": pages_read, "stop_reason": stop_reason}
    )
    return pagination.drop("bad_page", "bad_page_is_empty")


def build_pagination_report(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Report the pages read, the number of ``cards`` found and the reason pagination stopped for each category."""
    group_columns = [
        "brand",
        "crawl_date",
        "category",
        "total_pages",
        "pages_read",
        "stop_reason",
    ]
    pagination = resolve_pagination(targets, pages).select(*group_columns, "url")
    card_counts = _filter_pages_read(pagination, pages).select(
        *group_columns, size("grid_cards").alias("cards")
    )
    card_counts = card_counts.unionByName(
        pagination.select(*group_columns, lit(0).alias("cards"))
    )
    return card_counts.groupBy(group_columns).agg(F.sum("cards").alias("cards"))


def extract(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Extract one record per card from the pages read for each grid target."""
    cards = _filter_pages_read(resolve_pagination(targets, pages), pages)
    cards = cards.select("*", posexplode("grid_cards").alias("card_index", "card"))

    card = col("card")
    card_pos = col("card_index") + 1
    base_url = col("base_url")
    sale_price, original_price = parse_displayed_prices(card["price"])
    return cards.withColumns(
        {
            "card_pos": card_pos,
            "record_order": array(coalesce("category_id", lit(0)), "page_no", card_pos),
            "id": trim(card["id"]),
            "title": or_empty(card["title"]),
            "subtitle": or_empty(col("subtitle")),
            "url": prepend_base_url(or_empty(card["href"]), base_url),
            "image": resolve_asset_url(card["src"], base_url),
            "price_sale": sale_price,
            "price_original": original_price,
            "extra": pack_extra(category_path=col("category")),
        }
    )


def _is_numbered_page() -> Column:
    return col("grid_cards").isNotNull() & col("url").rlike(_NUMBERED_URL)


def _extract_landing_url() -> Column:
    return regexp_extract("url", _NUMBERED_URL, 1).alias("url")


def _extract_page_number() -> Column:
    return regexp_extract("url", _NUMBERED_URL, 2).try_cast("int")


def _get_numbered_pages(pages: DataFrame) -> DataFrame:
    """Return the usable numbered pages, keyed by the ``url`` of their landing page."""
    numbered = pages.filter(_is_numbered_page())
    return numbered.select(
        "brand",
        "crawl_date",
        _extract_landing_url(),
        _extract_page_number().alias("page_no"),
        "grid_cards",
    )


def _compute_pagination_limits(pages: DataFrame) -> DataFrame:
    """Compute each landing page's ``total_pages`` and its first missing, failed or empty page in a single pass.

    The only candidates are page 1, each usable page and the page after it. Checking just those keeps the work
    proportional to the captured pages, regardless of the reported page count, and avoids a window over a category.
    """
    null_int = lit(None).cast("int")
    candidate_page_no = col("wanted")

    def build_candidate(
        url: Column,
        page_no: Column,
        card_count: Column = null_int,
        total_pages: Column = null_int,
    ) -> Column:
        return struct(
            url,
            page_no.alias("wanted"),
            card_count.alias("cards"),
            total_pages.alias("total_pages"),
        )

    first_page = build_candidate(col("url"), lit(1), total_pages=col("total_pages"))
    current_and_next = build_candidate(
        _extract_landing_url(), _extract_page_number(), size("grid_cards")
    ), build_candidate(_extract_landing_url(), _extract_page_number() + 1)
    candidate_array = when(
        _is_numbered_page(), array(first_page, *current_and_next)
    ).otherwise(array(first_page))
    candidates = pages.filter(col("total_pages").isNotNull()).select(
        "brand", "crawl_date", inline(candidate_array)
    )

    total_pages = F.max("total_pages").alias("total_pages")
    is_empty = col("cards").eqNullSafe(0)
    bad_page = when(col("cards").isNull() | is_empty, candidate_page_no)
    return (
        candidates.groupBy(*PAGE_KEY, candidate_page_no)
        .agg(total_pages, F.max("cards").alias("cards"))
        .groupBy(*PAGE_KEY)
        .agg(
            total_pages,
            F.min(bad_page).alias("bad_page"),
            min_by(is_empty, bad_page).alias("bad_page_is_empty"),
        )
    )


def _filter_pages_read(pagination: DataFrame, pages: DataFrame) -> DataFrame:
    return skew_aware_join(
        _get_numbered_pages(pages), pagination, PAGE_KEY, "inner"
    ).filter(col("page_no") <= col("pages_read"))
