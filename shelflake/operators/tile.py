"""Extract tile storefronts: product cards from one listing page per category, and sizes from detail pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    regexp_replace,
    size,
    transform,
    when,
)

from shelflake.functions.extra import pack_extra
from shelflake.functions.json_text import object_keys
from shelflake.functions.prices import displayed_amount
from shelflake.functions.sizes import allowed_size_range
from shelflake.functions.text import first_non_empty, is_non_empty, trim
from shelflake.functions.titles import title_from_url, without_audience
from shelflake.functions.urls import (
    resolve_asset_url,
    resolve_link_url,
    select_image_url,
)
from shelflake.operators.targets import TILE_LISTING_SUFFIX, build_listing_url
from shelflake.profiles import TILE, is_profile
from shelflake.scaling import broadcast_join_if_small, skew_aware_join
from shelflake.schema import PAGE_KEY
from shelflake.sources.html import (
    Attribute,
    Each,
    Inside,
    Selector,
    Text,
    select_elements,
)

# HTML selectors for listing and detail pages.
_LINK = Selector(("a",), ("js-pdp-link",))
_IMAGE = Selector(("img",), ("tile-image",))
_CARDS = Each(
    Selector(("div",), ("product",)),
    {
        "id": Attribute("data-pid"),
        "all_sizes": Attribute("data-all-sizes", escaped=True),
        "href": Attribute("href", _LINK),
        "link_text": Text(
            _LINK, without=Selector(("span",), ("product-group",)), separator=" "
        ),
        "image_title": Attribute("title", _IMAGE),
        "image_alt": Attribute("alt", _IMAGE),
        "src": Attribute("src", _IMAGE),
        "lazy_src": Attribute("data-src", _IMAGE),
        "srcset": Attribute("srcset", _IMAGE),
        "lazy_srcset": Attribute("data-srcset", _IMAGE),
        "sale": Text(Selector(("span",), ("sales",)), separator=" "),
        "other_sale": Text(
            Selector(classes=("price-sales", "ProductPrice")), separator=" "
        ),
        "original": Text(Selector(("span",), ("original-price",)), separator=" "),
        "other_original": Text(
            Selector(classes=("price-standard", "Price--compareAt")), separator=" "
        ),
    },
)
_SIZE_PICKER = Selector(
    classes=("size", "product-size"),
    values=(("data-attribute-id", "size"), ("data-attr", "size")),
)
_SIZE_OPTIONS = Each(
    Selector(("button", "a", "label", "span", "option")),
    {
        "in_chooser": Inside(_SIZE_PICKER),
        "attr_value": Attribute("data-attr-value"),
        "data_value": Attribute("data-value"),
        "value": Attribute("value"),
        "text": Text(),
        "aria_label": Attribute("aria-label"),
        "title": Attribute("title"),
    },
)


def is_usable_page() -> Column:
    return is_profile(TILE) & (col("status") < 400)


def page_digest() -> dict[str, Column]:
    """Return the columns parsed from a response: cards for a listing page, sizes for any other page."""
    body = col("body")
    return {
        "tile_cards": _parse_raw_cards(when(is_usable_page() & _is_listing(), body)),
        "detail_sizes": _parse_size_options(
            when(is_usable_page() & ~_is_listing(), body)
        )["sizes"],
    }


def parse_captured_cards(responses: DataFrame, storefronts: DataFrame) -> DataFrame:
    """Parse the cards from every usable tile response, including retries and detail pages."""
    pages = broadcast_join_if_small(responses, storefronts, ["brand"]).filter(
        is_usable_page()
    )
    return _explode_cards(pages.drop("url"), _parse_raw_cards(col("body"))).drop("body")


def parse_captured_sizes(responses: DataFrame, storefronts: DataFrame) -> DataFrame:
    """Parse ``sizes`` from every usable detail page and flag whether they were ``scoped`` to a size picker."""
    pages = broadcast_join_if_small(responses, storefronts, ["brand"]).filter(
        is_usable_page() & ~_is_listing()
    )
    return pages.withColumns(_parse_size_options(col("body"))).drop("body")


def get_listing_cards(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the cards on each tile target's listing page, with only the sizes shown on that page."""
    listings = targets.filter(is_profile(TILE)).withColumn("url", build_listing_url())
    listings = listings.join(
        pages.select(*PAGE_KEY, "tile_cards"), list(PAGE_KEY)
    ).drop("url")
    return _explode_cards(listings, col("tile_cards")).drop("tile_cards")


def extract(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one record per listing card, filling missing sizes from its detail page crawled on the same day."""
    details = pages.select(*PAGE_KEY, "detail_sizes").filter(size("detail_sizes") > 0)
    sizes = when(size("sizes") > 0, col("sizes")).otherwise(
        coalesce("detail_sizes", "sizes")
    )
    cards = skew_aware_join(
        get_listing_cards(targets, pages), details, PAGE_KEY
    ).withColumn("sizes", sizes)
    return cards.withColumns(
        {
            "record_order": array(coalesce("category_id", lit(0)), "card_pos"),
            "extra": pack_extra(
                category=regexp_replace("category", "^/+", ""), sizes=col("sizes")
            ),
        }
    )


def _is_listing() -> Column:
    return col("url").endswith(TILE_LISTING_SUFFIX)


def _parse_raw_cards(body: Column) -> Column:
    return F.filter(
        select_elements(body, cards=_CARDS)["cards"],
        lambda card: is_non_empty(card["id"]),
    )


def _parse_size_options(body: Column) -> dict[str, Column]:
    """Parse sizes from the size pickers, falling back to the whole page if it has none."""
    page = select_elements(
        body,
        choosers=Each(_SIZE_PICKER, {"id": Attribute("id")}),
        options=_SIZE_OPTIONS,
    )
    has_picker = size(page["choosers"]) > 0
    picker_options = F.filter(page["options"], lambda option: option["in_chooser"])
    options = when(has_picker, picker_options).otherwise(page["options"])

    def extract_size(option: Column) -> Column:
        value = trim(
            first_non_empty(
                option["attr_value"],
                option["data_value"],
                option["value"],
                option["text"],
            )
        )
        label = trim(first_non_empty(option["aria_label"], option["title"]))
        return first_non_empty(value, label)

    return {
        "scoped": has_picker,
        "sizes": allowed_size_range(transform(options, extract_size)),
    }


def _explode_cards(pages: DataFrame, raw_cards: Column) -> DataFrame:
    """Explode to one row per card. The ``*_source`` columns record which part of the markup supplied each value."""
    card = col("card")
    site_root = col("site_root")
    image = select_image_url(
        card["src"], card["lazy_src"], card["srcset"], card["lazy_srcset"]
    )
    amounts = {
        name: displayed_amount(card[name])
        for name in ("sale", "other_sale", "original", "other_original")
    }
    cards = pages.select(
        "*", posexplode(raw_cards).alias("card_pos", "card")
    ).withColumns(
        {
            "card_pos": col("card_pos") + 1,
            "id": card["id"],
            "url": resolve_link_url(card["href"], site_root, col("base_url")),
            "image": resolve_asset_url(image, site_root),
            "sizes": allowed_size_range(object_keys(card["all_sizes"])),
            **amounts,
        }
    )

    title_candidates = {
        "title": trim(card["image_title"]),
        "alt": trim(card["image_alt"]),
        "link": without_audience(card["link_text"]),
        "url": without_audience(title_from_url(col("url"))),
    }
    title_source = coalesce(
        *(when(text != "", source) for source, text in title_candidates.items()),
        lit("none")
    )
    sale, sale_source = _resolve_price(col("sale"), col("other_sale"), lit(0.0))
    original, original_source = _resolve_price(
        col("original"), col("other_original"), sale
    )
    return cards.withColumns(
        {
            "title": first_non_empty(*title_candidates.values()),
            "title_source": title_source,
            "price_sale": sale,
            "sale_source": sale_source,
            "price_original": original,
            "original_source": original_source,
        }
    ).drop("card", *amounts)


def _resolve_price(
    primary: Column, alternate: Column, default: Column
) -> tuple[Column, Column]:
    """Return the price and its source, preferring ``primary``, then ``alternate``, then ``default``.

    Templates fill an unused primary element with 0, so only the alternate element can hold a real price of 0.
    """
    source = (
        when(primary != 0, "primary")
        .when(alternate.isNotNull(), "alternate")
        .otherwise("default")
    )
    return when(primary != 0, primary).otherwise(coalesce(alternate, default)), source
