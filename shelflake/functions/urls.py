"""URL resolution for the links, images and feeds on storefront pages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    try_element_at,
    when,
)

from shelflake.functions.text import first_non_empty, null_if_empty, or_empty, trim

# Default value for a missing image in cleaned records.
PLACEHOLDER_IMAGE = "no_image.png"

# Pagination parameters in a page's feed link, and the replacements that request one large first page.
FEED_ANCHOR_PATTERN = r"anchor=[0-9]+"
FEED_FIRST_ANCHOR = "anchor=0"
FEED_SMALL_PAGE = "count=24"
FEED_LARGE_PAGE = "count=100"


def resolve_asset_url(url: Column, site_root: Column) -> Column:
    """Resolve a protocol-relative or root-relative URL. Leave other URLs unchanged and return '' for null."""
    prefix = when(url.startswith("//"), "https:").when(url.startswith("/"), site_root)
    return concat_ws("", prefix, url)


def resolve_link_url(href: Column, site_root: Column, base_url: Column) -> Column:
    """Resolve a tile link, using the locale's base URL for relative paths. Return '' for a blank link."""
    link = trim(href)
    is_relative_path = link.rlike(r"(?s)\A(?!http|/).")
    return when(is_relative_path, concat(base_url, lit("/"), link)).otherwise(
        resolve_asset_url(link, site_root)
    )


def prepend_base_url(link: Column, base_url: Column) -> Column:
    """Prepend ``base_url`` to a link unless it is already absolute."""
    return when(link.startswith("http"), link).otherwise(concat(base_url, link))


def select_image_url(
    src: Column, lazy_src: Column, srcset: Column, lazy_srcset: Column
) -> Column:
    """Return an image element's ``src`` URL, falling back to the last URL in its ``srcset``."""
    return first_non_empty(
        trim(first_non_empty(src, lazy_src)),
        _last_srcset_url(srcset),
        _last_srcset_url(lazy_srcset),
    )


def resolve_feed_url(link: Column, api_base: Column) -> Column:
    """Build the URL to fetch from a page's feed link. Return null if the link or a required base URL is missing."""
    first_page_link = regexp_replace(
        null_if_empty(link), FEED_ANCHOR_PATTERN, FEED_FIRST_ANCHOR
    )
    return prepend_base_url(
        replace(first_page_link, lit(FEED_SMALL_PAGE), lit(FEED_LARGE_PAGE)), api_base
    )


def _last_srcset_url(srcset: Column) -> Column:
    urls = regexp_extract_all(srcset, lit(r"(?U)([^\s,]++)[^,]*+"), 1)
    return or_empty(try_element_at(urls, lit(-1)))
