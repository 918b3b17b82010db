"""Helpers to normalize product titles, derive them from URLs and detect non-footwear products."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    initcap,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    transform,
    translate,
)

from shelflake.functions.text import or_empty, squeeze, trim

# Audience prefixes stripped from link text during extraction and from titles during cleaning, respectively.
LINK_PREFIX_PATTERN = r"^\s*(Men['’]s|Women['’]s|Kids['’]?|Kid['’]s)\s+"
TITLE_PREFIX_PATTERN = r"^\s*(men's|women's|kids?|kid's)\s+"

# Keywords that identify clothing and accessories in feed catalogs.
CLOTHING_KEYWORDS = (
    "sportswear",
    "tshirt",
    "drifit",
    "t-shirt",
    "cap",
    "shorts",
    "short",
    "jacket",
    "hoodie",
    "backpack",
    "socks",
    "trousers",
    "bag",
)


def without_audience(text: Column) -> Column:
    """Strip one audience prefix, such as ``Men’s``, from link text."""
    return trim(regexp_replace(or_empty(text), f"(?iU){LINK_PREFIX_PATTERN}", ""))


def clean_title(title: Column) -> Column:
    """Strip one audience prefix from a title and normalize its whitespace. Return '' for null."""
    return squeeze(regexp_replace(or_empty(title), f"(?iU){TITLE_PREFIX_PATTERN}", ""))


def title_from_url(url: Column) -> Column:
    """Derive a title from a product URL's slug: ``/glide-x2a/1.html`` becomes ``Glide X2A``."""
    path = regexp_replace(substring_index(url, "?", 1), r"\A[^/]*://[^/]*", "")
    slug = regexp_extract(path, r"(?<![^/])([^/]++)(?:/++[^/]*\.html)?/*+\z", 1)
    words = squeeze(translate(slug, "-", " "))
    return array_join(transform(split(words, r"(?<=\P{L})(?=\p{L})"), initcap), "")


def build_search_text(title: Column, subtitle: Column) -> Column:
    """Join the title and subtitle with a newline so that no keyword can match across the boundary."""
    return concat_ws("\n", title, subtitle)


def contains_any_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Check for a case-insensitive substring match on any keyword, so ``cap`` also matches ``Escapade``."""
    return (
        text.rlike(f"(?iu){'|'.join(map(re.escape, keywords))}")
        if keywords
        else lit(False)
    )


def contains_word(text: Column, keyword: str) -> Column:
    """Check for a case-insensitive whole-word match, meaning no ASCII letter is adjacent to the keyword."""
    return text.rlike(f"(?<![A-Za-z])(?iu:{re.escape(keyword)})(?![A-Za-z])")


def build_embedding_text(title: Column, subtitle: Column) -> Column:
    """Build the product text that is embedded for semantic search."""
    return trim(concat_ws(" ", title, subtitle))
