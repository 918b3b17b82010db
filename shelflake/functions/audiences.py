"""Parsing and normalization of genders and age groups."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    flatten,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    when,
)

from shelflake.functions.text import first_non_empty, trim

# A product tagged with both of these genders is unisex.
BOTH_GENDERS = ["female", "male"]
UNISEX = ["unisex"]

UNKNOWN = "unknown"

_QUOTED_ITEM_PATTERN = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_LIST_LITERAL_PATTERN = rf"(?sU)\A\s*+\[\s*+(?:{_QUOTED_ITEM_PATTERN}\s*+(?:,\s*+{_QUOTED_ITEM_PATTERN}\s*+)*+)?\]\s*+\z"
_LENIENT_JSON_OPTIONS = {
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
}


def is_list_literal(text: Column) -> Column:
    """Check whether the text is a JSON or Python list literal of quoted strings. Return false for null."""
    return text.isNotNull() & text.rlike(_LIST_LITERAL_PATTERN)


def to_genders(text: Column) -> Column:
    """Parse a list literal or a single value into an array of lowercase genders. Null or blank gives an empty array."""
    lowercased = lower(text)
    json_items = from_json(lowercased, "array<string>", _LENIENT_JSON_OPTIONS)
    regex_items = regexp_extract_all(lowercased, lit(r"""(?s)(['"])(.*?)\1"""), 2)
    return (
        when(
            is_list_literal(text),
            coalesce(when(text.contains("\\"), json_items), regex_items),
        )
        .when(trim(text) != "", array(lowercased))
        .otherwise(array())
    )


def unisex_if_only_both(genders: Column) -> Column:
    """Replace an array whose distinct values are exactly male and female with unisex. Leave others unchanged."""
    has_only_both = sort_array(array_distinct(genders)) == lit(BOTH_GENDERS)
    return when(has_only_both, lit(UNISEX)).otherwise(genders)


def unite_genders(lists: Column) -> Column:
    """Return the sorted union of the gender arrays, or only unisex if it includes both male and female."""
    genders = flatten(lists)
    has_both = size(array_except(lit(BOTH_GENDERS), genders)) == 0
    return when(has_both, lit(UNISEX)).otherwise(sort_array(array_distinct(genders)))


def age_group_or_unknown(age_group: Column) -> Column:
    return first_non_empty(age_group, lit(UNKNOWN))
