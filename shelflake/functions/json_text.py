"""Strict JSON parsing (RFC 8259). By default, Spark accepts single quotes, NaN and trailing content."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    json_object_keys,
    lit,
    regexp_replace,
    schema_of_variant,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fast path for flat objects of simple scalars and arrays of them, which covers nearly all catalog JSON. A regex
# match is several times cheaper than parsing. Anything that does not match falls back to the parser.
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*"'
_SIMPLE_VALUE_PATTERN = (
    rf"(?:{_SIMPLE_STRING_PATTERN}|0|[1-9][0-9]{{0,17}}|true|false|null)"
)
_MEMBER_PATTERN = rf"{_SIMPLE_STRING_PATTERN}: ?(?:{_SIMPLE_VALUE_PATTERN}|\[(?:{_SIMPLE_VALUE_PATTERN}(?:, ?{_SIMPLE_VALUE_PATTERN})*+)?\])"
_SIMPLE_OBJECT_PATTERN = rf"\A\{{{_MEMBER_PATTERN}(?:, ?{_MEMBER_PATTERN})*+\}}\z"

# Group 1 captures everything up to the next number outside a string literal; group 2 captures that number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([-0-9][-+.0-9eE]*+)'


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type. Return false for null."""
    return when(text.rlike(_SIMPLE_OBJECT_PATTERN), True).otherwise(
        _is_fully_parsed(text)
    )


def parse_object(text: Column, schema: str, numbers_as_written: bool = False) -> Column:
    """Parse a JSON object into a struct, or return null for any other input. Fields of the wrong type become null.

    ``numbers_as_written`` preserves the formatting of numbers read as strings, so ``8.50`` does not become ``8.5``.
    """
    preprocessed = (
        regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
        if numbers_as_written
        else text
    )
    return from_json(
        _when_json_object(text, preprocessed), schema, _STRICT_JSON_OPTIONS
    )


def object_keys(text: Column) -> Column:
    """Return the keys of a JSON object, or an empty array for any other input."""
    return coalesce(json_object_keys(_when_json_object(text, text)), array())


def text_value(value: Column) -> Column:
    """Return the value of a string variant, or null for a variant of any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _when_json_object(text: Column, slow_path_value: Column) -> Column:
    is_object = text.rlike(r"\A\s*\{") & _is_fully_parsed(text)
    return when(text.rlike(_SIMPLE_OBJECT_PATTERN), text).when(
        is_object, slow_path_value
    )


def _is_fully_parsed(text: Column) -> Column:
    """Check that the text parses as a single JSON value with no trailing content.

    Spark's parser stops after the first value, so the text is wrapped in an array with its own hash appended as
    a sentinel. The text is valid only if the sentinel is the second and last element.
    """
    sentinel = xxhash64(text).cast("string")
    items = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(items, 2, 2).eqNullSafe(array(sentinel))
