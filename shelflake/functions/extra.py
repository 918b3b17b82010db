"""Helpers for the ``extra`` field, a JSON object of storefront attributes outside the standard schema."""

from pyspark.sql import Column
from pyspark.sql.functions import array_except, lit, size, struct, to_json

from shelflake.functions.json_text import object_keys, parse_object


def pack_extra(**values: Column) -> Column:
    """Serialize the values as a JSON object, omitting nulls."""
    fields = struct(*(value.alias(name) for name, value in values.items()))
    return to_json(fields, {"ignoreNullFields": "true"})


def unpack_extra(extra: Column) -> Column:
    """Parse ``category``, ``category_path`` and the ``sizes`` array as strings. Return null if not a JSON object."""
    schema = "category string, category_path string, sizes array<string>"
    return parse_object(extra, schema, numbers_as_written=True)


def has_category_and_sizes(extra: Column) -> Column:
    """Check whether ``extra`` is a JSON object with ``category`` and ``sizes`` keys, regardless of their values."""
    return size(array_except(lit(["category", "sizes"]), object_keys(extra))) == 0
