"""Validation, filtering and sorting of shoe size labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_size,
    lit,
    sort_array,
    struct,
    substring_index,
    transform,
)

# Size labels used by tile catalogs, in numeric order. Note that 12.5 is not included.
TILE_SIZES = (
    "6",
    "6.5",
    "7",
    "7.5",
    "8",
    "8.5",
    "9",
    "9.5",
    "10",
    "10.5",
    "11",
    "11.5",
    "12",
    "13",
)


def allowed_size_range(labels: Column, allowed: Sequence[str] = TILE_SIZES) -> Column:
    """Return the distinct allowed values in ``labels``, in the order of ``allowed``."""
    return array_intersect(lit(list(allowed)), labels)


def keep_allowed_sizes(labels: Column, allowed: Sequence[str] = TILE_SIZES) -> Column:
    """Filter ``labels`` to the allowed values, preserving order and duplicates."""
    return F.filter(labels, lambda label: label.isin(*allowed))


def all_sizes_allowed(labels: Column, allowed: Sequence[str] = TILE_SIZES) -> Column:
    """Check whether ``labels`` contains only allowed values. Return true for an empty array and false for null."""
    return array_size(array_except(labels, lit(list(allowed)))).eqNullSafe(0)


def sort_sizes(labels: Column) -> Column:
    """Sort labels such as ``10 C`` and ``2 Y`` by their leading number, then lexicographically."""

    def build_sort_key(label: Column) -> Column:
        number = substring_index(label, " ", 1).try_cast("double")
        return struct(number.alias("number"), label.alias("label"))

    return sort_array(transform(labels, build_sort_key))["label"]
