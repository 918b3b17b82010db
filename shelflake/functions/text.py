"""String helpers that handle all Unicode whitespace. Spark's built-in ``trim`` only strips ASCII spaces."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    when,
)

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def squeeze(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return F.trim(regexp_replace(text, r"(?U)\s+", " "))


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def or_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def first_non_empty(*texts: Column) -> Column:
    """Return the first value that is neither null nor empty, or '' if there is none."""
    return coalesce(*map(null_if_empty, texts[:-1]), texts[-1], lit(""))


def join_with_commas(items: Column) -> Column:
    """Join the non-null items with commas. Return '' for an empty or null array."""
    return concat_ws(",", items)


def get_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names), "")
