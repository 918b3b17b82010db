"""Price parsing for record fields and storefront display text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

from shelflake.functions.text import trim

# A decimal number with optional surrounding whitespace. A cast alone would also accept NaN, 12d and hexadecimal.
NUMERIC_PATTERN = (
    r"(?U)\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)

# Currency symbol and amount formats used by tile and grid storefronts.
CURRENCY_SIGN = "₱"
TILE_AMOUNT_PATTERN = r"[0-9,]+(?:\.[0-9]+)?"
GRID_AMOUNT_PATTERN = r"[0-9]{1,3}(?:,[0-9]{3})*\.[0-9]{2}"


def to_price(text: Column) -> Column:
    """Parse a price field as a double. Return null unless it is a finite decimal number."""
    number = trim(text).try_cast("double")
    return when(text.rlike(NUMERIC_PATTERN) & (F.abs(number) < math.inf), number)


def price_or_zero(text: Column, keep_negative: Column | bool = False) -> Column:
    """Parse a price field, defaulting to 0 if invalid. Clamp negative prices to 0 unless ``keep_negative`` is set."""
    lower_bound = when(~lit(keep_negative), 0.0)
    return coalesce(greatest(to_price(text), lower_bound), lit(0.0))


def original_or_sale(original_price: Column, sale_price: Column) -> Column:
    """Return the original price if positive. Otherwise assume no discount and return the sale price."""
    return when(original_price > 0, original_price).otherwise(sale_price)


def displayed_amount(text: Column) -> Column:
    """Extract the first amount from the text of a tile's price element, or null if there is none."""
    without_currency = replace(text, lit(CURRENCY_SIGN))
    return _parse_amount(regexp_extract(without_currency, TILE_AMOUNT_PATTERN, 0))


def parse_displayed_prices(
    text: Column, pattern: str = GRID_AMOUNT_PATTERN
) -> tuple[Column, Column]:
    """Return the sale and original prices of a grid card, which shows the strikethrough original price first.

    A single amount is used for both prices; with no amount, both are 0. The default pattern requires thousands
    separators and two decimal places.
    """
    amounts = regexp_extract_all(text, lit(pattern), 0)
    original_price = coalesce(_parse_amount(get(amounts, 0)), lit(0.0))
    return coalesce(_parse_amount(get(amounts, 1)), original_price), original_price


def _parse_amount(amount_text: Column) -> Column:
    return replace(amount_text, lit(",")).try_cast("double")
