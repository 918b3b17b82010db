"""Date and date key helpers. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    month,
    to_date,
    unix_seconds,
    year,
)

DWID_FORMAT = "yyyyMMdd"
_SECONDS_PER_DAY = 86_400


def to_dwid(day: Column) -> Column:
    """Format a date as the fact table's date key."""
    return date_format(day, DWID_FORMAT)


def from_dwid(dwid: Column) -> Column:
    return to_date(dwid, DWID_FORMAT)


def build_date_columns(day: Column) -> dict[str, Column]:
    """Build the fact table's date key, year, month and day columns."""
    return {
        "dwid": to_dwid(day),
        "year": year(day),
        "month": month(day),
        "day": F.day(day),
    }


def utc_date(moment: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )
