"""Data lake maintenance: schema drift detection, conforming records to the standard schema, and retention."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    col,
    concat_ws,
    count_distinct,
    date_add,
    lit,
    octet_length,
    sha2,
    sort_array,
    when,
)

from shelflake.functions.dates import utc_date
from shelflake.functions.prices import to_price
from shelflake.functions.text import join_with_commas
from shelflake.schema import HEADER_TO_COLUMN, PRICE_FIELDS, STANDARD_HEADER
from shelflake.sources.lake import RAW_PREFIX, parse_header, read_records

# Default values for columns missing from a file. Any other missing column is null.
FIELD_DEFAULTS = {
    "title": "",
    "url": "",
    "price_sale": 0.0,
    "gender": "[]",
    "age_group": "adult",
    "brand": "unknown",
}

RAW_RETENTION_DAYS = 30


def conform_records(files: DataFrame) -> DataFrame:
    """Parse CSV files into the standard typed schema. Defaults apply to missing columns, never to empty values.

    Records from a file with no id column get a deterministic ``generated_id`` from their record number and object key.
    """
    fields = []
    for name, column in HEADER_TO_COLUMN.items():
        value = to_price(col(column)) if name in PRICE_FIELDS else col(column)
        if name in FIELD_DEFAULTS:
            value = when(array_contains("header", name), value).otherwise(
                FIELD_DEFAULTS[name]
            )
        fields.append(value.alias(name.lower()))
    record_key = concat_ws(":", col("record_no").cast("string"), "object_key")
    generated_id = when(~array_contains("header", "id"), sha2(record_key, 256))
    return read_records(files).select(
        "object_key", "record_no", *fields, generated_id.alias("generated_id")
    )


def missing_columns(header: Column) -> Column:
    """Return the sorted standard columns that are missing from a header."""
    return sort_array(array_except(lit(list(STANDARD_HEADER)), header)).alias(
        "missing_columns"
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report each brand's distinct headers and how they differ from the standard header."""
    actual_columns = col("names")
    expected_columns = lit(list(STANDARD_HEADER))
    headers = (
        files.withColumn("names", parse_header(col("body")))
        .groupBy("brand", join_with_commas(actual_columns).alias("header"))
        .agg(
            count_distinct("object_key").alias("files"),
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
            F.min(actual_columns).alias("names"),
        )
    )
    return headers.withColumns(
        {
            "missing_columns": join_with_commas(missing_columns(actual_columns)),
            "unknown_columns": join_with_commas(
                sort_array(array_except(actual_columns, expected_columns))
            ),
            "reordered": array_intersect(actual_columns, expected_columns)
            != array_intersect(expected_columns, actual_columns),
        }
    ).drop("names")


def add_retention_status(
    objects: DataFrame, as_of: date, days: int = RAW_RETENTION_DAYS
) -> DataFrame:
    """Label objects ``live``, ``expired`` or, outside the raw zone, ``exempt``. Nothing is deleted.

    Retention is measured from creation time, so a late-arriving file expires after others with the same snapshot date.
    """
    expires_on = when(
        col("object_key").startswith(RAW_PREFIX),
        date_add(utc_date(col("created_at")), days),
    )
    state = (
        when(expires_on.isNull(), "exempt")
        .when(expires_on <= as_of, "expired")
        .otherwise("live")
    )
    return objects.select(
        "object_key",
        expires_on.alias("expires_on"),
        state.alias("state"),
        octet_length("body").cast("bigint").alias("size_bytes"),
    )
