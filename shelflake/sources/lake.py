"""Parse CSV drops in the lake, resolving columns from each file's own header.

Spark's CSV reader binds columns by position, so scanning files with different layouts silently misaligns values,
and one scan per layout requires knowing every header in advance. Here each file is a row of ``object_key``,
``created_at`` and ``body`` that is parsed with column expressions, so any mix of layouts is read in one pass. A large
file may be split into several such rows, each with the header line and its record offset in ``records_before``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    date_format,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from shelflake.functions.text import null_if_empty
from shelflake.schema import HEADER_TO_COLUMN, STANDARD_HEADER

RAW_PREFIX = "raw/"

# Possessive quantifiers keep Java's regex engine from recursing, so long quoted values cannot overflow the stack.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}"?)?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_LINE_PATTERN = rf"(?!\A\x{{FEFF}}){RECORD_PATTERN}"
_CELL_PATTERN = rf'"?+((?<="){_QUOTED_PATTERN}|[^,]*+)[^,]*+,'


def build_day_prefix(day: date) -> str:
    return f"{RAW_PREFIX}{day:%Y/%m/%d}/"


def filter_objects_by_day(objects: DataFrame, day: date | None) -> DataFrame:
    """Return the objects under one day's prefix, or all objects if ``day`` is None."""
    return (
        objects.filter(col("object_key").startswith(build_day_prefix(day)))
        if day
        else objects
    )


def build_object_key(day: Column, brand: Column, category: Column) -> Column:
    """Build the object key for the records extracted for a brand and category."""
    date_path = date_format(day, "yyyy/MM/dd/")
    return concat(
        lit(RAW_PREFIX), date_path, brand, lit("_"), category, lit("_extracted.csv")
    )


def extract_key_date(object_key: Column) -> Column:
    """Extract the date that follows the zone prefix in an object key, or null if there is none."""
    date_path = regexp_extract(object_key, r"\A[a-z]+/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return translate(date_path, "/", "-").try_cast("date")


def matches_object_key(object_key: str) -> Column:
    """Build a filter for one object key. It also filters on ``snapshot_date``, so other days' files are skipped."""
    return (col("snapshot_date") == extract_key_date(lit(object_key))) & (
        col("object_key") == object_key
    )


def extract_file_brand(object_key: Column) -> Column:
    """Extract the brand prefix from the file name."""
    return substring_index(substring_index(object_key, "/", -1), "_", 1)


def is_csv(object_key: Column) -> Column:
    return object_key.rlike(r"(?i)\.csv\z")


def get_dated_objects(objects: DataFrame) -> DataFrame:
    """Return the objects under the raw zone's date prefixes, with ``snapshot_date`` and ``brand`` added."""
    object_key = col("object_key")
    dated_objects = objects.withColumns(
        {
            "snapshot_date": extract_key_date(object_key),
            "brand": extract_file_brand(object_key),
        }
    )
    return dated_objects.filter(
        object_key.startswith(RAW_PREFIX) & col("snapshot_date").isNotNull()
    )


def get_raw_csv_files(objects: DataFrame) -> DataFrame:
    """Return the CSV files at any depth under the raw zone's date prefixes."""
    return get_dated_objects(objects).filter(is_csv(col("object_key")))


def parse_header(body: Column) -> Column:
    """Parse the column names of a CSV file. An empty file yields an empty array."""
    header_line = null_if_empty(regexp_extract(body, _LINE_PATTERN, 0))
    return coalesce(transform(_split_csv_line(header_line), _unquote), array())


def has_records(body: Column) -> Column:
    """Check whether a CSV file has any records after its header line."""
    return body.rlike(rf"\A\x{{FEFF}}?+[\r\n]*+(?>{RECORD_PATTERN})[\r\n]++[^\r\n]")


def read_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``body`` into one row per CSV line, each carrying the file's ``header``.

    ``record_no`` 0 represents the header line and has no values, so a file without records still yields a row.
    Standard fields become string columns, null if missing or empty. ``other_fields`` holds the name and value
    of every non-empty non-standard field, sorted by name.
    """
    passthrough_columns = [
        name for name in files.columns if name not in ("body", "records_before")
    ]
    record_offset = (
        col("records_before") if "records_before" in files.columns else lit(0)
    )
    header, cells = col("header"), col("cells")
    column_positions = array(
        *((array_position(header, name) - 1).cast("int") for name in STANDARD_HEADER)
    )
    has_other_fields = size(array_except(header, lit(list(STANDARD_HEADER)))) > 0

    lines = (
        files.withColumn("header", parse_header(col("body")))
        .withColumns({"places": column_positions, "has_others": has_other_fields})
        .select(
            "*",
            posexplode_outer(regexp_extract_all("body", lit(_LINE_PATTERN), 0)).alias(
                "line_no", "line"
            ),
        )
        .filter((record_offset == 0) | (col("line_no") > 0))
        .withColumn("cells", when(col("line_no") > 0, _split_csv_line(col("line"))))
    )
    standard_columns = [
        _unquote(null_if_empty(get(cells, col("places")[index]))).alias(
            HEADER_TO_COLUMN[name]
        )
        for index, name in enumerate(STANDARD_HEADER)
    ]
    named_fields = zip_with(
        header,
        cells,
        lambda name, cell: struct(name.alias("name"), _unquote(cell).alias("value")),
    )
    other_fields = F.filter(
        named_fields,
        lambda field: ~field["name"].isin(*STANDARD_HEADER) & (field["value"] != ""),
    )
    return lines.select(
        *passthrough_columns,
        header,
        (record_offset + coalesce("line_no", lit(0))).alias("record_no"),
        *standard_columns,
        coalesce(when(col("has_others"), sort_array(other_fields)), array()).alias(
            "other_fields"
        ),
    )


def read_records(files: DataFrame) -> DataFrame:
    """Parse files like ``read_lines``, excluding the header rows."""
    return read_lines(files).filter(col("record_no") > 0)


def _split_csv_line(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN), 1)


def _unquote(cell: Column) -> Column:
    return replace(cell, lit('""'), lit('"'))
