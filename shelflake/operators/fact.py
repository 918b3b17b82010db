"""Build daily fact table rows and run the data quality checks that each day must pass as a whole."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_size,
    col,
    collect_set,
    concat,
    count_distinct,
    count_if,
    flatten,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from shelflake.functions.dates import build_date_columns, to_dwid
from shelflake.functions.prices import to_price
from shelflake.functions.text import join_with_commas, get_matching_names, or_empty
from shelflake.schema import (
    HEADER_TO_COLUMN,
    PRICE_FIELDS,
    PRODUCT_FIELDS,
    PRODUCT_KEY,
    STANDARD_HEADER,
)
from shelflake.sources.fact_table import LEADING_COLUMNS
from shelflake.sources.lake import get_dated_objects, is_csv, read_lines
from shelflake.sources.zones import cast_fields_to_string
from shelflake.workspace import stage

_RECORD_COLUMNS = ("snapshot_date", *PRODUCT_KEY, *PRODUCT_FIELDS)
_LINE_COLUMNS = (*_RECORD_COLUMNS, "other_fields", "header")
_HEADER_TO_FACT_COLUMN = HEADER_TO_COLUMN | {"brand": "brand"}


@dataclass(frozen=True)
class CandidateDays:
    """Daily snapshots awaiting validation. ``lines`` holds the deduplicated records and their ``header`` rows."""

    lines: DataFrame

    @property
    def records(self) -> DataFrame:
        return self.lines.filter(col("header").isNull()).drop("header")

    @classmethod
    def from_lake(cls, objects: DataFrame) -> "CandidateDays":
        """Parse and deduplicate the CSV files of all days. Non-CSV objects only mark their day as present."""
        return cls.from_lines(parse_typed_lines(objects))

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "CandidateDays":
        return cls(stage(lines.select(*_LINE_COLUMNS).distinct(), "fact-lines"))

    @classmethod
    def from_cleaned(cls, cleaned: DataFrame, drops: DataFrame) -> "CandidateDays":
        """Treat cleaned records as a file with the standard header. Days in ``drops`` are validated even if empty."""
        records = cast_fields_to_string(cleaned).withColumns(
            {name: col(name).cast("double") for name in PRICE_FIELDS}
        )
        records = records.withColumn(
            "other_fields", array().cast("array<struct<name: string, value: string>>")
        )
        standard_headers, empty_headers = (
            df.select("snapshot_date")
            .distinct()
            .withColumn("header", lit(header).cast("array<string>"))
            for df, header in ((cleaned, list(STANDARD_HEADER)), (drops, []))
        )
        return cls(
            records.unionByName(
                standard_headers.union(empty_headers), allowMissingColumns=True
            ).select(*_LINE_COLUMNS)
        )

    def union(self, other: "CandidateDays") -> "CandidateDays":
        return CandidateDays(self.lines.unionByName(other.lines))


def parse_typed_lines(objects: DataFrame) -> DataFrame:
    """Parse dated objects into typed lines. The brand comes from the file name; only header rows have a ``header``."""
    objects = get_dated_objects(objects).withColumn(
        "body", when(is_csv(col("object_key")), col("body"))
    )
    lines = read_lines(objects).withColumns(
        {name: to_price(col(name)) for name in PRICE_FIELDS}
    )
    lines = lines.withColumn("header", when(col("record_no") == 0, col("header")))
    return lines.select("object_key", *_LINE_COLUMNS)


def validate_days(days: CandidateDays) -> DataFrame:
    """Return one row per day with its ``checks``, ``row_count``, ``overall`` pass flag and ``unknown_columns``."""
    is_record = col("header").isNull()
    summary = days.lines.groupBy("snapshot_date").agg(
        _collect_distinct_names("header").alias("named"),
        _collect_distinct_names(
            when(array_size("other_fields") > 0, col("other_fields.name"))
        ).alias("unknown_columns"),
        count_if(is_record).alias("row_count"),
        count_if(is_record & (col("brand") == "")).alias("without_brand"),
        *(
            count_if(is_record & col(name).isNotNull()).alias(f"with_{name}")
            for name in _HEADER_TO_FACT_COLUMN.values()
        ),
    )
    # Run the distinct count as a separate aggregation so that it reads and shuffles only three columns.
    product_counts = days.records.groupBy("snapshot_date").agg(
        count_distinct(struct(*PRODUCT_KEY)).alias("products")
    )
    summary = summary.join(product_counts, "snapshot_date", "left").fillna(
        0, ["products"]
    )

    row_count = col("row_count")
    populated = get_matching_names(
        {
            name: col(f"with_{column}") > 0
            for name, column in _HEADER_TO_FACT_COLUMN.items()
        }
    )
    all_null_columns = array_except("named", concat(populated, "unknown_columns"))
    checks = array(
        _build_check_result("no_records", (row_count == 0).cast("int")),
        _build_check_result("duplicate_keys", row_count - col("products")),
        _build_check_result("missing_id", row_count - col("with_id")),
        _build_check_result("missing_price_sale", row_count - col("with_price_sale")),
        _build_check_result("missing_brand", col("without_brand")),
        _build_check_result(
            "all_null_columns",
            size(all_null_columns),
            join_with_commas(all_null_columns),
        ),
    )
    report = summary.select(
        "snapshot_date",
        to_dwid(col("snapshot_date")).alias("dwid"),
        checks.alias("checks"),
        row_count,
        "unknown_columns",
    )
    return report.withColumn("overall", array_max("checks.violations") == 0)


def to_fact_rows(records: DataFrame, unknown_columns: Iterable[str] = ()) -> DataFrame:
    """Add date columns, promote unknown fields to top-level columns and replace null strings with ''."""
    other_fields = map_from_entries("other_fields")
    columns = build_date_columns(col("snapshot_date"))
    for name in (*PRODUCT_KEY, *PRODUCT_FIELDS):
        columns[name] = col(name) if name in PRICE_FIELDS else or_empty(col(name))
    for name, column in _resolve_column_name_collisions(unknown_columns).items():
        columns[column] = or_empty(try_element_at(other_fields, lit(name)))
    return records.select(*(value.alias(name) for name, value in columns.items()))


def _collect_distinct_names(array_col: Column | str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(array_col))))


def _build_check_result(
    name: str, violations: Column, detail: Column | str = ""
) -> Column:
    return struct(
        lit(name).alias("check_name"),
        violations.cast("bigint").alias("violations"),
        lit(detail).alias("detail"),
    )


def _resolve_column_name_collisions(names: Iterable[str]) -> dict[str, str]:
    """Append underscores to colliding names, since headers are case-sensitive and Spark column names are not."""
    used_names = {"", "id", *LEADING_COLUMNS, *PRODUCT_FIELDS}
    columns = {}
    for name in sorted(set(names)):
        columns[name] = name
        while columns[name].lower() in used_names:
            columns[name] += "_"
        used_names.add(columns[name].lower())
    return columns
