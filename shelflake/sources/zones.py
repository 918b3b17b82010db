"""Raw and clean zones: listings stored as CSV files, partitioned by snapshot date and brand."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    first,
    lit,
    map_from_entries,
    split,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from shelflake.functions.text import null_if_empty, or_empty
from shelflake.schema import HEADER_TO_COLUMN, DROP_KEY, RECORD_FIELDS, STANDARD_HEADER
from shelflake.sources.files import HadoopPath, create_empty_df
from shelflake.sources.formats import CSV, WriteResult
from shelflake.sources.lake import read_lines
from shelflake.sources.lake_folder import read_lake_file
from shelflake.workspace import stage

ZONE_PARTITIONS = ("snapshot_date", "drop_brand")
ZONE_SCHEMA = (
    ", ".join(f"{name} string" for name in STANDARD_HEADER)
    + ", record_order string, snapshot_date date, drop_brand string"
)

# Characters that Spark escapes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_CSV_WITHOUT_HEADER = replace(
    CSV, write_options={**CSV.write_options, "header": "false"}
)


def cast_fields_to_string(df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Cast all standard fields to string, serializing nested types as JSON.

    Missing fields are added as null. Empty strings become null unless ``keep_empty`` is set.
    """
    types = {field.name: field.dataType for field in df.schema}

    def to_string(name: str) -> Column:
        if name not in types:
            return lit(None).cast("string")
        is_nested = isinstance(types[name], ArrayType | MapType | StructType)
        return to_json(name) if is_nested else col(name).cast("string")

    df = df.withColumns(
        {
            name: to_string(name)
            for name in RECORD_FIELDS
            if types.get(name) != StringType()
        }
    )
    return df if keep_empty else df.replace("", None, list(RECORD_FIELDS))


def to_file_layout(listings: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Convert listings to the CSV layout: the standard header, ``record_order``, then the partition columns.

    ``record_order`` may be a number, a file position struct or an array. Arrays are serialized as ``12.3.7``.
    """
    order = col("record_order")
    order_type = listings.schema["record_order"].dataType
    if not isinstance(order_type, ArrayType):
        order = array(
            order["record_no"] if isinstance(order_type, StructType) else order
        )
    order = null_if_empty(array_join(order.cast("array<string>"), "."))
    df = cast_fields_to_string(listings, keep_empty=True).select(
        *RECORD_FIELDS, order, "snapshot_date", "brand", *extra_columns
    )
    return df.toDF(*STANDARD_HEADER, "record_order", *ZONE_PARTITIONS, *extra_columns)


def from_file_layout(df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Convert the CSV layout back to listings. ``record_order`` is always returned as an array."""
    order = _parse_record_order(col("record_order"))
    listings = df.select(
        or_empty(col("drop_brand")),
        "snapshot_date",
        order,
        *STANDARD_HEADER,
        *extra_columns,
    )
    return listings.toDF(*DROP_KEY, "record_order", *RECORD_FIELDS, *extra_columns)


@dataclass(frozen=True)
class CsvZone:
    spark: SparkSession
    path: str

    def write(
        self, listings: DataFrame, replacing: DataFrame | None = None
    ) -> WriteResult:
        """Overwrite the partitions in ``listings`` and truncate existing ones that appear only in ``replacing``."""
        zone_existed = HadoopPath(self.spark, self.path).exists()
        result = CSV.write(
            to_file_layout(listings), self.path, ZONE_PARTITIONS, replace=True
        )
        if zone_existed and replacing is not None:
            drops = listings.select(*DROP_KEY, lit(True).alias("has_rows"))
            drops = drops.union(replacing.select(*DROP_KEY, lit(False)))
            empty_drops = (
                drops.groupBy(*DROP_KEY)
                .agg(F.max("has_rows").alias("has_rows"))
                .filter("NOT has_rows")
            )
            self._empty(
                [
                    (brand, day)
                    for brand, day, _ in empty_drops.toLocalIterator()
                    if self._has(brand, day)
                ]
            )
        return result

    def folder(self, brand: str, day: date) -> str:
        """Return the partition directory for a brand and day."""
        return f"{self.path}/snapshot_date={day}/drop_brand={_PARTITION_ESCAPE_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', brand)}"

    def read(self) -> DataFrame:
        """Read all listings exactly as stored. Filters on date or brand prune partitions."""
        if not HadoopPath(self.spark, self.path).exists():
            return from_file_layout(create_empty_df(self.spark, ZONE_SCHEMA))
        return from_file_layout(CSV.reader(self.spark, ZONE_SCHEMA).load(self.path))

    def _has(self, brand: str, day: date) -> bool:
        return HadoopPath(self.spark, self.folder(brand, day)).exists()

    def _empty(self, drops: list[tuple[str, date]]) -> None:
        """Truncate the given partitions to header-only files.

        Dynamic partition overwrite only replaces partitions that receive rows, so the header is written as a data row.
        """
        if drops:
            partitions = self.spark.createDataFrame(
                drops, "drop_brand string, snapshot_date date"
            )
            header = [
                lit(name).alias(name) for name in (*STANDARD_HEADER, "record_order")
            ]
            _CSV_WITHOUT_HEADER.write(
                partitions.select(*header, *ZONE_PARTITIONS),
                self.path,
                ZONE_PARTITIONS,
                replace=True,
            )


def read_csv_drop(
    spark: SparkSession, key: str | None, lake_root: str | None = None
) -> DataFrame:
    """Read one CSV file as strings in a single scan, by full path or by key relative to ``lake_root``.

    The result contains the standard fields present in the header, plus ``record_order``. Zone files store that column;
    other files fall back to line order. A file with no records yields one row with a null ``record_order``.
    """
    lines = stage(read_lines(read_lake_file(spark, key, lake_root)), "lines")
    header, record_count = lines.agg(first("header"), F.max("record_no")).first()
    stored_order = _parse_record_order(
        try_element_at(map_from_entries("other_fields"), lit("record_order"))
    )
    order = (
        coalesce(stored_order, array("record_no"))
        if "record_order" in header
        else col("record_no")
    )
    is_record = col("record_no") > 0
    fields = [HEADER_TO_COLUMN[name] for name in header if name in HEADER_TO_COLUMN]
    return lines.filter(is_record | (record_count == 0)).select(
        when(is_record, order).alias("record_order"), *fields
    )


def _parse_record_order(text: Column) -> Column:
    return split(text, r"\.").cast("array<bigint>")
