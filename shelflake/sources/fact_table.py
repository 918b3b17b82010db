"""The published fact table: one row per day and product, stored as Parquet partitioned by year, month and day."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from shelflake.functions.audiences import to_genders
from shelflake.schema import TABLE_SCHEMAS
from shelflake.session import using_settings
from shelflake.sources.files import HadoopPath, create_empty_df
from shelflake.sources.formats import PARQUET, WriteResult

FACT_PARTITIONS = ("year", "month", "day")
LEADING_COLUMNS = ("dwid", *FACT_PARTITIONS, "brand")

# Gender is published as the raw source string, like every other field except the prices.
_PUBLISHED_SCHEMA = TABLE_SCHEMAS["fact_products"].replace(
    "gender array<string>", "gender string"
)

# Parquet's default buffer sizes for one file. This memory budget is divided among a task's concurrent writers.
_PARQUET_SIZE_OPTIONS = {
    "parquet.block.size": 128 << 20,
    "parquet.page.size": 1 << 20,
    "parquet.dictionary.page.size": 1 << 20,
}


def day_partition_filter(day: date) -> Column:
    """Build a filter for one day on the partition columns, which enables partition pruning."""
    return (
        (col("year") == day.year)
        & (col("month") == day.month)
        & (col("day") == day.day)
    )


def multi_day_partition_filter(dwids: Iterable[str]) -> Column:
    """Build a partition filter for several days, given as ``yyyyMMdd`` strings."""
    return (col("year") * 10_000 + col("month") * 100 + col("day")).isin(
        [int(dwid) for dwid in dwids]
    )


@dataclass(frozen=True)
class FactTable:
    spark: SparkSession
    path: str

    def write_days(self, df: DataFrame, concurrent_writers: int = 0) -> WriteResult:
        """Overwrite or add the day partitions in ``df``. Each partition is swapped in only once fully written.

        With ``concurrent_writers``, the shuffle and sort by day are skipped: each task writes up to that many
        files at once.
        """
        df = _reorder_columns(df)
        if not concurrent_writers:
            return PARQUET.write(df, self.path, FACT_PARTITIONS, replace=True)
        parquet = replace(
            PARQUET,
            write_options={
                name: str(size // concurrent_writers)
                for name, size in _PARQUET_SIZE_OPTIONS.items()
            },
        )
        # Add one because Spark falls back to a sort-based write as soon as the limit is reached.
        with using_settings(
            df.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": str(concurrent_writers + 1)},
        ):
            return parquet.write(
                df, self.path, FACT_PARTITIONS, replace=True, gather=False
            )

    def import_history(self, history: DataFrame) -> WriteResult:
        """Backfill day partitions from a warehouse table in which gender is an array."""
        return self.write_days(history.withColumn("gender", to_json("gender")))

    def read(self, unknown_columns: bool = False) -> DataFrame:
        """Read the standard columns. ``unknown_columns`` adds the rest by merging schemas, which opens every file."""
        if not HadoopPath(self.spark, self.path).exists():
            return create_empty_df(self.spark, _PUBLISHED_SCHEMA)
        reader = self.spark.read
        reader = (
            reader.option("mergeSchema", True)
            if unknown_columns
            else reader.schema(_PUBLISHED_SCHEMA)
        )
        return _reorder_columns(reader.parquet(self.path))

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read all columns for the given days, without listing any other partition."""
        partition_paths = [
            f"{self.path}/year={day.year}/month={day.month}/day={day.day}"
            for day in days
        ]
        if not (
            partition_paths := [
                path
                for path in partition_paths
                if HadoopPath(self.spark, path).exists()
            ]
        ):
            return create_empty_df(self.spark, _PUBLISHED_SCHEMA)
        return _reorder_columns(
            self.spark.read.options(mergeSchema=True, basePath=self.path).parquet(
                *partition_paths
            )
        )

    def history(self) -> DataFrame:
        """Read the table with gender parsed into an array, as the history and search operators expect."""
        return self.read().withColumn("gender", to_genders(col("gender")))


def _reorder_columns(df: DataFrame) -> DataFrame:
    other_columns = [name for name in df.columns if name not in LEADING_COLUMNS]
    return df.select(
        *LEADING_COLUMNS, *(f"`{name.replace('`', '``')}`" for name in other_columns)
    )
