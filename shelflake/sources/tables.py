"""Input tables, each a Parquet file or directory named ``<table>.parquet`` with a declared schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelflake.errors import NoInputError
from shelflake.schema import TABLE_SCHEMAS
from shelflake.sources.files import HadoopPath

# A Parquet file up to this size usually has a single row group, so it is read by a single task.
_MAX_REPARTITION_BYTES = 128 << 20


@dataclass(frozen=True)
class Tables:
    """Batch and streaming readers for the input tables.

    Pass ``spread`` before expensive per-row work such as parsing. It repartitions a table made of a few small
    files across all cores. Larger tables are never repartitioned.
    """

    spark: SparkSession
    folder: str

    def read(self, name: str, spread: bool = False) -> DataFrame:
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self._locate(name).path
        )
        return self._spread(name, df) if spread else df

    def listings(self, spread: bool = False) -> DataFrame:
        """Read the ``raw_listings`` table, using ``row_id`` as its ``record_order``."""
        df = self.read("raw_listings", spread)
        return df.withColumn("record_order", df["row_id"])

    def stream(
        self, name: str, spread: bool = False, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream the files of a table as they arrive, oldest first."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The file stream source requires a directory unless the path is a glob, which can also match a single file.
        df = reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        return self._spread(name, df) if spread else df

    def _locate(self, name: str) -> HadoopPath:
        location = HadoopPath(self.spark, f"{self.folder}/{name}.parquet")
        if not location.exists():
            raise NoInputError(f"There is no table {name} in {self.folder}")
        return location

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = self._locate(name).size() <= _MAX_REPARTITION_BYTES
        return (
            df.repartition(parallelism)
            if is_small and 2 * len(self.read(name).inputFiles()) <= parallelism
            else df
        )
