"""File formats and the partitioned write logic shared by all zones and tables."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import count

from shelflake.session import HIGH_PARALLELISM_SETTINGS, using_settings


@dataclass(frozen=True)
class WriteResult:
    """The row count and output location of a write."""

    rows: int
    location: str


@dataclass(frozen=True)
class FileFormat:
    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: str) -> DataFrameReader:
        return spark.read.format(self.name).schema(schema).options(**self.read_options)

    def write(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        replace: bool = False,
        gather: bool = True,
    ) -> WriteResult:
        """Write to a new directory or, with ``replace``, dynamically overwrite only the partitions present in ``df``.

        ``gather`` rebalances by the partition columns, so a small partition gets one file and a large one is split
        across many tasks. The shuffle is not worth its cost if each task already has rows for only a few partitions.
        """
        if partition_by and gather:
            df = df.hint("rebalance", *partition_by)
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write.partitionBy(
            *partition_by
        )
        if replace:
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
        with using_settings(
            df.sparkSession, HIGH_PARALLELISM_SETTINGS if partition_by else {}
        ):
            writer.format(self.name).options(**self.write_options).save(path)
        return WriteResult(observation.get["rows"], path)


PARQUET = FileFormat("parquet")

# RFC 4180: a header row, quotes escaped by doubling, and literal backslashes, which are common in JSON fields.
_CSV_OPTIONS = {"header": "true", "escape": '"', "encoding": "UTF-8", "lineSep": "\n"}

CSV = FileFormat(
    "csv",
    # With a null sentinel that never occurs in the data, an empty field reads as null and a quoted empty one as ''.
    read_options={**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex},
    write_options={
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV files are not splittable, so cap their size.
        "maxRecordsPerFile": "500000",
    },
)
