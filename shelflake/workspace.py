"""Working files, kept in the shared folder named by ``spark.checkpoint.dir`` so that they outlive executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelflake.errors import InvalidRequestError
from shelflake.session import HIGH_PARALLELISM_SETTINGS, using_settings

_STAGING_CONF = {
    # The staged table replaces its upstream shuffles, so their files can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}

# Keep Parquet row groups small even when individual rows are large, to limit reader and writer memory usage.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "4",
}

Stager = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise InvalidRequestError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shelflake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder that is deleted when the application exits."""
    folder = get_unique_folder_path(spark, prefix)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and truncate its lineage, so that downstream steps can reuse it without recomputation."""
    get_shared_folder(df.sparkSession)
    with using_settings(df.sparkSession, HIGH_PARALLELISM_SETTINGS):
        return df.checkpoint()


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialize``, but write compressed Parquet, which enables column pruning and planner size estimates."""
    return _stage_to_folder(create_scratch_folder(df.sparkSession, prefix), df)


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[Stager]:
    """Yield a function that stages DataFrames in a temporary folder, which is deleted when the context exits."""
    folder = create_scratch_folder(spark, "steps")
    try:
        yield lambda df: _stage_to_folder(f"{folder}/{uuid.uuid4().hex}", df)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _stage_to_folder(folder: str, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        **SMALL_ROW_GROUP_OPTIONS,
    }
    with using_settings(spark, _STAGING_CONF):
        df.write.options(**options).parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")
