"""File operations missing from the DataFrame API, for any Hadoop file system that Spark is configured to use."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit


@dataclass(frozen=True)
class HadoopPath:
    spark: SparkSession
    path: str

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path) and file_system.getFileStatus(path).isFile()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme and host."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().getPath()

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield the qualified path, size and modification time (ms) of each file at or under this path."""
        file_system, path = self._resolve()
        statuses = [file_system.getFileStatus(path)] if file_system.exists(path) else []
        while statuses:
            if (status := statuses.pop()).isDirectory():
                statuses.extend(file_system.listStatus(status.getPath()))
            else:
                yield status.getPath().toString(), status.getLen(), status.getModificationTime()

    def copy_to(self, target: str) -> None:
        """Copy this file to ``target``, which may be on any file system and must not exist yet."""
        source_and_target = *self._resolve(), *HadoopPath(self.spark, target)._resolve()
        self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            *source_and_target, False, False, self.spark._jsc.hadoopConfiguration()
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        statuses = file_system.listStatus(path) if file_system.exists(path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        file_system, path = self._resolve()
        file_system.create(path, False).close()

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame for a table that has not been written yet. The optimizer eliminates joins with it."""
    return (
        spark.range(0)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
