"""Read a file system directory of CSV drops as lake objects.

Spark's file scan handles most files. Three kinds need a fallback, and are found through a Hadoop directory listing:

- Empty files are skipped by Spark but still matter for validation, so they are added from the listing.
- Files whose names start with a dot or an underscore are treated as hidden by Spark, so they are read from a copy.
- Large files would each become one huge value, so they are streamed line by line and split into chunks of complete
  records. Each chunk repeats the header line and carries its record offset in ``records_before``.

The fallback reads the ``body`` only for files that end in ``.csv``.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from shelflake.errors import InvalidRequestError, NoInputError
from shelflake.schema import TABLE_SCHEMAS
from shelflake.session import using_settings
from shelflake.sources.files import HadoopPath
from shelflake.sources.lake import RAW_PREFIX, RECORD_PATTERN
from shelflake.workspace import create_scratch_folder, stage

MAX_WHOLE_BYTES = 16 << 20
PIECE_CHARS = 1 << 20

_OBJECTS_SCHEMA = f"{TABLE_SCHEMAS['lake_objects']}, records_before int"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HIDDEN_PATH_PATTERN = r"(?:^|/)[._]|\._COPYING_(?:/|$)"
_ONE_TASK_PER_FILE_CONF = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), "1t"
)


@dataclass(frozen=True)
class _FileInfo:
    key: str
    path: str
    size: int
    modified: datetime

    @property
    def is_hidden(self) -> bool:
        return re.search(_HIDDEN_PATH_PATTERN, self.key) is not None

    @property
    def needs_help(self) -> bool:
        return self.is_hidden or not 0 < self.size <= MAX_WHOLE_BYTES


def read_lake_folder(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Read the files under ``root``, optionally restricted to the subdirectory or file ``prefix``."""
    files = _list_files(spark, root, prefix)
    fallback_objects = _read_with_fallback(
        spark, [file for file in files if file.needs_help]
    )
    if all(file.needs_help for file in files):
        return fallback_objects
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return _to_visible_objects(
        reader.load(_escape_glob(f"{root}/{prefix}")), root
    ).unionByName(fallback_objects)


def read_lake_file(
    spark: SparkSession, key: str | None, root: str | None = None
) -> DataFrame:
    """Read one file, given its full path or its key relative to ``root``."""
    if not key:
        raise InvalidRequestError("The key of a file is required")
    if key.startswith("/") or ":/" in key:
        root, _, key = key.rpartition("/")
    elif not root:
        raise InvalidRequestError(f"The bare key {key!r} needs the lake's root")
    if not HadoopPath(spark, f"{root}/{key}").is_file():
        raise NoInputError(f"There is no file {key} in {root}")
    return read_lake_folder(spark, root, key)


def stream_lake_folder(spark: SparkSession, root: str, inbox: str) -> DataFrame:
    """Stream the files under ``root`` as they arrive. Each path is read only once.

    Raw files that need the fallback and exist at call time are fed to the stream through the staging table
    ``inbox``. That directory is specific to this stream and must be retained as long as its checkpoint.
    """
    files = [file for file in _list_files(spark, root, RAW_PREFIX) if file.needs_help]
    if has_inbox := HadoopPath(spark, inbox).exists():
        keys_df = spark.createDataFrame(
            pa.table(
                {"object_key": pa.array([file.key for file in files], pa.string())}
            )
        )
        new_keys_df = keys_df.join(
            spark.read.schema(_OBJECTS_SCHEMA).parquet(inbox), "object_key", "left_anti"
        )
        new_keys = set(new_keys_df.toArrow()["object_key"].to_pylist())
        files = [file for file in files if file.key in new_keys]
    if files or not has_inbox:
        _read_with_fallback(spark, files).write.mode("append").parquet(inbox)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return _to_visible_objects(reader.load(root), root).unionByName(
        spark.readStream.schema(_OBJECTS_SCHEMA).parquet(inbox)
    )


def _list_files(spark: SparkSession, root: str, prefix: str) -> list[_FileInfo]:
    key_start = len(HadoopPath(spark, root).qualified().rstrip("/")) + 1
    return [
        _FileInfo(
            path[key_start:],
            path,
            size,
            datetime.fromtimestamp(modified_ms / 1000, UTC),
        )
        for path, size, modified_ms in HadoopPath(spark, f"{root}/{prefix}").files()
    ]


def _to_visible_objects(files: DataFrame, root: str) -> DataFrame:
    key_start = (
        len(HadoopPath(files.sparkSession, root).absolute_path().rstrip("/")) + 2
    )
    objects = files.filter(col("length").between(1, MAX_WHOLE_BYTES)).select(
        substr(_file_path(), lit(key_start)).alias("object_key"),
        col("modificationTime").alias("created_at"),
        col("content").cast("string").alias("body"),
        lit(0).alias("records_before"),
    )
    return objects.filter(~col("object_key").rlike(_HIDDEN_PATH_PATTERN))


def _read_with_fallback(spark: SparkSession, files: Sequence[_FileInfo]) -> DataFrame:
    read_paths = {
        file: file.path
        for file in files
        if file.size and file.key.lower().endswith(".csv")
    }
    if hidden_files := [file for file in read_paths if file.is_hidden]:
        scratch_dir = create_scratch_folder(spark, "hidden-files")
        for index, file in enumerate(hidden_files):
            read_paths[file] = f"{scratch_dir}/{index}.csv"
            HadoopPath(spark, file.path).copy_to(read_paths[file])

    metadata_rows = [
        (file.key, file.modified, None if file.size else "", 0)
        for file in files
        if file not in read_paths
    ]
    metadata_df = spark.createDataFrame(metadata_rows, _OBJECTS_SCHEMA)
    if not read_paths:
        return metadata_df
    files_by_path = {
        HadoopPath(spark, path).absolute_path(): file
        for file, path in read_paths.items()
    }

    def chunk_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in zip(*batch.to_pydict().values()))
        for path, file_lines in groupby(lines, itemgetter(0)):
            for records_before, body in _split_into_chunks(
                map(itemgetter(1), file_lines)
            ):
                chunk = {
                    "object_key": [files_by_path[path].key],
                    "created_at": [files_by_path[path].modified],
                    "body": [body],
                }
                yield pa.record_batch(
                    chunk | {"records_before": pa.array([records_before], pa.int32())}
                )

    with using_settings(spark, _ONE_TASK_PER_FILE_CONF):
        lines = spark.read.text(
            list(map(_escape_glob, read_paths.values())), lineSep="\n"
        )
        chunks_df = (
            lines.select(_file_path(), make_valid_utf8("value"))
            .toDF("path", "line")
            .mapInArrow(chunk_files, _OBJECTS_SCHEMA)
        )
        return stage(chunks_df, "file-pieces").unionByName(metadata_df)


def _split_into_chunks(lines: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Split a file's lines into ``(record offset, body)`` chunks, each with the header and only complete records."""
    header, records_before = None, 0
    for records in _iter_complete_records(lines):
        if header is None and records:
            header = records.pop(0)
        if records:
            yield records_before, "\n".join([header, *records])
            records_before += len(records)
    if not records_before:
        yield 0, header or ""


def _iter_complete_records(lines: Iterator[str]) -> Iterator[list[str]]:
    buffer, size = [], 0
    for line in lines:
        buffer.append(line)
        if (size := size + len(line)) >= PIECE_CHARS:
            text = "\n".join(buffer)
            matches = list(re.finditer(RECORD_PATTERN, text))
            # The last record may continue on the next line, so keep it in the buffer.
            buffer = [text[matches.pop().start() :]] if matches else []
            size = 0
            yield [match[0] for match in matches]
    yield re.findall(RECORD_PATTERN, "\n".join(buffer))


def _file_path() -> Column:
    """Return the decoded absolute path of each row's source file, without scheme and host."""
    encoded_path = regexp_replace("_metadata.file_path", r"\A[^:/]+:(?://[^/]*)?", "")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
