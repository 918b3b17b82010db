"""Helpers for running vectorized functions on size-bounded slices of text and joining the results to documents."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

from shelflake.errors import InvalidRequestError
from shelflake.llm.support.arrays import is_run_start

SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 256
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

ColumnBuilder = Callable[[Column], Mapping[str, Column]]


def require(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidRequestError(message)


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text(column_name: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def text_version() -> Column:
    """Return a hash of the text that distinguishes different texts with the same ``doc_id``."""
    return F.hash(col("text").cast("string"))


def document_key() -> Column:
    """Return the (id, version) join key, typed as it is when read from a table so that the join needs no cast."""
    return struct("doc_id", text_version()).cast("struct<doc_id: bigint, version: int>")


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``SLICE_BYTES`` of text, or more if a single row exceeds that size."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, _BYTES_PER_ROW)
        for column in batch.columns:
            if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            is_run_start(np.cumsum(row_sizes) // SLICE_BYTES)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch[start:end]


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` per slice, so that its memory use is independent of the batch size.

    By default Spark sends up to 64 MB of text per batch and holds several copies of it off-heap. This function
    lowers that limit on the active session, unless one is already configured.
    """
    conf = SparkSession.active().conf
    conf.set(
        _MAX_BATCH_BYTES_CONF, conf.get(_MAX_BATCH_BYTES_CONF, str(8 * SLICE_BYTES))
    )

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(index) for index in range(len(columns))]
        )
        return pa.concat_arrays(
            [func(*batch_slice.columns) for batch_slice in slice_batches([batch])]
        )

    # Mark as nondeterministic so the optimizer does not inline the UDF into downstream filters and evaluate it twice.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()


def with_derived_columns(
    documents: DataFrame, value: Column, build_columns: ColumnBuilder
) -> DataFrame:
    """Evaluate ``value`` once per document and add the columns that ``build_columns`` derives from it."""
    temp_col = unique_column_name(documents, "value")
    return (
        documents.withColumn(temp_col, value)
        .withColumns(dict(build_columns(col(temp_col))))
        .drop(temp_col)
    )


def join_annotations(
    documents: DataFrame, annotations: DataFrame, build_columns: ColumnBuilder
) -> DataFrame:
    """Left join ``annotations`` and add the columns that ``build_columns`` derives from each document's annotation.

    The annotation is null for unmatched documents. ``annotations`` must have at most one row per ``doc_id`` and
    ``version``. Texts are shuffled only if they are used downstream.
    """
    key_col = unique_column_name(documents, "key")
    annotation_col = unique_column_name(documents, "finding")
    keyed = annotations.select(
        struct("doc_id", "version").alias(key_col), struct("*").alias(annotation_col)
    )
    joined = documents.withColumn(key_col, document_key()).join(
        disable_broadcast(keyed), key_col, "left"
    )
    return joined.withColumns(dict(build_columns(col(annotation_col)))).drop(
        key_col, annotation_col
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the corpus. Compressed size is a poor guide to memory use."""
    return df.hint("merge")


def unique_column_name(documents: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``documents``."""
    name = f"_{base_name}"
    return (
        unique_column_name(documents, name)
        if name in map(str.lower, documents.columns)
        else name
    )
