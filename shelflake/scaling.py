"""Join and row numbering helpers that handle data skew."""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, NumericType, StructField

from shelflake.workspace import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
_MAX_IN_LIST_KEYS = 32


def collect_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Collect ``df`` as an Arrow table if it is small enough to broadcast, otherwise return None.

    For rows that exceed the per-row byte budget, the first pass collects only their size, so the size check
    itself never exceeds the broadcast limit. If there are such rows and the total fits, a second pass collects them.
    """
    row_size = sum(map(_estimate_size_bytes, df.schema))
    is_narrow = row_size <= MAX_BROADCAST_BYTES // (max_rows + 1)
    masked_columns = (when(is_narrow, df[name]).alias(name) for name in df.columns)
    head = (
        df.select(
            *masked_columns, row_size.alias("_bytes"), is_narrow.alias("_is_narrow")
        )
        .limit(max_rows + 1)
        .toArrow()
    )
    if (
        head.num_rows > max_rows
        or head["_bytes"].to_numpy().sum() > MAX_BROADCAST_BYTES
    ):
        return None
    return (
        head.select(df.columns)
        if head["_is_narrow"].to_numpy().all()
        else df.limit(max_rows).toArrow()
    )


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Return the sorted distinct dates in a column. Dates have low cardinality, so they are safe to collect."""
    return sorted(df.select(column).distinct().toArrow()[column].to_pylist())


def skew_aware_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join in which adaptive query execution (AQE) can always split a hot key of ``left_df``.

    Spark splits a skewed join only if both sides read directly from a shuffle and no downstream operator relies
    on the join's partitioning. Neither holds next to an aggregation on the same key. Packing the join key into
    a single struct column forces dedicated shuffles for the join.
    """
    join_key = struct(*on)
    keyed_right_df = right_df.withColumn("_key", join_key).drop(*on)
    return (
        left_df.withColumn("_key", join_key)
        .join(keyed_right_df, "_key", how)
        .drop("_key")
    )


def broadcast_join_if_small(
    df: DataFrame,
    small_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a typically small table, such as one row per brand and day, on non-null keys.

    Spark cannot estimate the size of an aggregate up front, and would shuffle ``df`` on a low-cardinality key
    before learning it. This function checks the size of ``small_df`` first. If it fits, it is broadcast, and in an
    inner join its keys are pushed down so the scan of ``df`` can skip files. Otherwise a shuffle join is used.
    """
    arrow_table = collect_if_small(small_df, max_rows)
    return (
        skew_aware_join(df, small_df, on, how)
        if arrow_table is None
        else broadcast_join_collected(df, arrow_table, on, how)
    )


def broadcast_join_collected(
    df: DataFrame, arrow_table: pa.Table, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join an Arrow table returned by ``collect_if_small``, without shuffling ``df``."""
    if how == "left_anti" and not arrow_table.num_rows:
        return df
    if how == "inner":
        for name in on:
            df = df.filter(
                _build_pushdown_filter(col(name), pc.unique(arrow_table[name]))
            )
    return df.join(
        broadcast(df.sparkSession.createDataFrame(arrow_table)), list(on), how
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``place``.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles at most ``n`` rows
    of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def add_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group, without shuffling a whole group into one task.

    Range partitioning splits large groups into sorted runs, one per partition. Each task numbers its own rows,
    and a window over only the run lengths yields the offsets. The sorted data is materialized because both
    downstream reads must see the same runs.
    """
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    sorted_df = materialize(
        sorted_df.withColumns(
            {"_run": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    run_stats = sorted_df.groupBy(*group_by, "_run").agg(
        count("*").alias("length"), F.max("_serial").alias("last")
    )
    cumulative_count = F.sum("length").over(
        Window.partitionBy(*group_by).orderBy("_run")
    )
    offsets = run_stats.select(
        *group_by, "_run", (cumulative_count - col("last")).alias("_shift")
    )
    joined_df = skew_aware_join(sorted_df, offsets, [*group_by, "_run"], "inner")
    return joined_df.select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_column)
    )


def _estimate_size_bytes(field: StructField) -> Column:
    """Estimate a value's size in bytes. Types other than numbers and numeric arrays are measured as strings."""
    value = col(field.name)
    if isinstance(field.dataType, NumericType):
        return lit(8)
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return coalesce(array_size(value), lit(0)).cast("long") * 8 + 4
    return coalesce(octet_length(value.cast("string")), lit(0)).cast("long") + 4


def _build_pushdown_filter(column: Column, values: pa.Array) -> Column:
    """Build a predicate that can be pushed down to a scan. It matches all of ``values``, and possibly others."""
    if len(values) <= _MAX_IN_LIST_KEYS:
        return column.isin(values.to_pylist())
    bounds = pc.min_max(values).as_py()
    return column.between(bounds["min"], bounds["max"])
