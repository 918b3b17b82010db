"""Skew handling for buckets of templated lines, where a shared segment is a very unselective join key.

If the lines differ in only a few characters, such as a counter, most are near-duplicates of a neighbour in sort order.
Those are resolved directly and skip probing. If they differ more, the bucket is resegmented so that each segment
covers some varying characters. Any split points give the same matches, so it is safe to choose them from a sample.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    lit,
    rpad,
    struct,
    when,
    xxhash64,
)

from shelflake.llm.line_dedup.verification import LINE_KEY, near_repeats
from shelflake.llm.support.documents import sliced_udf
from shelflake.scaling import top_n_per_group
from shelflake.workspace import stage

_SAMPLE_LINES = 256

# Fractions of line pairs allowed to share a segment, strictest first. Above the last, resegmenting is not worthwhile.
_COLLISION_RATES = (0.0001, 0.001, 0.005, 0.02)


def find_neighbour_duplicates(
    skewed_lines: DataFrame, max_edits: int, tile_side: int
) -> DataFrame:
    """Return the keys of lines that are near-duplicates of an earlier line among their neighbours in sort order."""
    sorted_lines = (
        skewed_lines.dropDuplicates(LINE_KEY)
        .repartitionByRange("line")
        .sortWithinPartitions("line")
    )
    tile_cols = {
        "key": expr(f"monotonically_increasing_id() div {tile_side}"),
        "cell": lit(0),
    }
    flag_cols = {"is_entry": lit(True), "is_probe": lit(True)}
    return stage(
        near_repeats(sorted_lines.withColumns(tile_cols | flag_cols), max_edits),
        "lines",
    )


def resegment_skewed_buckets(
    skewed_lines: DataFrame, known_duplicates: DataFrame, max_edits: int
) -> DataFrame:
    """Build new probes for the lines in skewed buckets. ``known_duplicates`` are kept only as index entries."""
    sample = top_n_per_group(
        skewed_lines.filter("is_entry"), ["key"], [xxhash64("line")], _SAMPLE_LINES
    )
    split_udf = sliced_udf(
        partial(_choose_split_points_batch, segments=max_edits + 1), "array<int>"
    )
    split_points = (
        sample.groupBy("key")
        .agg(collect_list("line").alias("lines"))
        .select("key", split_udf("lines").alias("cuts"))
    )

    def build_probe(segment: int, shift: int) -> Column:
        start = col("cuts")[segment]
        end = col("cuts")[segment + 1]
        # Right-pad with line feeds, which does not change the edit distance between lines.
        substring = rpad(
            F.substring("line", start + shift + 1, end - start), end - start, "\n"
        )
        return struct(
            xxhash64("key", lit(segment), substring), col("is_entry") & (shift == 0)
        )

    probes = [
        build_probe(segment, shift)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
    ]
    original_probes = array(struct("key", "is_entry"))
    new_probes = array(*probes).cast("array<struct<key long, is_entry boolean>>")
    df = skewed_lines.join(stage(split_points, "cuts"), "key").join(
        known_duplicates.withColumn("is_settled", lit(True)), LINE_KEY, "left"
    )
    is_probe = col("is_settled").isNull().alias("is_probe")
    df = df.select(
        *LINE_KEY,
        is_probe,
        inline(when(col("cuts").isNull(), original_probes).otherwise(new_probes)),
    )
    return stage(df.filter("is_entry OR is_probe"), "probes")


def _choose_split_points_batch(samples: pa.Array, segments: int) -> pa.Array:
    return pa.array(
        [_choose_split_points(lines.as_py(), segments) for lines in samples],
        pa.list_(pa.int32()),
    )


def _choose_split_points(lines: list[str], segments: int) -> list[int] | None:
    """Greedily choose the shortest segments that each distinguish nearly all lines, or return None if none do."""
    columns = np.array(lines).view(np.uint32).reshape(len(lines), -1).T
    varying_positions = np.flatnonzero((columns != columns[:, :1]).any(axis=1)).tolist()
    for collision_rate in _COLLISION_RATES:
        split_points = [0]
        group_ids = np.zeros(len(lines), np.int64)
        for position in varying_positions:
            _, group_ids, sizes = np.unique(
                group_ids << 32 | columns[position],
                return_inverse=True,
                return_counts=True,
            )
            if sizes @ (sizes - 1) <= collision_rate * len(lines) ** 2:
                split_points = [*split_points, position + 1]
                group_ids = np.zeros_like(group_ids)
            if len(split_points) > segments:
                return split_points
    return None
