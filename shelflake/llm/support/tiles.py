"""Tiled probing of a hash index with arbitrarily large buckets, without materializing candidate pairs as rows.

Each bucket is split into a grid, with entries hashed to rows and probes to columns. Each cell is a tile of bounded
size that one task compares in memory, and every probe-entry pair in a bucket falls in exactly one tile. Most buckets
fit in a single tile. A skewed bucket needs a quadratic number of comparisons, which are spread across all executors.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflake.workspace import stage

TILE_SIDE = 256


def compute_bucket_sizes(probes: DataFrame) -> DataFrame:
    """Count the ``entries`` and ``probes`` for each ``key`` that can produce a candidate pair.

    Each input row has a ``key``, the flags ``is_entry`` and ``is_probe``, and columns identifying its source record.
    """
    counts = (
        count_if("is_entry").alias("entries"),
        count_if("is_probe").alias("probes"),
        count("*").alias("size"),
    )
    buckets = (
        probes.groupBy("key")
        .agg(*counts)
        .where("entries > 0 AND probes > 0 AND size > 1")
    )
    return stage(buckets.drop("size"), "buckets")


def assign_tiles(
    probes: DataFrame, buckets: DataFrame, side: int = TILE_SIDE
) -> DataFrame:
    """Replicate the rows of the given buckets to each of their tiles (``key``, ``cell``), with per-tile role flags."""
    id_columns = [
        name for name in probes.columns if name not in ("key", "is_entry", "is_probe")
    ]
    height = ceil(col("entries") / side)
    width = ceil(col("probes") / side)
    cell = col("cell")
    row = pmod(xxhash64(*id_columns), height)
    column = pmod(F.hash(*id_columns), width)
    entry_cells = when(
        col("is_entry"), sequence(row * width, (row + 1) * width - 1)
    ).otherwise(array())
    probe_cells = when(
        col("is_probe"), sequence(column, (height - 1) * width + column, width)
    ).otherwise(array())
    tiled = probes.join(buckets, "key").withColumn(
        "cell", explode(array_union(entry_cells, probe_cells))
    )
    roles = {"is_entry": floor(cell / width) == row, "is_probe": cell % width == column}
    return tiled.select(
        *id_columns,
        "key",
        "cell",
        *((col(name) & in_tile).alias(name) for name, in_tile in roles.items()),
    )


def compare_in_tiles(
    tiled: DataFrame,
    columns: Sequence[str],
    compare: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``compare`` on each tile's rows, given as ``(is_entry, is_probe, *columns)`` and sorted by ``columns``."""
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(_to_python_list(column) for column in batch.columns))
        )
        tiles = (
            [row[2:] for row in tile] for _, tile in groupby(rows, itemgetter(0, 1))
        )
        for results in batched(
            (result for tile in tiles for result in compare(tile)), 10_000
        ):
            yield pa.record_batch(list(zip(*results)), schema=result_schema)

    partitioned = tiled.select(
        "key", "cell", "is_entry", "is_probe", *columns
    ).repartition("key", "cell")
    return partitioned.sortWithinPartitions("key", "cell", *columns).mapInArrow(
        compare_partition, schema
    )


def _to_python_list(column: pa.Array) -> list:
    return column.to_numpy(zero_copy_only=False).tolist()
