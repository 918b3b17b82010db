"""Candidate verification: find the lines in each tile that are within the edit distance limit of an earlier line."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from shelflake.llm.support.arrays import lengths_to_offsets
from shelflake.llm.support.documents import sliced_udf
from shelflake.llm.support.edit_distance import is_within_edit_distance
from shelflake.llm.support.tiles import compare_in_tiles

# Columns that identify a line. Their sort order determines which occurrence is earlier.
LINE_KEY = ["doc_id", "version", "number"]


def near_repeats(placed: DataFrame, max_edits: int) -> DataFrame:
    """Return the line keys of probes that match an earlier entry in their tile. Requires ``line`` and ``sketch``."""
    compare_fn = partial(_find_near_duplicates, max_edits=max_edits)
    return compare_in_tiles(
        placed,
        [*LINE_KEY, "sketch", "line"],
        compare_fn,
        "doc_id long, version int, number int",
    )


def line_sketch(line: Column) -> Column:
    """Compute a 64-bit sketch by flipping one bit per character bigram. One edit changes at most four bits."""
    return sliced_udf(_compute_sketches, "long")(line)


def _compute_sketches(lines: pa.Array) -> pa.Array:
    lengths = pc.utf8_length(lines).to_numpy() + 1
    code_points = np.frombuffer(
        ("\n" + "\n".join(lines.to_pylist()) + "\n").encode("utf-32-le"), np.uint32
    )
    bits = (code_points[:-1] * np.uint32(0x9E3779B1) + code_points[1:]) * np.uint32(
        0x85EBCA6B
    ) >> 26
    return pa.array(
        np.bitwise_xor.reduceat(
            np.uint64(1) << bits, lengths_to_offsets(lengths)[:-1]
        ).view(np.int64)
    )


def _find_near_duplicates(tile: list[tuple], max_edits: int) -> Iterator[tuple]:
    seen_entries: list[tuple[list, int, str]] = []
    for is_entry, is_probe, *line_key, sketch, line in tile:
        sketch %= 1 << 64
        if is_probe and any(
            other_key != line_key
            and is_within_edit_distance(line, other_line, max_edits)
            for other_key, other_sketch, other_line in seen_entries
            if (sketch ^ other_sketch).bit_count() <= 4 * max_edits
        ):
            yield tuple(line_key)
        if is_entry:
            seen_entries.append((line_key, sketch, line))
