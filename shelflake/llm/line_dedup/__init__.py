"""Exact and fuzzy line deduplication using a partition-based similarity join (Li et al., "Pass-Join", 2011).

Each line is split into ``max_edits + 1`` segments, so at least one is unchanged by the allowed edits. Segments are
indexed by number and width. Each line probes the index with the few substrings that could match such a segment, and
candidates are verified with banded bit-parallel edit distance.

Most lines share no segment with any other. A hash-only pass filters those out, so only the rest are shuffled as text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    length,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from shelflake.llm.line_dedup.crowds import (
    resegment_skewed_buckets,
    find_neighbour_duplicates,
)
from shelflake.llm.line_dedup.segments import (
    LineDedupConfig,
    compute_probe_keys,
    build_probes,
)
from shelflake.llm.line_dedup.verification import LINE_KEY, near_repeats, line_sketch
from shelflake.llm.support.arrays import lengths_to_parent_indices, concat_ranges
from shelflake.llm.support.documents import join_annotations
from shelflake.llm.support.shared_keys import link_shared_keys, get_linked_parts
from shelflake.llm.support.tiles import TILE_SIDE, assign_tiles, compute_bucket_sizes
from shelflake.llm.support.words import WHITE_SPACE
from shelflake.scaling import top_n_per_group
from shelflake.workspace import stage

_BYTES_PER_KEY = 20

# Beyond this many rows of tiles, tiling a bucket would replicate its lines more than resegmenting it does.
_SKEWED_BUCKET_ROWS = 16


def remove_repeated_lines(
    documents: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Remove lines that duplicate an earlier line from ``text``, and list their line numbers in ``removed_lines``.

    Lines are split on line feeds and numbered from 0. They are ordered by document id, then line number, and a removed
    line still counts as an earlier occurrence. Texts that share an id are ordered by hash. Null text stays null, and
    documents with a null id are left unchanged and never cause removals elsewhere.
    """
    duplicates = find_repeated_lines(documents, config, tile_side).groupBy(
        "doc_id", "version"
    )
    duplicates = stage(
        duplicates.agg(sort_array(collect_set("number")).alias("numbers")), "lines"
    )
    annotated = join_annotations(
        documents,
        duplicates,
        lambda match: {"removed_lines": coalesce(match["numbers"], array())},
    )

    def drop_removed_lines(lines: Column) -> Column:
        retained_numbers = array_except(
            sequence(lit(0), size(lines) - 1), "removed_lines"
        )
        return array_join(
            transform(retained_numbers, lambda number: lines[number]), "\n"
        )

    # Wrap the split in an array so it is evaluated once. As a column, the optimizer could re-evaluate it per line.
    deduplicated_text = transform(array(split("text", "\n")), drop_removed_lines)[0]
    return annotated.withColumn(
        "text",
        when(size("removed_lines") > 0, deduplicated_text).otherwise(col("text")),
    )


def find_repeated_lines(
    documents: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``number`` for lines that duplicate an earlier line. Rows may repeat."""
    lines = stage(_find_candidate_lines(documents, config), "lines")
    distinct_lines = top_n_per_group(
        lines, [xxhash64("line"), "line"], LINE_KEY, 1
    ).select(*LINE_KEY, "line")
    feature_cols = {
        "probes": build_probes(col("line"), config),
        "sketch": line_sketch(col("line")),
    }
    distinct_lines = stage(distinct_lines.withColumns(feature_cols), "lines")
    duplicates = lines.select(LINE_KEY).join(distinct_lines, LINE_KEY, "left_anti")

    probes = distinct_lines.select(
        *LINE_KEY, inline("probes"), lit(True).alias("is_probe")
    )
    buckets = compute_bucket_sizes(probes)
    is_skewed = col("entries") > _SKEWED_BUCKET_ROWS * tile_side
    tiled_probes = assign_tiles(probes, buckets.filter(~is_skewed), tile_side)
    if not buckets.filter(is_skewed).isEmpty():
        skewed_lines = probes.join(buckets.filter(is_skewed), "key", "left_semi").join(
            distinct_lines.drop("probes"), LINE_KEY
        )
        skewed_lines = stage(skewed_lines, "lines")
        neighbour_duplicates = find_neighbour_duplicates(
            skewed_lines, config.max_edits, tile_side
        )
        probes = resegment_skewed_buckets(
            skewed_lines, neighbour_duplicates, config.max_edits
        )
        tiled_probes = tiled_probes.unionByName(
            assign_tiles(probes, compute_bucket_sizes(probes), tile_side)
        )
        duplicates = duplicates.union(neighbour_duplicates)
    return duplicates.union(
        stage(
            near_repeats(tiled_probes.join(distinct_lines, LINE_KEY), config.max_edits),
            "lines",
        )
    )


def _find_candidate_lines(documents: DataFrame, config: LineDedupConfig) -> DataFrame:
    def extract_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lines = pc.split_pattern(texts, "\n")
        line_counts = pc.list_value_length(lines).to_numpy()
        keys, line_indices, _ = compute_probe_keys(
            pc.ascii_trim(lines.flatten(), WHITE_SPACE), config
        )
        return (
            keys,
            lengths_to_parent_indices(line_counts)[line_indices],
            concat_ranges(0, line_counts)[line_indices],
        )

    links = link_shared_keys(
        documents, extract_keys, octet_length("text") / _BYTES_PER_KEY
    )
    candidates = get_linked_parts(documents, links).withColumn(
        "lines", split("text", "\n")
    )
    candidates = candidates.withColumn("number", explode("numbers"))
    line = btrim(get("lines", col("number")), lit(WHITE_SPACE))
    return candidates.select(*LINE_KEY, line.alias("line")).filter(
        length("line") >= config.min_chars
    )
