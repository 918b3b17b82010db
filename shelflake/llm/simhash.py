"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints that differ in at most ``d`` bits differ in at most ``d // m`` bits of one of their ``m`` segments.
Each segment has its own hash table, which a fingerprint probes with every key in the Hamming ball of that radius.
Candidate pairs are then verified on all 64 bits, so the search is exact. Exact duplicates share a fingerprint, and
each distinct fingerprint is searched only once.
"""

from collections.abc import Iterable
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    shiftrightunsigned,
    struct,
)

from shelflake.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from shelflake.llm.support.components import (
    EDGE_SCHEMA,
    connected_components,
    to_star_edges,
)
from shelflake.llm.support.documents import (
    document_id,
    document_key,
    disable_broadcast,
    require,
    sliced_udf,
    text_version,
    unique_column_name,
    sanitized_text,
)
from shelflake.llm.support.tiles import (
    TILE_SIDE,
    assign_tiles,
    compare_in_tiles,
    compute_bucket_sizes,
)
from shelflake.llm.support.words import split_words
from shelflake.scaling import skew_aware_join
from shelflake.workspace import stage

HASH_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text: the bits set in more than half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text with no words has fingerprint 0.
    """
    require(shingle_words >= 1, "A shingle needs at least one word")
    return sliced_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``version``, ``fingerprint``, ``component_id`` and ``is_first`` for each input row.

    A group is a connected component of the graph linking fingerprints within Hamming distance ``max_distance``, so
    all empty texts share a group. ``component_id`` is the group's smallest id, and is null only if all its ids are
    null. ``is_first`` marks that document; if its id occurs with several texts, only one version is marked.
    """
    fingerprint = simhash(sanitized_text(), shingle_words).alias("fingerprint")
    doc_fingerprints = stage(
        documents.select(document_id(), text_version().alias("version"), fingerprint),
        "fingerprints",
    )
    sort_key = struct(col("doc_id").isNull().alias("is_nameless"), "doc_id", "version")
    nodes = stage(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "fingerprints",
    )

    components = connected_components(
        build_hamming_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    nodes = nodes.join(components, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = skew_aware_join(
        nodes.drop("first"),
        nodes.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    return skew_aware_join(doc_fingerprints, groups, ["fingerprint"]).select(
        *doc_fingerprints.columns,
        col("first.doc_id").alias("component_id"),
        (col("first") == sort_key).alias("is_first")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns."""
    join_key = unique_column_name(documents, "key")
    representatives = find_near_duplicate_groups(
        documents, shingle_words, max_distance
    ).filter("is_first")
    representatives = disable_broadcast(
        representatives.select(struct("doc_id", "version").alias(join_key))
    )
    return (
        documents.withColumn(join_key, document_key())
        .dropDuplicates([join_key])
        .join(representatives, join_key, "left_semi")
        .drop(join_key)
    )


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values.

    The edges give the same connected components as linking every pair within ``max_distance`` bits. Segments are as
    wide as a one-bit probe radius allows, which keeps the hash tables sparse.
    """
    require(0 <= max_distance < 32, "The bit distance must lie between 0 and 31")
    num_segments = max(max_distance // 2 + 1, 2)
    width = 64 // num_segments
    radius = max_distance // num_segments
    flip_masks = [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(width), size)
    ]

    segment_keys = [
        shiftrightunsigned("fingerprint", segment * width).bitwiseAND((1 << width) - 1)
        + (segment << width)
        for segment in range(num_segments)
    ]
    entries = fingerprints.select(
        "fingerprint", explode(array(*segment_keys)).alias("own_key")
    )
    probes = entries.withColumn("flipped", explode(lit(flip_masks)))
    probe_key = col("own_key").bitwiseXOR(col("flipped"))
    # Matching is symmetric, so probing only keys up to the fingerprint's own key still finds every pair.
    probes = probes.filter(probe_key <= col("own_key"))
    role_flags = (col("flipped") == 0).alias("is_entry"), lit(True).alias("is_probe")
    probes = probes.select("fingerprint", probe_key.alias("key"), *role_flags)
    tiled_probes = assign_tiles(probes, compute_bucket_sizes(probes), tile_side)
    return compare_in_tiles(
        tiled_probes,
        ["fingerprint"],
        partial(_verify_edges, max_distance=max_distance),
        EDGE_SCHEMA,
    )


def _verify_edges(tile: list[tuple], max_distance: int) -> Iterable[tuple[int, int]]:
    """Filter a tile's candidate pairs by full Hamming distance and return a spanning forest of the matches."""
    entries = np.array(
        [fingerprint for is_entry, _, fingerprint in tile if is_entry], np.int64
    )
    probes = np.array(
        [fingerprint for _, is_probe, fingerprint in tile if is_probe], np.int64
    )
    distances = np.bitwise_count((entries[:, None] ^ probes).view(np.uint64))
    rows, columns = np.nonzero((distances > 0) & (distances <= max_distance))
    return (
        zip(
            *(
                endpoints.tolist()
                for endpoints in to_star_edges(entries[rows], probes[columns])
            )
        )
        if len(rows)
        else ()
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, shingle_counts = _hash_shingles(texts, shingle_words)
    bin_offsets = 256 * lengths_to_parent_indices(shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    widths = words.ends - words.starts + 1
    normalized_bytes = words.data[concat_ranges(words.starts, widths)]
    offsets = lengths_to_offsets(widths)
    normalized_bytes[offsets[1:] - 1] = ord(" ")

    sizes = np.minimum(words.counts(), shingle_words)
    counts = np.where(sizes > 0, words.counts() - sizes + 1, 0)
    shingle_starts = concat_ranges(words.bounds[:-1], counts)
    spans = map(
        slice,
        offsets[shingle_starts].tolist(),
        (offsets[shingle_starts + np.repeat(sizes, counts)] - 1).tolist(),
    )
    shingles = map(normalized_bytes.tobytes().__getitem__, spans)
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(shingle_starts),
        ),
        counts,
    )
