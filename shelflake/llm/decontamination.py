"""Benchmark contamination detection using greedy string tiling (Wise, 1993), which tolerates reordered passages.

A tile is a run of terms shared by a benchmark item and a document. Tiles never overlap and are selected longest
first. A document is contaminated if its tiles cover enough of an item, or if any single tile is long enough.

A tile is made up of seeds: n-grams of the minimum match length. A single pass reduces each document to an excerpt
containing only the terms of seeds that pass a fixed-size bitmap filter. Excerpts are joined to items on their seeds
and then tiled. The benchmark can be any size; a saturated filter only makes the excerpts longer.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelflake.llm.support.arrays import lengths_to_offsets, to_list_array
from shelflake.llm.support.documents import (
    join_annotations,
    document_id,
    disable_broadcast,
    require,
    sliced_udf,
    text_version,
    sanitized_text,
)
from shelflake.llm.support.hashing import window_hashes
from shelflake.llm.support.words import split_terms
from shelflake.scaling import skew_aware_join
from shelflake.workspace import stage

FILTER_BITS = 26

_TILE_FIELDS = ("item_start", "doc_start", "length")
_TILES_SCHEMA = "array<struct<item_start int, doc_start int, length int>>"
_DOCUMENT_KEY = ("doc_id", "version")
_ITEM_KEY = ("item_id", "item_version")


@dataclass(frozen=True)
class TilingConfig:
    """Match thresholds. An item matches if tiles of at least ``min_match`` terms cover ``min_coverage`` of its terms.

    A single tile of ``long_match`` terms also matches, since it is a verbatim quotation regardless of item length.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    long_match: int = 13

    def __post_init__(self) -> None:
        require(
            1 <= self.min_match <= self.long_match,
            "min_match must lie between 1 and long_match",
        )
        require(
            0 < self.min_coverage <= 1, "The coverage must be above 0 and at most 1"
        )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (the match count), and the best match's ``item_id`` and ``coverage``.

    Coverage ties are broken by the smallest item id. Clean documents get a null ``item_id`` and a coverage of 0.
    """
    best_match = F.min(
        struct((-col("coverage")).alias("shortfall"), "item_id", "coverage")
    )
    matches = find_benchmark_matches(documents, benchmark, config)
    summaries = matches.groupBy(*_DOCUMENT_KEY).agg(
        count("*").alias("n_items"), best_match.alias("best")
    )

    def build_columns(summary: Column) -> dict[str, Column]:
        return {
            "contaminated": summary.isNotNull(),
            "n_items": coalesce(summary.n_items, lit(0)),
            "item_id": summary.best.item_id,
            "coverage": coalesce(summary.best.coverage, lit(0.0)),
        }

    return join_annotations(documents, stage(summaries, "contamination"), build_columns)


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return every pair of a document and a benchmark item (``item_id``, ``text``) that meets the match thresholds.

    Matching ignores case and punctuation. Items that are null or shorter than ``min_match`` never match. The result
    has ``doc_id``, ``version``, ``item_id``, ``coverage`` and ``tiles`` (as term positions). Both inputs are
    deduplicated, and a null id is treated like any other id.
    """
    items = stage(_prepare_benchmark_items(benchmark, config), "items")
    excerpts = stage(
        _extract_candidate_excerpts(
            documents, _build_seed_filter(items), config.min_match
        ),
        "excerpts",
    )
    min_terms = least("needed", lit(config.long_match))

    seed_hits = excerpts.select(
        *_DOCUMENT_KEY, size("terms").alias("offered"), explode("seeds").alias("seed")
    )
    seed_hits = seed_hits.join(
        _select_discriminative_seeds(items, config), "seed"
    ).filter(col("offered") >= min_terms)
    pairs = skew_aware_join(
        seed_hits.select(*_DOCUMENT_KEY, *_ITEM_KEY).distinct(),
        disable_broadcast(excerpts),
        _DOCUMENT_KEY,
        "inner",
    )
    pairs = skew_aware_join(pairs, items, _ITEM_KEY, "inner")
    max_matching_seeds = size("item_seeds") - size(array_except("item_seeds", "seeds"))
    pairs = pairs.filter(max_matching_seeds * config.min_match >= min_terms)

    tiles_udf = sliced_udf(
        partial(_compute_pair_tiles, min_match=config.min_match), _TILES_SCHEMA
    )
    tiled = pairs.withColumn("tiles", tiles_udf("item_terms", "terms", "positions"))
    covered_terms = aggregate("tiles.length", lit(0), lambda acc, length: acc + length)
    matches = tiled.filter(
        (covered_terms >= col("needed"))
        | (array_max("tiles.length") >= config.long_match)
    )
    return matches.select(
        *_DOCUMENT_KEY,
        "item_id",
        (covered_terms / size("item_terms")).alias("coverage"),
        "tiles"
    )


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Tile two sequences of term hashes and return ``(item_start, text_start, length)`` for each tile.

    Running Karp-Rabin searches the unmarked terms for long matches first, halving the search length until it reaches
    ``min_match``. Ties in length are broken by the earliest position in the item, then in the text.
    """
    item_unmarked = np.ones(len(item), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    for min_length in (4 * min_match, 2 * min_match, min_match):
        heap = sorted(
            _find_maximal_matches(item, item_unmarked, text, text_unmarked, min_length)
        )
        while heap:
            neg_length, item_start, text_start = heapq.heappop(heap)
            item_span = slice(item_start, item_start - neg_length)
            text_span = slice(text_start, text_start - neg_length)
            is_unmarked = item_unmarked[item_span] & text_unmarked[text_span]
            if is_unmarked.all():
                item_unmarked[item_span] = text_unmarked[text_span] = False
                tiles.append((item_start, text_start, -neg_length))
                continue
            offset = 0
            for is_unmarked_run, run in groupby(is_unmarked.tolist()):
                length = len(list(run))
                if is_unmarked_run and length >= min_length:
                    heapq.heappush(
                        heap, (-length, item_start + offset, text_start + offset)
                    )
                offset += length
    return sorted(tiles)


def _find_maximal_matches(
    item: np.ndarray,
    item_unmarked: np.ndarray,
    text: np.ndarray,
    text_unmarked: np.ndarray,
    min_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, item_start, text_start)`` for each maximal match of at least ``min_length`` unmarked terms."""

    def is_match(item_pos: int, text_pos: int) -> bool:
        in_bounds = 0 <= item_pos < len(item) and 0 <= text_pos < len(text)
        return (
            in_bounds
            and item_unmarked[item_pos]
            and text_unmarked[text_pos]
            and item[item_pos] == text[text_pos]
        )

    item_starts_by_hash = defaultdict(list)
    for item_start, window_hash in _hash_unmarked_windows(
        item, item_unmarked, min_length
    ):
        item_starts_by_hash[window_hash].append(item_start)
    for text_start, window_hash in _hash_unmarked_windows(
        text, text_unmarked, min_length
    ):
        for item_start in item_starts_by_hash.get(window_hash, ()):
            if not is_match(item_start - 1, text_start - 1):
                length = 0
                while is_match(item_start + length, text_start + length):
                    length += 1
                if length >= min_length:
                    yield -length, item_start, text_start


def _hash_unmarked_windows(
    terms: np.ndarray, is_unmarked: np.ndarray, length: int
) -> Iterator[tuple[int, int]]:
    unmarked_cumsum = lengths_to_offsets(is_unmarked)
    starts = np.flatnonzero(
        unmarked_cumsum[length:] - unmarked_cumsum[:-length] == length
    )
    return zip(starts.tolist(), window_hashes(terms, length)[starts].tolist())


def _compute_pair_tiles(
    items: pa.Array, excerpts: pa.Array, positions: pa.Array, min_match: int
) -> pa.Array:
    def tile_pair(
        item: np.ndarray, excerpt: np.ndarray, doc_positions: np.ndarray
    ) -> list[tuple[int, int, int]]:
        # Insert a sentinel term that matches no item at each gap in the excerpt, so tiles cannot span gaps.
        gaps = np.flatnonzero(np.diff(doc_positions) > 1) + 1
        excerpt, doc_positions = np.insert(excerpt, gaps, 0), np.insert(
            doc_positions, gaps, 0
        )
        return [
            (start, doc_positions[idx], length)
            for start, idx, length in greedy_string_tiling(item, excerpt, min_match)
        ]

    tiles = (
        tile_pair(*(cell.values.to_numpy() for cell in row))
        for row in zip(items, excerpts, positions)
    )
    return pa.array(tiles, pa.list_(pa.struct(dict.fromkeys(_TILE_FIELDS, pa.int32()))))


def _prepare_benchmark_items(benchmark: DataFrame, config: TilingConfig) -> DataFrame:
    def tokenize(texts: pa.Array) -> pa.Array:
        terms = split_terms(texts)
        seeds, counts = terms.windows(config.min_match)
        fields = [
            to_list_array(terms.hashes().view(np.int64), terms.counts()),
            to_list_array(seeds.view(np.int64), counts),
        ]
        return pa.StructArray.from_arrays(fields, ["item_terms", "item_seeds"])

    tokenized = sliced_udf(tokenize, "item_terms array<long>, item_seeds array<long>")(
        "text"
    ).alias("analysed")
    items = benchmark.select("item_id", sanitized_text().alias("text")).distinct()
    items = items.select(
        "item_id", xxhash64("text").alias("item_version"), tokenized
    ).select(*_ITEM_KEY, "analysed.*")
    return items.withColumn(
        "needed", ceil(size("item_terms") * config.min_coverage - 1e-9).cast("int")
    )


def _build_seed_filter(items: DataFrame) -> np.ndarray:
    """Build a bitmap of the benchmark's seeds, indexed by the top ``FILTER_BITS`` bits of each seed hash."""
    bits = items.select(explode("item_seeds").alias("seed"))
    bits = bits.select(
        shiftrightunsigned("seed", 64 - FILTER_BITS).cast("int").alias("bit")
    )
    words = bits.groupBy(shiftright("bit", 6).alias("word")).agg(
        expr("bit_or(shiftleft(1L, bit)) AS bits")
    )
    words = words.toArrow()
    seed_filter = np.zeros(1 << FILTER_BITS - 6, "<i8")
    seed_filter[words["word"].to_numpy()] = words["bits"].to_numpy()
    return seed_filter.view(np.uint8)


def _extract_candidate_excerpts(
    documents: DataFrame, seed_filter: np.ndarray, min_match: int
) -> DataFrame:
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(seed_filter)

    def extract_excerpts(texts: pa.Array) -> pa.Array:
        terms = split_terms(texts)
        hashes = terms.hashes().view(np.int64)
        seeds = window_hashes(hashes, min_match)
        bits = (seeds >> 64 - FILTER_BITS).view(np.int64)
        starts = np.flatnonzero(
            broadcast_filter.value.take(bits >> 3) >> (bits & 7).astype(np.uint8) & 1
        )
        starts = starts[
            starts + min_match
            <= terms.bounds[np.searchsorted(terms.bounds, starts, "right")]
        ]
        term_indices = np.unique(starts[:, None] + np.arange(min_match))
        counts = np.diff(np.searchsorted(term_indices, terms.bounds))
        fields = {
            "seeds": to_list_array(
                seeds[starts].view(np.int64),
                np.diff(np.searchsorted(starts, terms.bounds)),
            ),
            "terms": to_list_array(hashes[term_indices], counts),
            "positions": to_list_array(
                term_indices - np.repeat(terms.bounds[:-1], counts), counts
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    excerpt_udf = sliced_udf(
        extract_excerpts, "seeds array<long>, terms array<long>, positions array<long>"
    )
    excerpts = documents.select(
        document_id(),
        text_version().alias("version"),
        excerpt_udf(sanitized_text()).alias("excerpt"),
    )
    excerpts = excerpts.select(*_DOCUMENT_KEY, "excerpt.*").filter(size("seeds") > 0)
    return excerpts.withColumn("seeds", array_distinct("seeds")).dropDuplicates(
        list(_DOCUMENT_KEY)
    )


def _select_discriminative_seeds(items: DataFrame, config: TilingConfig) -> DataFrame:
    """Return each item's seeds, pruning the most frequent in the benchmark as long as those alone cannot match it.

    Otherwise, a prefix shared by thousands of items would join all of them to every document that contains it.
    """
    seeds = items.select(
        *_ITEM_KEY, "needed", posexplode("item_seeds").alias("start", "seed")
    )
    seeds = skew_aware_join(
        seeds, seeds.groupBy("seed").agg(count("*").alias("uses")), ["seed"]
    )
    sorted_seeds = sort_array(collect_list(struct("start", "uses", "seed")))
    seeds_by_item = seeds.groupBy(*_ITEM_KEY, "needed").agg(sorted_seeds.alias("seeds"))

    def max_frequency_at_term(position: Column) -> Column:
        start = greatest(position - config.min_match + 1, lit(1))
        return array_max(F.slice("seeds", start, position - start + 1).uses)

    def min_frequency_in_long_match(start: Column) -> Column:
        num_seeds = config.long_match - config.min_match + 1
        min_frequency = array_min(F.slice("seeds", start, num_seeds).uses)
        return when(start + num_seeds - 1 <= size("seeds"), min_frequency)

    positions = sequence(lit(1), size("seeds") + config.min_match - 1)
    coverage_cutoff = element_at(
        sort_array(transform(positions, max_frequency_at_term), asc=False),
        col("needed"),
    )
    long_match_cutoff = array_max(transform(positions, min_frequency_in_long_match))
    seeds_by_item = seeds_by_item.withColumn(
        "most_uses", greatest(coverage_cutoff, long_match_cutoff)
    )
    selected_seeds = seeds_by_item.select(
        *_ITEM_KEY, "needed", "most_uses", inline("seeds")
    ).filter("uses <= most_uses")
    return selected_seeds.select(*_ITEM_KEY, "needed", "seed")
