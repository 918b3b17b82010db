"""Cross-document substring deduplication using relative Lempel-Ziv parsing (Kuruppu et al., 2010).

Documents are split into overlapping blocks of words, and every block is indexed as a reference. The index only
generates candidate pairs of a block and an earlier reference. Parsing then compares the actual words to find the spans.

Indexing every word n-gram would take more space than the corpus, so the index has two levels. The first stores one
anchor per n-gram: its shorter sub-phrase with the minimum hash (Schleimer et al., "Winnowing", 2003). Adjacent
n-grams usually share an anchor, and identical n-grams always do. A block with no shared anchor therefore has no shared
n-gram, so the second level indexes all n-grams of the remaining blocks only.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
)

from shelflake.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    is_run_start,
)
from shelflake.llm.support.documents import (
    join_annotations,
    with_derived_columns,
    disable_broadcast,
    require,
    sliced_udf,
    sanitized_text,
)
from shelflake.llm.support.hashing import window_hashes
from shelflake.llm.support.shared_keys import (
    link_shared_keys,
    get_linked_parts,
    part_tag,
)
from shelflake.llm.support.words import split_words
from shelflake.workspace import stage

_SPANS_SCHEMA = "array<struct<start int, end int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_BYTES_PER_WORD = 5


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 13, block_words: int = 256
) -> DataFrame:
    """Remove from ``text`` every n-gram of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Each word is removed together with its
    trailing whitespace. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (word positions, end
    exclusive). Duplicates within a document, or between texts with the same id, are kept. Documents with a null id
    are excluded from matching. ``block_words`` has no effect on the result.
    """
    spans = find_duplicate_spans(documents, min_words, block_words)
    spans = spans.groupBy("doc_id", "version").agg(
        sort_array(collect_set(struct("start", "end"))).alias("all")
    )
    annotated = join_annotations(
        documents,
        stage(spans, "spans"),
        lambda annotation: {"removed_spans": annotation["all"]},
    )
    deduplicated = sliced_udf(
        _remove_spans, f"text string, n_words long, spans {_SPANS_SCHEMA}"
    )(sanitized_text(), "removed_spans")

    def build_output_columns(result: Column) -> dict[str, Column]:
        n_removed = aggregate(
            result["spans"],
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        )
        return {
            "text": result.text,
            "removed_spans": result.spans,
            "n_words": result.n_words,
            "n_removed": n_removed,
        }

    return with_derived_columns(annotated, deduplicated, build_output_columns)


def find_duplicate_spans(
    documents: DataFrame, min_words: int = 13, block_words: int = 256
) -> DataFrame:
    """Find spans of at least ``min_words`` words that also occur in an earlier document.

    Returns ``doc_id``, ``version``, the word positions ``start`` and ``end``, and the earlier document's ``source_id``.
    """
    require(
        min_words >= 1 and block_words >= 1,
        "Passages and blocks need at least one word",
    )
    blocks = stage(_find_candidate_blocks(documents, min_words, block_words), "blocks")
    ngram_key_fn = partial(_compute_run_keys, min_words=min_words)
    links = link_shared_keys(
        blocks.withColumnRenamed("block", "text"),
        ngram_key_fn,
        _estimate_word_count(),
        col("tag"),
    )
    links = links.filter("source_id < doc_id")

    references = blocks.selectExpr(
        "doc_id AS source_id", "tag AS source_tag", "block AS reference"
    )
    pairs = links.join(disable_broadcast(references), ["source_id", "source_tag"])
    pairs = pairs.join(disable_broadcast(blocks), ["doc_id", "tag"])
    factors = sliced_udf(
        partial(_factorize_blocks, min_words=min_words), _SPANS_SCHEMA
    )("block", "reference")
    factors = pairs.select("doc_id", "version", "source_id", "number", inline(factors))
    block_offset = col("number") * block_words
    return factors.withColumns(
        {name: block_offset + col(name) for name in ("start", "end")}
    ).drop("number")


def find_long_factors(
    block: bytes,
    space_offsets: np.ndarray,
    reference: bytes,
    seeds: list[int],
    min_words: int,
) -> Iterator[tuple[int, int]]:
    """Greedily factorise a block against a reference and yield the spans of factors with at least ``min_words`` words.

    Both inputs must be single-spaced with a leading and a trailing space. ``space_offsets`` are the byte offsets of
    the spaces in ``block``. ``seeds`` are the word positions where a long factor may start; the words in between are
    literals. Greedy parsing can split a match across two factors, so n-grams that straddle the end of a factor are
    checked as well.
    """

    def is_unmatched(start: int, end: int) -> bool:
        return block[space_offsets[start] : space_offsets[end] + 1] not in reference

    cursor = 0
    while (seed_index := bisect_left(seeds, cursor)) < len(seeds):
        start = seeds[seed_index]
        ends = range(start + min_words, seeds[-1] + min_words + 1)
        match_count = (
            bisect_left(ends, True, key=partial(is_unmatched, start))
            if is_unmatched(start, ends[-1])
            else len(ends)
        )
        if not match_count:
            cursor = start + 1
            continue
        cursor = ends[match_count - 1]
        yield start, cursor
        for overlap_start in reversed(
            seeds[
                bisect_left(seeds, cursor - min_words + 1) : bisect_left(seeds, cursor)
            ]
        ):
            if not is_unmatched(overlap_start, overlap_start + min_words):
                yield overlap_start, overlap_start + min_words
                break


def anchor_keys(
    texts: pa.Array, min_words: int, block_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's hash, the index of its text, and its position in half-block units.

    An anchor whose n-grams all start in block ``n`` has position ``2 * n``. If they continue into the next block, it
    has position ``2 * n + 1``, which avoids a false match between the two blocks.
    """
    words = split_words(texts)
    window_size = _anchor_window_size(min_words, block_words)
    ngram_counts = np.maximum(words.counts() - min_words + 1, 0)
    ngram_starts = concat_ranges(words.bounds[:-1], ngram_counts)
    block_indices = concat_ranges(0, ngram_counts) // block_words
    phrase_hashes = window_hashes(words.hashes(), min_words - window_size + 1)

    # Pack the position into the low 32 bits of each hash, so the sliding-window minimum also gives the argmin.
    packed = phrase_hashes >> 32 << 32 | np.arange(len(phrase_hashes), dtype=np.uint64)
    window_min = packed.copy()
    for shift in range(1, window_size):
        np.minimum(window_min[:-shift], packed[shift:], out=window_min[:-shift])
    anchors = window_min[ngram_starts].astype(np.uint32)
    run_starts = np.flatnonzero(is_run_start(anchors))
    run_ends = run_starts + np.diff(run_starts, append=len(anchors)) - 1
    return (
        phrase_hashes[anchors[run_starts]],
        lengths_to_parent_indices(ngram_counts)[run_starts],
        block_indices[run_starts] + block_indices[run_ends],
    )


def _anchor_window_size(min_words: int, block_words: int) -> int:
    """Return the winnowing window size: the number of candidate anchor phrases per n-gram.

    The size is capped so that phrases stay longer than half an n-gram, which makes chance matches rare.
    """
    return max(min(min_words // 2, block_words), 1)


def _estimate_word_count() -> Column:
    return octet_length("text") / _BYTES_PER_WORD


def _find_candidate_blocks(
    documents: DataFrame, min_words: int, block_words: int
) -> DataFrame:
    size_kwargs = {"min_words": min_words, "block_words": block_words}
    expected_anchors = (
        _estimate_word_count() * 2 / (_anchor_window_size(**size_kwargs) + 1)
    )
    links = link_shared_keys(
        documents, partial(anchor_keys, **size_kwargs), expected_anchors
    )

    blocks_udf = sliced_udf(
        partial(_extract_block_texts, **size_kwargs),
        "array<struct<number int, block string>>",
    )
    blocks = get_linked_parts(documents, links).select(
        "doc_id", "version", inline(blocks_udf("text", "numbers"))
    )
    blocks = blocks.withColumn("tag", part_tag(col("version"), col("number")))
    return blocks.dropDuplicates(["doc_id", "version", "number"])


def _compute_run_keys(
    blocks: pa.Array, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, counts = split_words(blocks).windows(min_words)
    return hashes, lengths_to_parent_indices(counts), np.zeros(len(hashes), np.int32)


def _extract_block_texts(
    texts: pa.Array, places: pa.Array, min_words: int, block_words: int
) -> pa.Array:
    def extract_blocks(
        words: list[bytes], positions: list[int]
    ) -> list[tuple[int, bytes]]:
        return [
            (
                block_index,
                b" %b "
                % b" ".join(
                    words[
                        block_index * block_words : (block_index + 1) * block_words
                        + min_words
                        - 1
                    ]
                ),
            )
            for block_index in sorted(
                {
                    (position + offset) // 2
                    for position in positions
                    for offset in (0, 1)
                }
            )
            if 0 <= block_index * block_words < len(words)
        ]

    word_lists = (text.split() for text in texts.cast(pa.binary()).to_pylist())
    block_type = pa.struct({"number": pa.int32(), "block": pa.string()})
    return pa.array(
        map(extract_blocks, word_lists, places.to_pylist()), pa.list_(block_type)
    )


def _factorize_blocks(
    blocks: pa.Array, references: pa.Array, min_words: int
) -> pa.Array:
    def split_by_text(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        return np.split(values, lengths_to_offsets(counts)[1:-1])

    def factorize(
        block: bytes,
        reference: bytes,
        word_ends: np.ndarray,
        block_hashes: np.ndarray,
        reference_hashes: np.ndarray,
    ) -> list:
        if not len(reference_hashes):
            return []
        sorted_hashes = np.sort(reference_hashes)
        seeds = np.flatnonzero(
            sorted_hashes.take(
                np.searchsorted(sorted_hashes, block_hashes), mode="clip"
            )
            == block_hashes
        )
        space_offsets = np.append(0, word_ends - word_ends[-1] + len(block) - 1)
        return list(
            find_long_factors(
                block, space_offsets, reference, seeds.tolist(), min_words
            )
        )

    words = split_words(blocks)
    spans = map(
        factorize,
        blocks.cast(pa.binary()).to_pylist(),
        references.cast(pa.binary()).to_pylist(),
        split_by_text(words.ends, words.counts()),
        split_by_text(*words.windows(min_words)),
        split_by_text(*split_words(references).windows(min_words)),
    )
    return pa.array(spans, _SPANS_ARROW_TYPE)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = split_words(texts)
    output_texts = texts.cast(pa.binary()).to_pylist()
    merged_spans = [_merge_spans(row_spans or []) for row_spans in spans.to_pylist()]
    for row, (text, removed_spans) in enumerate(zip(output_texts, merged_spans)):
        if removed_spans:
            starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
            offsets = np.append(
                starts - starts[0] + len(text) - len(text.lstrip()), len(text)
            )
            boundaries = [0, *offsets[np.ravel(removed_spans)].tolist(), len(text)]
            output_texts[row] = b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
    fields = [
        pa.array(output_texts, pa.string()),
        pa.array(words.counts()),
        pa.array(merged_spans, _SPANS_ARROW_TYPE),
    ]
    return pa.StructArray.from_arrays(fields, ["text", "n_words", "spans"])


def _merge_spans(sorted_spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in sorted_spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged
