"""Document fingerprinting using I-Match (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

The lexicon contains the terms with mid-range inverse document frequency (IDF). More frequent terms are stop words and
rarer ones are typos, dates and counters, so near-duplicates tend to share the remaining terms. A signature is a hash
of a document's sorted distinct terms within one subset of the lexicon. The first subset is the full lexicon and the
others are random. An edit changes only the signatures of subsets that contain an affected term, so large subsets are
sensitive to small edits, while small subsets still detect similarity after heavy edits.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    array_size,
    col,
    collect_set,
    explode,
    lit,
    log,
    lower,
    lpad,
    md5,
    sort_array,
    transform,
    unhex,
    when,
    zip_with,
)

from shelflake.llm.support.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    is_run_start,
    to_list_array,
)
from shelflake.llm.support.documents import (
    require,
    sliced_udf,
    unique_column_name,
    sanitized_text,
)
from shelflake.llm.support.hashing import hash_spans, mix64
from shelflake.llm.support.words import split_terms, to_utf8_buffer
from shelflake.workspace import stage

# Each (num_buckets, num_selected) pair hashes the lexicon into num_buckets and uses num_selected of them as subsets.
SUBSETS = ((1, 1), (4, 3), (16, 12), (64, 24), (256, 24), (1024, 16))
MAX_BROADCAST_TERMS = 1 << 22

# Width of a term hash. The remaining bits hold the text's row index in the batch slice, so both fit in one sort key.
_TERM_BITS = 50


@dataclass(frozen=True)
class Lexicon:
    """A DataFrame of term hashes, plus a sorted broadcast copy if it is small enough to broadcast."""

    terms: DataFrame
    shared: Broadcast | None


def build_lexicon(
    documents: DataFrame,
    min_idf: float = math.log(10),
    max_idf: float = math.log(20_000),
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> Lexicon:
    """Build a lexicon of the terms whose IDF, ``ln(rows / rows with the term)``, is in range. Duplicate rows count.

    Terms ignore case and punctuation. The default range keeps terms found in between 1 in 10 and 1 in 20,000
    documents, which bounds the lexicon size by document length rather than corpus size.
    """
    require(0 <= min_idf <= max_idf, "The band must run upwards from zero or more")
    doc_freqs = (
        documents.select(explode(_distinct_terms(sanitized_text())).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = log(lit(documents.count()) / col("count"))
    terms = stage(
        doc_freqs.filter(idf.between(min_idf - 1e-12, max_idf + 1e-12)).select("term"),
        "lexicon",
    )
    if terms.count() > max_broadcast_terms:
        return Lexicon(terms, None)
    return Lexicon(
        terms,
        documents.sparkSession.sparkContext.broadcast(
            np.sort(terms.toArrow()["term"].to_numpy())
        ),
    )


def with_signatures(
    documents: DataFrame,
    lexicon: Lexicon,
    columns: Mapping[str, str] | None = None,
    subsets: Sequence[tuple[int, int]] = SUBSETS,
) -> DataFrame:
    """Add an array column with one 32-bit signature per subset, or 0 where the text has no term in that subset.

    ``columns`` maps input text columns to output columns, by default ``text`` to ``signatures``.

    Texts with no lexicon terms, including empty texts, would all collide, so their first signature falls back to a
    hash of the full text. The document id is ignored. A lexicon too large to broadcast is joined instead, with the
    same result.
    """
    require(
        all(1 <= num_selected <= num_buckets for num_buckets, num_selected in subsets),
        "A split has at least the parts taken from it",
    )
    text_cols = {
        output_col: sanitized_text(input_col)
        for input_col, output_col in (columns or {"text": "signatures"}).items()
    }
    broadcast_terms = lexicon.shared

    def compute_from_broadcast(texts: pa.Array) -> pa.Array:
        terms, text_indices = _sorted_terms(texts)
        in_lexicon = _isin_sorted(terms, broadcast_terms.value)
        return _compute_signatures(
            texts, terms[in_lexicon], text_indices[in_lexicon], subsets
        )

    def compute_from_join(texts: pa.Array, lexicon_terms: pa.Array) -> pa.Array:
        text_indices = lengths_to_parent_indices(
            lexicon_terms.value_lengths().fill_null(0).to_numpy()
        )
        return _compute_signatures(
            texts, lexicon_terms.flatten().to_numpy(), text_indices, subsets
        )

    if broadcast_terms is not None:
        signatures_udf = sliced_udf(compute_from_broadcast, "array<int>")
        return documents.withColumns(
            {output_col: signatures_udf(text) for output_col, text in text_cols.items()}
        )
    result = documents
    key_col = unique_column_name(documents, "key")
    terms_col = unique_column_name(documents, "known")
    for output_col, text in text_cols.items():
        doc_terms = documents.select(
            unhex(md5(text)).alias(key_col), _distinct_terms(text).alias("terms")
        )
        doc_terms = doc_terms.select(key_col, explode("terms").alias("term")).join(
            lexicon.terms, "term", "left_semi"
        )
        doc_terms = doc_terms.groupBy(key_col).agg(collect_set("term").alias(terms_col))
        joined = result.join(
            stage(doc_terms, "terms"), unhex(md5(text)) == col(key_col), "left"
        )
        result = joined.withColumn(
            output_col,
            sliced_udf(compute_from_join, "array<int>")(text, sort_array(terms_col)),
        ).drop(key_col, terms_col)
    return result


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures over subsets where either text has a term. Identical texts score 1."""
    match_flags = array_compact(
        zip_with(left, right, lambda a, b: when((a != 0) | (b != 0), a == b))
    )
    return array_size(array_remove(match_flags, False)) / array_size(match_flags)


def signatures_to_hex(signatures: Column) -> Column:
    """Encode a fingerprint as a hex string, with eight digits per signature."""
    digits = transform(
        signatures,
        lambda signature: lpad(F.hex(signature.bitwiseAND(0xFFFFFFFF)), 8, "0"),
    )
    return lower(array_join(digits, ""))


def _distinct_terms(text: Column) -> Column:
    def extract_terms(texts: pa.Array) -> pa.Array:
        terms, text_indices = _sorted_terms(texts)
        return to_list_array(terms, np.bincount(text_indices, minlength=len(texts)))

    return sliced_udf(extract_terms, "array<long>")(text)


def _sorted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct term hashes in ascending order, and the text index of each term."""
    terms = split_terms(texts)
    packed_keys = np.sort(
        terms.owners() << _TERM_BITS
        | (terms.hashes() >> 64 - _TERM_BITS).view(np.int64)
    )
    packed_keys = packed_keys[is_run_start(packed_keys)]
    return packed_keys & (1 << _TERM_BITS) - 1, packed_keys >> _TERM_BITS


def _isin_sorted(terms: np.ndarray, sorted_terms: np.ndarray) -> np.ndarray:
    if not len(sorted_terms):
        return np.zeros(len(terms), bool)
    return sorted_terms.take(np.searchsorted(sorted_terms, terms), mode="clip") == terms


def _compute_signatures(
    texts: pa.Array,
    terms: np.ndarray,
    text_indices: np.ndarray,
    subsets: Sequence[tuple[int, int]],
) -> pa.Array:
    columns = []
    for split_index, (num_buckets, num_selected) in enumerate(subsets):
        bucket_ids = (mix64(terms, -1 - split_index) % num_buckets).view(np.int64)
        selected = np.flatnonzero(bucket_ids < num_selected)
        # A stable sort by subset keeps each text's terms contiguous and in order.
        selected = selected[
            np.argsort(
                bucket_ids[selected].astype(np.min_scalar_type(num_selected)),
                kind="stable",
            )
        ]
        sizes = np.bincount(
            bucket_ids[selected] * len(texts) + text_indices[selected],
            minlength=num_selected * len(texts),
        )
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(mix64(terms[selected], concat_ranges(0, sizes)))
        )
        hashes = (np.diff(prefix_sums[lengths_to_offsets(sizes)]) >> 32).astype(
            np.uint32
        )
        columns.append(
            np.where(sizes > 0, np.maximum(hashes, 1), 0).reshape(num_selected, -1).T
        )
    signatures = np.hstack(columns)

    data, offsets = to_utf8_buffer(
        texts.take(fallback_rows := np.flatnonzero(~signatures.any(axis=1)))
    )
    signatures[fallback_rows, 0] = np.maximum(
        hash_spans(data, offsets[:-1], offsets[1:]) >> 32, 1
    )
    return to_list_array(
        signatures.ravel().view(np.int32), np.full(len(texts), signatures.shape[1])
    )
