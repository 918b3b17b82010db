"""A corpus-wide inverted index that finds document parts with a key in common.

A corpus has far more keys than documents, so postings are shuffled as arrays, one per shard of the key space. Both
the map and the reduce side combine incrementally: later postings of a key are linked to the earliest one available
and then dropped. Each input chunk therefore emits a key for only one document, however frequent the key is.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_set,
    lit,
    size,
    stack,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelflake.llm.support.arrays import is_run_start, to_list_array
from shelflake.llm.support.documents import (
    document_id,
    slice_batches,
    disable_broadcast,
    text_version,
    sanitized_text,
)
from shelflake.workspace import stage

POSTINGS_PER_CHUNK = 1 << 20

# Above this many shards, each task processes several shards sequentially.
MAX_TASKS = 1 << 17

# Maps texts to three parallel arrays: the keys, each key's text index, and its part number within that text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

_LINK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "tag": pa.int32(),
        "source_id": pa.int64(),
        "source_tag": pa.int32(),
    }
)
_POSTING_LIST_FIELDS = {
    "keys": pa.list_(pa.int64()),
    "doc_ids": pa.list_(pa.int64()),
    "tags": pa.list_(pa.int32()),
}
_SHUFFLE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        **_POSTING_LIST_FIELDS,
        "links": pa.list_(pa.struct(_LINK_SCHEMA)),
    }
)


class _Postings(NamedTuple):
    keys: np.ndarray
    doc_ids: np.ndarray
    tags: np.ndarray

    def take(self, rows: np.ndarray) -> "_Postings":
        return _Postings(*(column[rows] for column in self))


def link_shared_keys(
    documents: DataFrame,
    extract_keys: KeyExtractor,
    estimated_key_count: Column,
    version: Column | None = None,
) -> DataFrame:
    """Link document parts (``doc_id``, ``tag``) to earlier parts (``source_id``, ``source_tag``) that share a key.

    For each of its keys that also occurs in a document with a smaller id, a part is linked to a part with that key
    in one such document. Every part that shares a key with another appears in at least one link. Documents with a
    null id are ignored. ``estimated_key_count`` is the expected number of keys per document and determines the
    number of shards. ``version`` distinguishes texts with the same id and defaults to the hash of the text.
    """
    valid_docs = documents.where(col("doc_id").isNotNull())
    total_keys = valid_docs.agg(F.sum(estimated_key_count)).first()[0] or 0
    num_shards = max(
        math.ceil(total_keys / POSTINGS_PER_CHUNK),
        documents.sparkSession.sparkContext.defaultParallelism,
    )

    def build_postings(batch: pa.RecordBatch) -> _Postings:
        keys, text_indices, part_numbers = extract_keys(batch["text"])
        tags = batch["version"].to_numpy()[text_indices] ^ part_numbers.astype(np.int32)
        return _Postings(
            keys.view(np.int64), batch["doc_id"].to_numpy()[text_indices], tags
        )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_postings(map(build_postings, slice_batches(batches))):
            yield _partition_postings(*_combine_postings(chunk), num_shards)

    version = text_version() if version is None else version
    texts = valid_docs.select(
        document_id(), version.alias("version"), sanitized_text().alias("text")
    )
    # Sort so that a task retried after executor loss produces the same chunks regardless of input row order.
    texts = texts.sortWithinPartitions("doc_id", "version")
    shuffled = texts.mapInArrow(
        emit_postings, from_arrow_schema(_SHUFFLE_SCHEMA)
    ).repartitionById(min(num_shards, MAX_TASKS), "shard")
    return stage(
        shuffled.groupBy("shard")
        .applyInArrow(_reduce_shuffled_postings, from_arrow_schema(_LINK_SCHEMA))
        .distinct(),
        "links",
    )


def get_linked_parts(documents: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``version``, ``text`` and part ``numbers`` for the documents on either side of ``links``.

    When several texts share an id, each also gets numbers from the other texts' tags, which are out of range for it.
    """
    endpoints = links.select(
        stack(lit(2), "doc_id", "tag", "source_id", "source_tag").alias("doc_id", "tag")
    )
    tags_by_doc = disable_broadcast(
        endpoints.groupBy("doc_id").agg(collect_set("tag").alias("tags"))
    )
    linked_docs = (
        documents.select(document_id(), "text")
        .join(tags_by_doc, "doc_id")
        .withColumn("version", text_version())
    )
    part_numbers = zip_with(
        "tags",
        array_repeat("version", size("tags")),
        lambda tag, version: part_tag(version, tag),
    )
    return linked_docs.select(
        "doc_id",
        "version",
        sanitized_text().alias("text"),
        part_numbers.alias("numbers"),
    )


def part_tag(version: Column, number: Column) -> Column:
    """XOR a text version and a part number into a tag. Passing a tag as ``number`` recovers the part number."""
    return version.bitwiseXOR(number)


def _reduce_shuffled_postings(
    parcels: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[_Postings] = []
    for batch in parcels:
        yield pa.RecordBatch.from_struct_array(batch["links"].flatten())
        buffer.append(
            _Postings(
                *(batch[name].flatten().to_numpy() for name in _POSTING_LIST_FIELDS)
            )
        )
        if sum(len(postings.keys) for postings in buffer[1:]) > POSTINGS_PER_CHUNK:
            earliest_postings, links = _combine_postings(_concat_postings(buffer))
            buffer = [earliest_postings]
            yield from links.to_batches()
    yield from _combine_postings(_concat_postings(buffer))[1].to_batches()


def _combine_postings(postings: _Postings) -> tuple[_Postings, pa.Table]:
    """Link each key's postings to its first one, and keep only the postings of the key's earliest document."""
    order = np.argsort(postings.keys)
    is_first = is_run_start(postings.keys[order])
    shared_indices = order[~(is_first & np.append(is_first[1:], True))]
    shared_indices = shared_indices[np.lexsort(postings.take(shared_indices)[::-1])]
    keys, doc_ids, tags = postings.take(shared_indices)
    is_first = is_run_start(keys)
    is_distinct = is_run_start(keys, doc_ids, tags)
    first_indices = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]

    links = pa.table(
        [doc_ids, tags, doc_ids[first_indices], tags[first_indices]],
        schema=_LINK_SCHEMA,
    ).filter(is_distinct & ~is_first)
    keep_mask = np.ones(len(order), bool)
    keep_mask[shared_indices] = is_distinct & (doc_ids == doc_ids[first_indices])
    return postings.take(keep_mask), links


def _partition_postings(
    postings: _Postings, links: pa.Table, num_shards: int
) -> pa.RecordBatch:
    """Pack postings into one row per non-empty shard. The links are final, so they are spread evenly over the rows."""
    shard_ids = ((postings.keys >> 16) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = np.flatnonzero(is_run_start(shard_ids[order]))
    posting_lists = [
        to_list_array(column, np.diff(shard_starts, append=len(order)))
        for column in postings.take(order)
    ]
    links = links.group_by(_LINK_SCHEMA.names, use_threads=False).aggregate([])
    link_structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in links.columns], _LINK_SCHEMA.names
    )
    link_counts = np.diff(
        np.linspace(0, len(link_structs), len(shard_starts) + 1).astype(np.int64)
    )
    unique_shard_ids = shard_ids[order[shard_starts]].astype(np.int32)
    return pa.record_batch(
        [unique_shard_ids, *posting_lists, to_list_array(link_structs, link_counts)],
        schema=_SHUFFLE_SCHEMA,
    )


def _chunk_postings(batches: Iterable[_Postings]) -> Iterator[_Postings]:
    buffer: list[_Postings] = []
    for postings in batches:
        buffer.append(postings)
        if sum(len(postings.keys) for postings in buffer) >= POSTINGS_PER_CHUNK:
            yield _concat_postings(buffer)
            buffer = []
    if buffer:
        yield _concat_postings(buffer)


def _concat_postings(batches: list[_Postings]) -> _Postings:
    return _Postings(*map(np.concatenate, zip(*batches)))
