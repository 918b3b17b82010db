"""Store a tokenized corpus as Huffman-coded files that support random access.

A single canonical, length-limited code is built from the corpus-wide token frequencies. Parquet is used as the
container format so that the files can live on any storage Spark supports. A corpus directory contains:

``blocks/shard=N``  Whole documents in ascending order. Each row is an independently decodable block: ``first_token``
                    (its offset in the corpus), ``n_tokens``, ``doc_ids``, ``doc_lengths``, the encoded ``payload``,
                    and ``checkpoints`` (the bit offset of every ``interval``-th token).
``code``            One row with the ``interval`` and the code length of each token id. It is written last, so its
                    presence marks the corpus as complete.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from shelflake.llm.support.arrays import lengths_to_offsets
from shelflake.llm.support.documents import (
    document_id,
    slice_batches,
    require,
    sanitized_text,
)
from shelflake.llm.support.huffman import CanonicalHuffmanCode, code_lengths
from shelflake.llm.support.tokenizer import SharedTokenizer
from shelflake.workspace import SMALL_ROW_GROUP_OPTIONS, stage

_LONG_LIST_TYPE = pa.list_(pa.int64())
_BLOCK_METADATA_FIELDS = {
    "shard": pa.int32(),
    "first_token": pa.int64(),
    "n_tokens": pa.int64(),
    "doc_ids": _LONG_LIST_TYPE,
    "doc_lengths": _LONG_LIST_TYPE,
}
_RAW_BLOCK_SCHEMA = pa.schema({**_BLOCK_METADATA_FIELDS, "ids": pa.binary()})
_ENCODED_BLOCK_SCHEMA = pa.schema(
    {**_BLOCK_METADATA_FIELDS, "checkpoints": _LONG_LIST_TYPE, "payload": pa.binary()}
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_bits: int = 18,
    interval: int = 256,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them to a new directory in ``doc_id`` order.

    Rows are not deduplicated. Ties on ``doc_id`` are broken by a hash of the text, null ids sort last, and an empty
    text produces only ``end_id``. The decoding table has at most ``2 ** max_bits`` entries.
    """
    require(
        interval >= 1 and end_id >= 0,
        "The interval must be positive, and the end id must not be negative",
    )
    spark = documents.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    vocab_size = max(tokenizer.id_count, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    blocks = stage(_build_raw_blocks(documents, tokenizer, end_id, id_dtype), "tokens")

    lengths = code_lengths(_count_token_ids(blocks, vocab_size, id_dtype), max_bits)
    code = CanonicalHuffmanCode(lengths)
    shard_offsets = _compute_shard_offsets(blocks)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            block["payload"], block["checkpoints"] = code.encode(
                np.frombuffer(block["ids"], id_dtype), interval
            )
            block["first_token"] += shard_offsets[block["shard"]]
            yield pa.RecordBatch.from_pylist([block], _ENCODED_BLOCK_SCHEMA)

    encoded = blocks.mapInArrow(
        compress, from_arrow_schema(_ENCODED_BLOCK_SCHEMA)
    ).sortWithinPartitions("shard", "first_token")
    encoded.write.partitionBy("shard").options(
        compression="none", **SMALL_ROW_GROUP_OPTIONS
    ).parquet(f"{path}/blocks")
    header = pa.table(
        {"interval": [interval], "code_lengths": [lengths.astype(np.uint8).tobytes()]}
    )
    spark.createDataFrame(header).write.parquet(f"{path}/code")


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, end: int = 1 << 62
) -> DataFrame:
    """Read the documents that overlap the token range ``[start, end)``, which defaults to the whole corpus.

    Returns ``doc_id``, ``start``, ``n_tokens``, and ``ids`` as little-endian 32-bit integers. Decoding starts at the
    checkpoint preceding the first requested document, and blocks outside the range are never decoded.
    """
    interval, lengths = (
        spark.read.parquet(f"{path}/code").select("interval", "code_lengths").first()
    )
    code = CanonicalHuffmanCode(np.frombuffer(lengths, np.uint8))

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_rows(batches):
            offsets = lengths_to_offsets(block["doc_lengths"])
            positions = block["first_token"] + offsets
            first = np.searchsorted(positions[1:], start, "right")
            last = np.searchsorted(positions[:-1], end)
            first_checkpoint = offsets[first] // interval
            checkpoints = np.array(
                block["checkpoints"][first_checkpoint : offsets[last] // interval + 1]
            )
            ids = code.decode(block["payload"], checkpoints, interval).astype(
                "<u4", copy=False
            )
            documents = np.split(
                ids, offsets[first : last + 1] - first_checkpoint * interval
            )[1:-1]
            columns = [
                block["doc_ids"][first:last],
                positions[first:last],
                block["doc_lengths"][first:last],
            ]
            yield pa.record_batch(
                [*columns, [document.tobytes() for document in documents]],
                schema=_DOCUMENT_SCHEMA,
            )

    blocks = spark.read.schema(from_arrow_schema(_ENCODED_BLOCK_SCHEMA)).parquet(
        f"{path}/blocks"
    )
    overlaps = (
        (col("first_token") < end)
        & (col("first_token") + col("n_tokens") > start)
        & (start < end)
    )
    return blocks.where(overlaps).mapInArrow(
        decompress, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _build_raw_blocks(
    documents: DataFrame, tokenizer: SharedTokenizer, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Sort and tokenize the documents into one shard per range partition, with ``first_token`` relative to it."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        first_token = 0
        for batch in slice_batches(batches):
            ids, lengths = tokenizer.encode(batch["text"], end_id)
            block = (
                shard,
                first_token,
                len(ids),
                batch["doc_id"].to_pylist(),
                lengths,
                ids.astype(id_dtype).tobytes(),
            )
            yield pa.record_batch(
                [[field] for field in block], schema=_RAW_BLOCK_SCHEMA
            )
            first_token += len(ids)

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_docs = (
        documents.select(document_id(), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_docs.withColumn("text", sanitized_text()).mapInArrow(
        tokenize, from_arrow_schema(_RAW_BLOCK_SCHEMA)
    )


def _count_token_ids(
    blocks: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Count the occurrences of each token id. Tasks pre-aggregate, so each emits at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for block in _iter_rows(batches):
            counts += np.bincount(
                np.frombuffer(block["ids"], id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = blocks.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _compute_shard_offsets(blocks: DataFrame) -> dict[int, int]:
    shard_sizes = dict(sorted(blocks.groupBy("shard").agg(F.sum("n_tokens")).collect()))
    return dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()
