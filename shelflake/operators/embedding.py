"""Select texts to embed, compute their embeddings and prepare upserts for the embedding table.

The table is keyed by id alone, so brands that use the same id share one vector.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    expr,
    first,
    lag,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from shelflake.embedders import EmbeddingService
from shelflake.functions.titles import build_embedding_text
from shelflake.functions.vectors import round_vector
from shelflake.scaling import skew_aware_join
from shelflake.workspace import materialize

MAX_CHECKPOINT_CHUNKS = 32


def title_ordering_key(*leading_cols: Column | str) -> Column:
    """Build a sort key whose maximum selects an id's title: ``leading_cols``, title, then subtitle, nulls first."""
    return struct(*leading_cols, "title", "subtitle", col("dwid").alias("source_dwid"))


def embedding_text_from_key(title_key: Column) -> Column:
    return build_embedding_text(title_key["title"], title_key["subtitle"])


def get_pending_texts(
    fact: DataFrame, stored: DataFrame, first_day_only: bool = False
) -> DataFrame:
    """Return one ``embed_text`` and its ``source_dwid`` for each id missing from the embedding table."""
    title_key = (
        title_ordering_key(-col("dwid").cast("int"))
        if first_day_only
        else title_ordering_key()
    )
    pending = (
        fact.groupBy("id")
        .agg(F.max(title_key).alias("naming"))
        .join(stored, "id", "left_anti")
    )
    return pending.select(
        "id",
        embedding_text_from_key(col("naming")).alias("embed_text"),
        "naming.source_dwid",
    )


def get_latest_texts(fact: DataFrame) -> DataFrame:
    """Return each id's ``embed_text`` from the latest day it was listed, with that day as ``source_dwid``."""
    latest = fact.groupBy("id").agg(F.max(title_ordering_key("dwid")).alias("naming"))
    return latest.select(
        "id",
        embedding_text_from_key(col("naming")).alias("embed_text"),
        "naming.source_dwid",
    )


def select_next_batch(fact: DataFrame, stored: DataFrame, size: int = 500) -> DataFrame:
    """Select the first ``size`` distinct (id, title, subtitle) rows whose id is not stored, for a budget-limited run.

    The unpartitioned ``row_number`` window is safe because its input is limited to ``size`` rows.
    """
    sort_keys = [col(name).asc_nulls_last() for name in ("id", "title", "subtitle")]
    batch = (
        fact.select("id", "title", "subtitle")
        .distinct()
        .join(stored, "id", "left_anti")
        .orderBy(sort_keys)
        .limit(size)
    )
    return batch.select(
        row_number().over(Window.orderBy(sort_keys)).alias("batch_pos"),
        "*",
        build_embedding_text(col("title"), col("subtitle")).alias("embed_text"),
    )


def embed_texts(df: DataFrame, service: EmbeddingService) -> DataFrame:
    """Add the ``embedding`` of ``embed_text``, rounded for storage, and the ``model`` that produced it."""
    return _embed_sorted_rows(_sort_by_text(df, service), service)


def embed_in_chunks(
    df: DataFrame, service: EmbeddingService, num_chunks: int | None = None
) -> list[DataFrame]:
    """Like ``embed_texts``, but return chunks to write one by one, so an interruption loses at most one chunk's calls.

    By default, chunks are sized for one service call per task, up to a maximum of ``MAX_CHECKPOINT_CHUNKS`` chunks.
    """
    df = materialize(_sort_by_text(df, service))
    num_chunks = num_chunks or min(
        math.ceil(df.count() / service.texts_per_call / _get_num_tasks(df, service)),
        MAX_CHECKPOINT_CHUNKS,
    )
    chunk_id = pmod(xxhash64("embed_text"), num_chunks)
    return [
        _embed_sorted_rows(df.filter(chunk_id == index), service)
        for index in range(num_chunks)
    ]


def _sort_by_text(df: DataFrame, service: EmbeddingService) -> DataFrame:
    """Co-locate identical texts to embed each once per batch, since colourways share a text and calls cost money.

    The row hash salts the range partitioning to spread skewed texts. The partition count is fixed because texts are so
    short that sizing partitions by bytes would leave most of the allowed concurrency unused.
    """
    df = df.repartitionByRange(
        _get_num_tasks(df, service), "embed_text", xxhash64(*df.columns)
    )
    return df.sortWithinPartitions("embed_text")


def _get_num_tasks(df: DataFrame, service: EmbeddingService) -> int:
    return service.max_concurrency or df.sparkSession.sparkContext.defaultParallelism


def _embed_sorted_rows(df: DataFrame, service: EmbeddingService) -> DataFrame:
    @arrow_udf("array<double>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            encoded = texts.dictionary_encode()
            vectors = service.embed(encoded.dictionary.to_pylist())[
                encoded.indices.to_numpy()
            ]
            yield pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * vectors.shape[1], vectors.ravel()
            )

    # Mark the UDF as nondeterministic, because Spark may evaluate a deterministic one several times per row.
    vector = embed.asNondeterministic()(col("embed_text"))
    return df.withColumns(
        {"embedding": round_vector(vector), "model": lit(service.model)}
    )


def get_latest_staged(staged: DataFrame) -> DataFrame:
    """Return the latest staged vector for each id, rounded for storage, with its timestamp as ``last_updated``."""
    latest = (
        staged.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(max_by(struct("embedding", "staged_at"), "stage_id").alias("latest"))
    )
    return latest.select(
        "id",
        round_vector(col("latest.embedding")).alias("embedding"),
        col("latest.staged_at").alias("last_updated"),
    )


def classify_merge_actions(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each source row as ``inserted``, ``updated`` or ``unchanged``, and increment its ``writes`` count.

    A null vector on either side never counts as a change, so a failed embedding cannot overwrite a valid one.
    """
    existing = stored.select("id", struct("embedding", "writes").alias("before"))
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("embedding") != col("before.embedding"), "updated")
        .otherwise("unchanged")
    )
    writes = coalesce("before.writes", lit(0)) + 1
    return (
        source.join(existing, "id", "left")
        .withColumns({"action": action, "writes": writes})
        .drop("before")
    )


def replay_staged_upserts(
    staged: DataFrame, stored: DataFrame, block_size: int = 100_000
) -> DataFrame:
    """Replay staged rows in order under the rules of ``classify_merge_actions`` and return the ids that were written.

    Once an id has a vector, a row is a write if and only if its vector differs from the previous non-null one,
    so a ``lag`` replaces a loop. The lag runs within blocks of ``stage_id``, and only block boundaries are
    compared across blocks, so a frequently staged id does not skew a single task.
    """
    vector = col("embedding")
    existing = col("before")
    upserts = staged.filter(col("id").isNotNull()).select(
        "id",
        expr(f"stage_id div {int(block_size)}").alias("block"),
        vector.isNull().alias("is_null"),
        "stage_id",
        round_vector(vector).alias("embedding"),
        col("staged_at").alias("last_updated"),
    )
    block_key = ["id", "block", "is_null"]
    version = struct("stage_id", "embedding", "last_updated")
    upserts = upserts.withColumn(
        "differs",
        vector != lag(vector).over(Window.partitionBy(block_key).orderBy("stage_id")),
    )
    blocks = upserts.groupBy(block_key).agg(
        F.min(version).alias("opening"),
        F.max(when(col("differs"), version)).alias("last_change"),
        count_if("differs").alias("changes"),
    )

    blocks = skew_aware_join(
        blocks,
        stored.select("id", struct("embedding", "writes").alias("before")),
        ["id"],
    )
    id_window = Window.partitionBy("id").orderBy("opening.stage_id")
    preceding_window = id_window.rowsBetween(Window.unboundedPreceding, -1)
    block_end_vector = coalesce("last_change.embedding", "opening.embedding")
    previous_vector = coalesce(
        last(block_end_vector, ignorenulls=True).over(preceding_window),
        existing["embedding"],
    )
    is_insert = existing.isNull() & (row_number().over(id_window) == 1)
    starts_null = when(existing.isNull(), first("is_null").over(id_window)).otherwise(
        existing["embedding"].isNull()
    )
    blocks = blocks.withColumns(
        {
            "opens": is_insert | (col("opening.embedding") != previous_vector),
            "applies": is_insert | ~starts_null,
        }
    )

    written = (
        blocks.filter("applies")
        .groupBy("id")
        .agg(
            F.max(coalesce("last_change", when(col("opens"), col("opening")))).alias(
                "last"
            ),
            (
                coalesce(F.max(existing["writes"]), lit(0))
                + count_if("opens")
                + F.sum("changes")
            ).alias("writes"),
        )
    )
    return written.filter(col("last").isNotNull()).select(
        "id", "last.embedding", "last.last_updated", "writes"
    )
