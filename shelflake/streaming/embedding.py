"""Streaming jobs that keep the embedding table up to date."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelflake.embedders import EmbeddingService
from shelflake.errors import OutOfOrderError
from shelflake.lakehouse import Lakehouse
from shelflake.operators.embedding import get_pending_texts, replay_staged_upserts
from shelflake.plans.embedding import (
    OFFLINE_SERVICE,
    embed_pending_texts,
    mark_as_imported,
    validate_embedding_model,
)
from shelflake.scaling import skew_aware_join
from shelflake.streaming.runner import run_available_now
from shelflake.workspace import materialize


def embed_new_products(
    lakehouse: Lakehouse,
    fact: DataFrame,
    service: EmbeddingService = OFFLINE_SERVICE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Embed each id once, using its text from the first day it appears. Days must arrive complete and in order."""
    table = lakehouse.embeddings
    validate_embedding_model(table.read(), service)

    def embed_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.upsert(
            embed_pending_texts(
                get_pending_texts(batch_df, table.read(), first_day_only=True),
                service,
                run_time,
            ),
            batch_id,
        )

    run_available_now(
        lakehouse,
        "new_products",
        fact.select("id", "dwid", "title", "subtitle"),
        embed_batch,
    )
    return table.read()


def apply_staged_embeddings(
    lakehouse: Lakehouse, staged: DataFrame, skip_out_of_order: bool = False
) -> DataFrame:
    """Upsert staged vectors in ``stage_id`` order, deduplicating redelivered rows.

    Ordering only matters within an id, so a late row is applied normally unless a later row for the same id has
    already been applied. Such an out-of-order row fails the stream, or is dropped if ``skip_out_of_order`` is set.
    The log of processed rows is committed after the vectors, so a replay loses no data.
    """
    table = lakehouse.embeddings
    processed_log = lakehouse.table("staged_rows", "stage_id bigint, id string", key=())

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        # When a batch arrives in order, this filter skips every file in the log.
        processed = processed_log.read().filter(
            col("stage_id") >= lit(batch_df.agg(F.min("stage_id")).first()[0])
        )
        if not processed.isEmpty():
            max_stage_ids = processed.groupBy("id").agg(
                F.max("stage_id").alias("reached")
            )
            batch_df = skew_aware_join(
                batch_df.join(processed, "stage_id", "left_anti"), max_stage_ids, ["id"]
            )
            is_out_of_order = col("stage_id") < coalesce("reached", "stage_id")
            if not skip_out_of_order and (
                late_row := batch_df.filter(is_out_of_order).first()
            ):
                raise OutOfOrderError(
                    f"Row {late_row.stage_id} of id {late_row.id!r} arrived after its row {late_row.reached}"
                )
            batch_df = materialize(batch_df.filter(~is_out_of_order))
        table.upsert(
            mark_as_imported(replay_staged_upserts(batch_df, table.read())), batch_id
        )
        processed_log.upsert(batch_df, batch_id)

    run_available_now(
        lakehouse, "staged_vectors", staged.filter(col("id").isNotNull()), merge_batch
    )
    return table.read()
