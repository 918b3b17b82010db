"""Jobs that keep the embedding table up to date. Each writes only changed rows.

Vectors are tagged with their ``model``, unless they were imported without one. Vectors from different models are not
comparable, so no job adds to a table known to contain another model's vectors.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelflake.embedders import EmbeddingService
from shelflake.errors import ModelMismatchError
from shelflake.lakehouse import Lakehouse
from shelflake.operators.embedding import (
    get_latest_texts,
    embed_in_chunks,
    embed_texts,
    get_latest_staged,
    classify_merge_actions,
    select_next_batch,
    get_pending_texts,
)
from shelflake.operators.embedding_audit import find_stale_embeddings
from shelflake.parameters import DatePart, build_optional_date
from shelflake.sources.fact_table import day_partition_filter
from shelflake.sources.formats import WriteResult
from shelflake.workspace import materialize

OFFLINE_SERVICE = EmbeddingService()


def import_embeddings(
    house: Lakehouse, embeddings: DataFrame, model: str | None = None
) -> WriteResult:
    """Overwrite the embedding table with external vectors, tagging them with ``model`` if known."""
    return house.embeddings.replace(
        mark_as_imported(embeddings, model).withColumn("writes", lit(0))
    )


def backfill(
    house: Lakehouse,
    fact: DataFrame,
    service: EmbeddingService = OFFLINE_SERVICE,
    year: DatePart = None,
    month: DatePart = None,
    day: DatePart = None,
    run_time: datetime | None = None,
    budget: int | None = None,
    instalments: int | None = None,
) -> int:
    """Embed the ids missing from the table, for one day or the full history, and return their count.

    ``budget`` caps the number of pending texts to embed. ``instalments`` sets the number of chunks, which by default
    is derived from the text count. Each chunk is upserted as soon as it is embedded.
    """
    if snapshot_date := build_optional_date(year, month, day):
        fact = fact.filter(day_partition_filter(snapshot_date))
    stored = house.embeddings.read()
    validate_embedding_model(stored, service)
    pending = get_pending_texts(fact, stored)
    if budget is not None:
        pending = pending.join(
            select_next_batch(fact, stored, budget), "id", "left_semi"
        )
    chunks = embed_in_chunks(pending, service, instalments)
    return sum(
        house.embeddings.upsert(_with_initial_write_metadata(chunk, run_time)).rows
        for chunk in chunks
    )


def refresh_stale(
    house: Lakehouse,
    fact: DataFrame,
    service: EmbeddingService = OFFLINE_SERVICE,
    run_time: datetime | None = None,
) -> DataFrame:
    """Re-embed renamed products, which ``backfill`` skips, and return the updated rows.

    Only vectors known to come from this model are replaced; use ``switch_model`` for others. A row is written even if
    its vector is unchanged, because its old timestamp would otherwise mark it as stale on every run.
    """
    stored = house.embeddings.read()
    stale = materialize(
        find_stale_embeddings(fact, stored).join(
            stored.select("id", "writes", "model"), "id"
        )
    )
    validate_embedding_model(stale.fillna("an unknown model", ["model"]), service)
    texts = stale.withColumnsRenamed(
        {
            "current_text": "embed_text",
            "current_dwid": "source_dwid",
            "writes": "earlier",
        }
    )
    refreshed = materialize(
        embed_pending_texts(texts, service, run_time).withColumn(
            "writes", col("earlier") + 1
        )
    )
    house.embeddings.upsert(refreshed)
    return refreshed.select(stored.columns)


def switch_model(
    house: Lakehouse,
    fact: DataFrame,
    service: EmbeddingService = OFFLINE_SERVICE,
    run_time: datetime | None = None,
) -> WriteResult:
    """Re-embed the latest text of every id with a new model. Readers see the old table until the write completes."""
    return house.embeddings.replace(
        embed_pending_texts(get_latest_texts(fact), service, run_time)
    )


def validate_embedding_model(vectors: DataFrame, service: EmbeddingService) -> None:
    if (
        mismatch := vectors.filter(col("model") != service.model)
        .select("model")
        .first()
    ):
        raise ModelMismatchError(
            f"The table holds vectors of {mismatch.model}, which cannot be mixed with those of {service.model}. "
            "Use that model, or switch the whole table to the new one"
        )


def upsert_staged_embeddings(house: Lakehouse, staged: DataFrame) -> DataFrame:
    """Upsert the latest staged vector for each id, and return those rows with the merge ``action`` taken."""
    actions = materialize(
        classify_merge_actions(get_latest_staged(staged), house.embeddings.read())
    )
    house.embeddings.upsert(
        mark_as_imported(actions.filter(col("action") != "unchanged"))
    )
    return actions


def embed_pending_texts(
    texts: DataFrame, service: EmbeddingService, run_time: datetime | None
) -> DataFrame:
    """Embed pending texts and return them as rows for the embedding table."""
    return _with_initial_write_metadata(embed_texts(texts, service), run_time)


def mark_as_imported(vectors: DataFrame, model: str | None = None) -> DataFrame:
    """Tag imported vectors with ``model`` and set their source columns to null, as the source text is unknown."""
    return vectors.withColumns(
        {"embed_text": lit(None), "source_dwid": lit(None), "model": lit(model)}
    )


def _with_initial_write_metadata(
    vectors: DataFrame, run_time: datetime | None
) -> DataFrame:
    return vectors.withColumns(
        {"last_updated": lit(run_time or datetime.now(UTC)), "writes": lit(1)}
    )
