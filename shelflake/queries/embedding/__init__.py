"""Queries that backfill, upsert and audit the embedding table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelflake.embedders import EmbeddingService
from shelflake.lakehouse import Lakehouse
from shelflake.operators import embedding_audit as audit
from shelflake.operators.embedding import select_next_batch
from shelflake.operators.word_model import get_distinct_texts
from shelflake.parameters import DatePart
from shelflake.plans.embedding import backfill, upsert_staged_embeddings, switch_model
from shelflake.plans.text_search import index_texts, train_text_model, save_text_model
from shelflake.queries.shared import create_lakehouse_with_embeddings
from shelflake.schema import EMBEDDING_DIMENSIONS
from shelflake.sources.tables import Tables

RUN_TIME = datetime(2025, 4, 14, tzinfo=UTC)


def embedding_backfill(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Embed every id in the fact history that has no embedding row, and return the full embedding table."""
    lakehouse = create_lakehouse_with_embeddings(spark, sf_dir)
    backfill(lakehouse, Tables(spark, sf_dir).read("fact_products"), run_time=run_time)
    action = when(col("writes") > 0, "inserted").otherwise("kept")
    return lakehouse.embeddings.read().select(
        "id", action.alias("action"), "embed_text", "embedding", "last_updated"
    )


def embedding_backfill_day(
    spark: SparkSession,
    sf_dir: str,
    year: DatePart = "2025",
    month: DatePart = "4",
    day: DatePart = "13",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill missing embeddings for one daily snapshot, and return the inserted rows."""
    lakehouse = create_lakehouse_with_embeddings(spark, sf_dir)
    backfill(
        lakehouse,
        Tables(spark, sf_dir).read("fact_products"),
        year=year,
        month=month,
        day=day,
        run_time=run_time,
    )
    return (
        lakehouse.embeddings.read()
        .filter(col("writes") > 0)
        .select("id", "embed_text", "embedding", "last_updated")
    )


def embedding_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the staged vectors, and return the full table with the action applied to each row."""
    lakehouse = create_lakehouse_with_embeddings(spark, sf_dir)
    actions = upsert_staged_embeddings(
        lakehouse, Tables(spark, sf_dir).read("staged_vectors")
    ).select("id", "action")
    merged = (
        lakehouse.embeddings.read()
        .join(actions, "id", "left")
        .fillna("kept", ["action"])
    )
    return merged.select("id", "action", "embedding", "last_updated")


def embedding_refresh(
    spark: SparkSession, sf_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Re-embed renamed products from their new text, and return the refreshed rows.

    The model that produced the imported vectors is unavailable. New vectors would not be comparable with them, so the
    whole table is migrated to the offline model.
    """
    lakehouse = create_lakehouse_with_embeddings(spark, sf_dir)
    fact = Tables(spark, sf_dir).read("fact_products")
    stale = audit.find_stale_embeddings(fact, lakehouse.embeddings.read())
    switch_model(lakehouse, fact, run_time=run_time)
    refreshed = lakehouse.embeddings.read().join(stale, "id", "left_semi")
    return refreshed.select("id", "embed_text", "embedding", "last_updated", "model")


def embedding_next_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the next 500 texts to be embedded."""
    return select_next_batch(*_load_fact_and_embeddings(spark, sf_dir))


def embed_with_language_model(
    spark: SparkSession, sf_dir: str, service: EmbeddingService | None = None
) -> DataFrame:
    """Embed every distinct product text with ``service``, or by default with a word model trained on those texts.

    The model is stored with the vectors, so that search queries can be embedded in the same vector space.
    """
    lakehouse = Lakehouse.scratch(spark)
    fact = Tables(spark, sf_dir).read("fact_products")
    model = (
        save_text_model(lakehouse, service)
        if service
        else train_text_model(lakehouse, fact, EMBEDDING_DIMENSIONS)
    )
    index_texts(lakehouse, get_distinct_texts(fact))
    return lakehouse.text_vectors(model.name).read()


def embedding_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each snapshot is covered by semantic search."""
    return audit.coverage(*_load_fact_and_embeddings(spark, sf_dir))


def embedding_stale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return products that were renamed after they were embedded."""
    return audit.find_stale_embeddings(*_load_fact_and_embeddings(spark, sf_dir))


def embedding_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stored vectors that are malformed or orphaned."""
    return audit.find_invalid_vectors(*_load_fact_and_embeddings(spark, sf_dir))


def shared_id_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ids that are used by more than one brand."""
    return audit.find_cross_brand_ids(*_load_fact_and_embeddings(spark, sf_dir))


def _load_fact_and_embeddings(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, sf_dir)
    return tables.read("fact_products"), tables.read("product_embeddings")
