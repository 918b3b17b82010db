from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    max_by,
    pmod,
    size,
    spark_partition_id,
    xxhash64,
)

from shelflake.embedders import EmbeddingService, hash_words
from shelflake.errors import EmbedderError, InvalidRequestError, ModelMismatchError
from shelflake.operators.embedding import embed_texts, replay_staged_upserts
from shelflake.operators.embedding_audit import find_stale_embeddings
from shelflake.operators.word_model import train_word_model
from shelflake.plans.embedding import (
    backfill,
    import_embeddings,
    upsert_staged_embeddings,
    refresh_stale,
    switch_model,
)
from shelflake.queries import discover_queries, load_expected_sql
from tests.brute_force.vectors import VectorsReference
from tests.expectations import run_sql
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    NOON,
    assert_same_rows,
    make_fact_row,
    load_tables,
    collect_rows,
    table,
    collect_sorted_tuples,
)


def make_flaky_embedder(failures):
    batch_sizes = []

    def embed(texts):
        batch_sizes.append(len(texts))
        if len(batch_sizes) <= failures:
            raise ConnectionError("try again")
        return [[float(len(text))] for text in texts]

    return embed, batch_sizes


@pytest.fixture
def fact(spark):
    rows = [
        make_fact_row(1 + i % 2, f"p{i:02d}", title=f"Model {i}") for i in range(20)
    ]
    return table(spark, "fact_products", rows)


def test_calls_are_batched_and_retried_with_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr("time.sleep", delays.append)
    embedder, batch_sizes = make_flaky_embedder(failures=2)
    vectors = EmbeddingService(embedder).embed(["x" * length for length in range(250)])
    assert vectors.ravel().tolist() == list(range(250))
    assert (batch_sizes, delays) == ([100, 100, 100, 100, 50], [1.0, 2.0])


def test_raises_after_three_failed_attempts():
    embedder, batch_sizes = make_flaky_embedder(failures=3)
    with pytest.raises(EmbedderError):
        EmbeddingService(embedder, first_wait_seconds=0).embed(["x"])
    assert len(batch_sizes) == 3


@pytest.mark.parametrize(
    "answer", [[[1.0]], [[1.0]] * 3, [[1.0], [float("nan")]], [1.0, 2.0]]
)
def test_rejects_invalid_embedder_response(answer):
    with pytest.raises(EmbedderError):
        EmbeddingService(lambda texts: answer).embed(["a", "b"])


def test_hash_words_gives_similar_vectors_for_shared_words():
    road, same, related, unrelated, empty = hash_words(
        ["Glide 9 road", "ROAD glide 9", "Glide 8 road", "pool slide", ""]
    )
    assert road @ same == pytest.approx(1)
    assert road @ related > 0.5 > road @ unrelated
    assert np.linalg.norm(empty) == pytest.approx(1)


def test_embed_texts_deduplicates_texts_and_limits_concurrency(spark):
    texts_sent = spark.sparkContext.accumulator(0)

    def embedder(texts):
        texts_sent.add(len(texts))
        return [[float(text)] for text in texts]

    texts_df = spark.range(0, 3_000, 1, 6).withColumn(
        "embed_text", (col("id") % 7).cast("string")
    )
    service = EmbeddingService(embedder, max_concurrency=1)
    embedded_rows = collect_rows(
        embed_texts(texts_df, service).withColumn("task", spark_partition_id())
    )
    assert {
        (row["embedding"][0] - row["id"] % 7, row["task"]) for row in embedded_rows
    } == {(0, 0)}
    assert (len(embedded_rows), texts_sent.value) == (3_000, 7)


def test_backfills_by_day_by_budget_and_in_full(house, fact):
    assert backfill(house, fact, year="2025", month="4", day="1", run_time=NOON) == 10
    first_day_rows = collect_rows(house.embeddings.read())
    assert backfill(house, fact, budget=3) == 3
    assert backfill(house, fact, year=" ", month="", day=None) == 7
    assert backfill(house, fact) == 0
    assert_same_rows(
        house.embeddings.read().filter(col("source_dwid") == "20250401"), first_day_rows
    )
    with pytest.raises(InvalidRequestError):
        backfill(house, fact, year="2025", month="4")


def test_restarted_backfill_embeds_only_unmerged_products(house, fact):
    last_batch_title = fact.agg(max_by("title", pmod(xxhash64("title"), 3))).first()[0]

    def fail_on_last_batch(texts):
        return [] if last_batch_title in texts else [[1.0]] * len(texts)

    fail_on_last_batch.name = EmbeddingService().model
    with pytest.raises(PythonException, match="0 vectors"):
        backfill(
            house,
            fact,
            EmbeddingService(fail_on_last_batch, texts_per_call=7, max_concurrency=1),
        )
    merged_count = house.embeddings.read().count()
    assert 0 < merged_count < 20
    assert backfill(house, fact) == 20 - merged_count


def test_upsert_is_idempotent(spark, house):
    tables = generate_edge_case_tables(seed=2)
    import_embeddings(
        house, table(spark, "product_embeddings", tables["product_embeddings"])
    )
    staged_df = table(spark, "staged_vectors", tables["staged_vectors"])
    assert set(
        collect_sorted_tuples(upsert_staged_embeddings(house, staged_df), "action")
    ) == {("inserted",), ("updated",), ("unchanged",)}
    merged_rows = collect_rows(house.embeddings.read())
    assert set(
        collect_sorted_tuples(upsert_staged_embeddings(house, staged_df), "action")
    ) == {("unchanged",)}
    assert_same_rows(house.embeddings.read(), merged_rows)


@pytest.mark.parametrize(
    ("seed", "block_size"), [(3, 1), (4, 30_000), (5, 150_000), (6, 10**9)]
)
def test_replay_matches_sequential_upserts(spark, seed, block_size):
    tables = generate_edge_case_tables(seed)
    stored_df = table(
        spark, "product_embeddings", tables["product_embeddings"]
    ).withColumn("writes", lit(0))
    replayed_df = replay_staged_upserts(
        table(spark, "staged_vectors", tables["staged_vectors"]), stored_df, block_size
    )
    assert_same_rows(
        replayed_df,
        [
            row
            for row in VectorsReference(tables).stream_embedding_merge()
            if row["writes"]
        ],
    )


def test_renamed_products_are_reembedded_once(spark, house):
    original_rows = [
        make_fact_row(1, product_id, title="Glide") for product_id in "abc"
    ]
    backfill(
        house,
        table(spark, "fact_products", original_rows),
        run_time=NOON - timedelta(days=40),
    )
    updated_rows = [
        make_fact_row(9, "a", title="Soar"),
        make_fact_row(9, "b", title="Glide"),
        make_fact_row(9, "c", title="GLIDE"),
    ]
    fact_df = table(spark, "fact_products", original_rows + updated_rows)

    assert collect_sorted_tuples(
        refresh_stale(house, fact_df, run_time=NOON), "id", "embed_text"
    ) == [("a", "Soar"), ("c", "GLIDE")]
    assert find_stale_embeddings(fact_df, house.embeddings.read()).isEmpty()
    assert refresh_stale(house, fact_df).isEmpty()


def test_word_model_captures_semantic_similarity_without_shared_words(spark):
    rng = np.random.default_rng(1)
    topics = map(
        str.split,
        (
            "trail mud hike rock peak grip",
            "pool swim beach sun wave slide",
            "court net ace lob",
        ),
    )
    texts = [
        (" ".join(rng.choice(words, 4, replace=False)),)
        for words in topics
        for _ in range(300)
    ]
    rng.shuffle(texts)
    model = train_word_model(spark.createDataFrame(texts, "embed_text string"), 384)
    trail, other_trail, pool, unseen = model(
        ["trail mud hike", "Rock peak grip", "pool swim sun", "unseen"]
    )
    assert trail @ other_trail > trail @ pool + 0.3
    assert np.isfinite(unseen).all()


def test_word_model_handles_large_vocabulary_and_is_independent_of_partitioning(spark):
    texts_df = spark.range(0, 60_000, 1, 4).select(
        format_string("shoe w%d", "id").alias("embed_text")
    )
    model = train_word_model(texts_df)
    assert train_word_model(texts_df.repartition(3)).name == model.name
    vectors = model([f"shoe w{i}" for i in range(59_500, 60_500)])
    assert len(np.unique(vectors.round(3), axis=0)) == 1_000


def test_vectors_from_different_models_are_never_mixed(spark, house):
    def longer(texts):
        return np.ones((len(texts), 384))

    fact_df = table(
        spark,
        "fact_products",
        [make_fact_row(1, "a", title="Glide"), make_fact_row(9, "a", title="Soar")],
    )
    imported_rows = [
        {"id": "a", "embedding": [1.0], "last_updated": NOON - timedelta(days=40)}
    ]
    import_embeddings(house, table(spark, "product_embeddings", imported_rows))
    with pytest.raises(ModelMismatchError, match="unknown model"):
        refresh_stale(house, fact_df)
    assert collect_sorted_tuples(house.embeddings.read(), "embedding") == [([1.0],)]

    switch_model(house, fact_df, service := EmbeddingService(longer))
    assert collect_sorted_tuples(
        house.embeddings.read(), "embed_text", size("embedding"), "model"
    ) == [("Soar", 384, service.model)]
    with pytest.raises(ModelMismatchError, match="longer"):
        backfill(house, fact_df)


@pytest.mark.parametrize(
    "name",
    [
        "embedding_backfill",
        "embedding_backfill_day",
        "embedding_refresh",
        "stream_embed_new_products",
        "embed_with_language_model",
    ],
)
def test_new_vectors_depend_only_on_embed_text(spark, sample_dir, name):
    rows = collect_rows(discover_queries()[name](spark, sample_dir))
    tables = load_tables(sample_dir)
    stored_vectors = {
        row["id"]: row["embedding"] for row in tables["product_embeddings"]
    }
    assert all(
        row["embedding"] == stored_vectors[row["id"]]
        for row in rows
        if row["embed_text"] is None
    )

    pairs = {
        (row["embed_text"], tuple(row["embedding"]))
        for row in rows
        if row["embed_text"] is not None
    }
    texts, vectors = zip(*pairs)
    assert len(set(texts)) == len(pairs)
    assert len(set(vectors)) >= 0.99 * len(
        {frozenset(text.lower().split()) for text in texts}
    )
    assert np.shape(vectors)[1] == 64
    assert np.array_equal(np.round(vectors, 6), vectors)


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        (
            "embedding_refresh",
            f"SELECT id, current_text AS embed_text FROM ({load_expected_sql('embedding_stale')})",
        ),
        (
            "embed_with_language_model",
            f"SELECT DISTINCT embed_text FROM ({load_expected_sql('named_facts')})",
        ),
    ],
    ids=["refresh", "language_model"],
)
def test_embedded_texts_match_reference_sql(spark, sample_dir, name, sql):
    expected = run_sql(sample_dir, sql)
    assert_same_rows(
        discover_queries()[name](spark, sample_dir).select(expected.column_names),
        expected.to_pylist(),
    )
