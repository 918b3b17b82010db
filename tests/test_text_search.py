import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelflake.embedders import EmbeddingService, hash_words
from shelflake.errors import ModelMismatchError
from shelflake.lakehouse import Lakehouse
from shelflake.operators.word_model import get_distinct_texts, train_word_model
from shelflake.plans.text_search import index_catalog, search_catalog, save_text_model
from shelflake.queries.search import search_by_text
from shelflake.sources.keyed_table import KeyedTable
from shelflake.sources.tables import Tables
from tests.brute_force.values import group_rows
from tests.support import (
    make_fact_row,
    load_tables,
    collect_rows,
    table,
    collect_sorted_tuples,
)


def get_current_products(fact_rows):
    latest_dwid_by_brand = {
        row["brand"]: row["dwid"]
        for row in sorted(fact_rows, key=lambda row: row["dwid"])
    }
    rows = [
        {**row, "text": f"{row['title'] or ''} {row['subtitle'] or ''}".strip()}
        for row in fact_rows
    ]
    current_rows = [
        row
        for row in rows
        if row["dwid"] == latest_dwid_by_brand[row["brand"]] and row["text"]
    ]
    return sorted(current_rows, key=lambda row: (row["brand"], row["id"]))


def matches_filters(search, product):
    return (
        search["brand"] in (None, product["brand"])
        and (search["gender"] is None or search["gender"] in (product["gender"] or []))
        and (
            search["max_price"] is None
            or 0 < product["price_sale"] <= search["max_price"]
        )
    )


def find_top_ten_neighbors(embedder, searches, products):
    def embed_and_normalize(texts):
        vectors = embedder(texts).round(6)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    scores = (
        embed_and_normalize([row["search_text"] for row in searches])
        @ embed_and_normalize([row["text"] for row in products]).T
    )
    ranked_indices = np.argsort(-scores.round(6), axis=1, kind="stable")
    return [
        [products[i] for i in indices if matches_filters(search, products[i])][:10]
        for search, indices in zip(searches, ranked_indices)
    ]


def count_shared_words(search, product):
    return len(
        set(search["search_text"].lower().split())
        & set(product["text"].lower().split())
    )


def test_text_search_returns_nearest_products_and_outperforms_word_hashing_on_typos(
    spark, sample_dir
):
    products = get_current_products(load_tables(sample_dir)["fact_products"])
    searches = [
        row
        for row in load_tables(sample_dir)["search_requests"]
        if (row["search_text"] or "").strip()
    ]
    model = train_word_model(
        get_distinct_texts(Tables(spark, sample_dir).read("fact_products")), 384
    )

    hits_by_search = group_rows(
        sorted(
            collect_rows(search_by_text(spark, sample_dir)),
            key=lambda row: row["place"],
        ),
        "search_id",
    )
    for search, expected in zip(
        searches, find_top_ten_neighbors(model, searches, products)
    ):
        hits = hits_by_search[search["search_id"],]
        assert [(hit["brand"], hit["id"]) for hit in hits] == [
            (row["brand"], row["id"]) for row in expected
        ]
        for hit in hits:
            search_vector, product_vector = np.array(
                [hit["search_vector"], hit["product_vector"]]
            ).reshape(2, 384)
            cosine_similarity = (
                search_vector
                @ product_vector
                / np.linalg.norm(search_vector)
                / np.linalg.norm(product_vector)
            )
            assert hit["score"] == pytest.approx(cosine_similarity, abs=6e-7)

    def compute_total_overlap(embedder, transform_word=str):
        transformed_searches = [
            {
                **row,
                "search_text": " ".join(
                    map(transform_word, row["search_text"].split())
                ),
            }
            for row in searches
        ]
        results = zip(
            searches, find_top_ten_neighbors(embedder, transformed_searches, products)
        )
        return sum(
            count_shared_words(search, hit) for search, hits in results for hit in hits
        )

    def drop_last_letter(word):
        return word[:-1] or word

    overlaps = [
        sorted(
            count_shared_words(search, row)
            for row in products
            if matches_filters(search, row)
        )
        for search in searches
    ]
    max_total_overlap = sum(sum(counts[-10:]) for counts in overlaps)
    assert compute_total_overlap(model) > 0.8 * max_total_overlap
    assert compute_total_overlap(model, drop_last_letter) > 2 * compute_total_overlap(
        hash_words, drop_last_letter
    )


def count_letters(texts):
    return [[text.count(letter) for letter in "abc"] for text in texts]


@pytest.fixture
def fact(spark):
    titles = ["a", "a", "ab", "b", "bc", "c", "zzz", " ", None]
    return table(
        spark,
        "fact_products",
        [make_fact_row(1, f"p{i}", title=title) for i, title in enumerate(titles)],
    )


@pytest.fixture
def searches(spark):
    texts = ["aa", "?", " ", None]
    return table(
        spark,
        "search_requests",
        [{"search_id": i, "search_text": text} for i, text in enumerate(texts)],
    )


def test_custom_model_is_persisted_and_interrupted_indexing_resumes(
    spark, house, fact, searches, monkeypatch
):
    model = save_text_model(
        house, EmbeddingService(count_letters, texts_per_call=2, max_concurrency=1)
    )
    original_upsert = KeyedTable.upsert

    def fail_after_first_write(self, df):
        if (write_result := original_upsert(self, df)).rows:
            raise OSError("made-up outage")
        return write_result

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "upsert", fail_after_first_write)
        index_catalog(house, fact)
    indexed_count = house.text_vectors(model.name).read().count()
    reopened_lakehouse = Lakehouse(spark, house.root)
    assert 0 < indexed_count < 6
    assert [index_catalog(reopened_lakehouse, fact) for _ in range(2)] == [
        6 - indexed_count,
        0,
    ]

    assert collect_sorted_tuples(
        search_catalog(reopened_lakehouse, fact, searches, count=3),
        "search_id",
        "place",
        "id",
        "score",
    ) == [
        (0, 1, "p0", 1.0),
        (0, 2, "p1", 1.0),
        (0, 3, "p2", 0.707107),
        *((1, rank, f"p{rank - 1}", 0.0) for rank in (1, 2, 3)),
    ]


@pytest.mark.parametrize(
    ("other_model", "vector"), [("another", [1.0, 0.0, 0.0]), (None, [1.0])]
)
def test_rejects_vectors_with_mismatched_model_or_dimensions(
    spark, house, fact, searches, other_model, vector
):
    model_name = save_text_model(house, EmbeddingService(count_letters)).name
    with pytest.raises(ModelMismatchError, match="not been indexed"):
        search_catalog(house, fact, searches)
    mismatched_cols = {
        "embed_text": lit("a"),
        "embedding": lit(vector),
        "model": lit(other_model or model_name),
    }
    house.text_vectors(model_name).upsert(spark.range(1).withColumns(mismatched_cols))
    with pytest.raises(ModelMismatchError, match="Found a vector"):
        search_catalog(house, fact, searches)
