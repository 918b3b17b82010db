import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelflake.operators.neighbours import NeighbourSearch
from shelflake.operators.search import (
    compare_competitor_prices,
    semantic_search,
    find_similar_products,
    normalize_embeddings,
)
from shelflake.operators.segments import assign_segments, fill_empty_clusters
from shelflake.plans.serving import segment_products
from shelflake.queries import load_expected_sql, search
from shelflake.sources.tables import Tables
from tests.expectations import run_sql
from tests.support import (
    assert_same_rows,
    make_fact_row,
    load_tables,
    collect_rows,
    table,
    collect_sorted_tuples,
)

# Small enough to force the index cells of the sample tables to be split into blocks.
TINY_BLOCK_SIZE = 16


@pytest.fixture
def without_exact_search(monkeypatch):
    monkeypatch.delattr(NeighbourSearch, "exact")


def directions(embeddings):
    valid_rows = [
        row
        for row in embeddings
        if len(row["embedding"] or []) == 64 and any(row["embedding"])
    ]
    return {
        row["id"]: np.array(row["embedding"]) / np.linalg.norm(row["embedding"])
        for row in valid_rows
    }


def stored(vectors):
    return [
        {"id": f"p{i:04d}", "embedding": list(map(float, vector))}
        for i, vector in enumerate(vectors)
    ]


def validate_and_get_recall_at_five(result_df, embeddings):
    """Validate the neighbour rows and return recall@5 against the exact nearest neighbours."""
    unit_vectors, hits = directions(embeddings), 0
    neighbours_by_id = {product_id: [] for product_id in unit_vectors}
    for row in sorted(
        collect_rows(result_df), key=lambda row: (-row["score"], row["neighbour_id"])
    ):
        assert row["score"] == pytest.approx(
            unit_vectors[row["id"]] @ unit_vectors[row["neighbour_id"]], abs=6e-7
        )
        assert row["neighbour_id"] not in (
            row["id"],
            *(previous["neighbour_id"] for previous in neighbours_by_id[row["id"]]),
        )
        neighbours_by_id[row["id"]].append(row)
    for product_id, rows in neighbours_by_id.items():
        assert [row["place"] for row in rows] == [1, 2, 3, 4, 5]
        fifth_best_score = np.sort(
            np.array(list(unit_vectors.values())) @ unit_vectors[product_id]
        )[-6]
        hits += sum(row["score"] >= fifth_best_score - 1e-6 for row in rows)
    return hits / (5 * len(unit_vectors))


def validate_and_get_top_rival_recall(result_df, fact_rows, embeddings):
    """Validate the matches and return the fraction of products matched to their most similar competitor (recall@1)."""
    unit_vectors = directions(embeddings)
    latest_dwid_by_brand = {
        row["brand"]: row["dwid"]
        for row in sorted(fact_rows, key=lambda row: row["dwid"])
    }
    current_rows = [
        row
        for row in fact_rows
        if row["dwid"] == latest_dwid_by_brand[row["brand"]]
        and row["id"] in unit_vectors
    ]
    prices = {
        (row["brand"], row["id"]): row["price_sale"]
        for row in current_rows
        if row["price_sale"] > 0
    }
    competitors = {
        key: [other for other in prices if key[0] != other[0] and key[1] != other[1]]
        for key in prices
    }

    rows, hits = collect_rows(result_df), 0
    assert sorted((row["brand"], row["id"]) for row in rows) == sorted(
        key for key in prices if competitors[key]
    )
    for row in rows:
        key, competitor_key = (row["brand"], row["id"]), (
            row["rival_brand"],
            row["rival_id"],
        )
        assert competitor_key in competitors[key]
        assert (row["price_sale"], row["rival_price"]) == (
            prices[key],
            prices[competitor_key],
        )
        assert row["price_ratio"] == prices[key] / prices[competitor_key]
        assert row["score"] == pytest.approx(
            unit_vectors[key[1]] @ unit_vectors[competitor_key[1]], abs=6e-7
        )
        hits += (
            row["score"]
            >= max(
                unit_vectors[key[1]] @ unit_vectors[other[1]]
                for other in competitors[key]
            )
            - 1e-6
        )
    return hits / len(rows)


def test_semantic_search_matches_sql_when_requests_exceed_broadcast_limit(
    spark, sample_dir
):
    input_dfs = map(
        Tables(spark, sample_dir).read,
        ("search_requests", "fact_products", "product_embeddings"),
    )
    expected = run_sql(sample_dir, load_expected_sql("semantic_search")).to_pylist()
    assert_same_rows(semantic_search(*input_dfs, block_rows=TINY_BLOCK_SIZE), expected)


def test_indexed_queries_meet_recall_threshold(spark, sample_dir, without_exact_search):
    fact_rows, embeddings = (
        load_tables(sample_dir)[name]
        for name in ("fact_products", "product_embeddings")
    )
    assert (
        validate_and_get_recall_at_five(
            search.similar_products(spark, sample_dir), embeddings
        )
        >= 0.9
    )
    assert (
        validate_and_get_top_rival_recall(
            search.rival_price_match(spark, sample_dir), fact_rows, embeddings
        )
        >= 0.9
    )


def test_splitting_cells_into_blocks_preserves_recall(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    table_names = ("fact_products", "product_embeddings")
    fact_df, embeddings_df = map(Tables(spark, sample_dir).read, table_names)
    table_rows = [load_tables(sample_dir)[name] for name in table_names]
    assert (
        validate_and_get_recall_at_five(
            find_similar_products(embeddings_df, block_rows=TINY_BLOCK_SIZE),
            table_rows[1],
        )
        >= 0.9
    )
    assert (
        validate_and_get_top_rival_recall(
            compare_competitor_prices(
                fact_df, embeddings_df, block_rows=TINY_BLOCK_SIZE
            ),
            *table_rows,
        )
        >= 0.9
    )


def test_index_handles_unclustered_data_with_many_duplicates(spark):
    vectors = np.random.default_rng(1).normal(size=(1_200, 64))
    vectors[::3] = vectors[0]
    embeddings = stored(vectors)
    embeddings_df = table(spark, "product_embeddings", embeddings)
    assert (
        validate_and_get_recall_at_five(
            find_similar_products(embeddings_df, block_rows=200), embeddings
        )
        >= 0.88
    )

    fact_rows = [
        make_fact_row(1, row["id"], "rare" if i < 3 else "giant")
        for i, row in enumerate(embeddings)
    ]
    fact_rows.append(make_fact_row(1, "p0000", "giant"))
    matches_df = compare_competitor_prices(
        table(spark, "fact_products", fact_rows), embeddings_df, block_rows=200
    )
    assert validate_and_get_top_rival_recall(matches_df, fact_rows, embeddings) >= 0.9


def test_brand_skew_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch, without_exact_search
):
    rng = np.random.default_rng(1)
    embeddings = stored(
        np.repeat(rng.normal(size=(50, 64)), 30, axis=0)
        + 0.3 * rng.normal(size=(1_500, 64))
    )
    fact_rows = [
        make_fact_row(1, row["id"], "giant" if i % 500 else "rare")
        for i, row in enumerate(embeddings)
    ]
    original_search_cells = NeighbourSearch._search_cells
    pair_counts = []

    def spy_search_cells(self, probes, members):
        pair_counts.append(
            probes.select("cell").join(members.select("cell"), "cell").count()
        )
        return original_search_cells(self, probes, members)

    monkeypatch.setattr(NeighbourSearch, "_search_cells", spy_search_cells)
    matches_df = compare_competitor_prices(
        table(spark, "fact_products", fact_rows),
        table(spark, "product_embeddings", embeddings),
    )
    assert validate_and_get_top_rival_recall(matches_df, fact_rows, embeddings) >= 0.9
    assert 0 < sum(pair_counts) < 0.15 * len(fact_rows) ** 2


def test_semantic_search_supports_custom_dimensions(spark):
    embeddings_df = table(spark, "product_embeddings", stored(np.eye(384)[:2]))
    fact_df = table(
        spark, "fact_products", [make_fact_row(1, "p0000"), make_fact_row(1, "p0001")]
    )
    requests_df = table(
        spark,
        "search_requests",
        [{"search_id": 1, "embedding": np.eye(384)[1].tolist()}],
    )
    hits_df = semantic_search(requests_df, fact_df, embeddings_df, dimensions=384)
    assert collect_sorted_tuples(hits_df, "place", "id", "score") == [
        (1, "p0001", 1.0),
        (2, "p0000", 0.0),
    ]


@pytest.mark.parametrize("block_rows", [2, 100])
def test_returns_all_pairs_for_six_or_fewer_products(spark, block_rows):
    embeddings = stored([*np.eye(64)[:3], -np.eye(64)[0], np.zeros(64), [1.0]]) + [
        {"id": "null"}
    ]
    result_df = find_similar_products(
        table(spark, "product_embeddings", embeddings), block_rows=block_rows
    )
    assert (
        sorted(score for (score,) in collect_sorted_tuples(result_df, "score"))
        == [-1.0] * 2 + [0.0] * 10
    )


def test_single_brand_has_no_competitor_matches(spark):
    embeddings = stored(np.eye(64))
    fact_df = table(
        spark, "fact_products", [make_fact_row(1, row["id"]) for row in embeddings]
    )
    assert compare_competitor_prices(
        fact_df,
        table(spark, "product_embeddings", embeddings),
        block_rows=TINY_BLOCK_SIZE,
    ).isEmpty()


def test_segments_are_compact_and_converged(spark, sample_dir):
    unit_vectors = directions(load_tables(sample_dir)["product_embeddings"])
    product_ids, segments, distances = zip(
        *collect_sorted_tuples(
            search.product_segments(spark, sample_dir), "id", "segment", "distance"
        )
    )
    assert list(product_ids) == sorted(unit_vectors)
    assert set(segments) == set(range(12))

    points, segments = np.array(
        [unit_vectors[product_id] for product_id in product_ids]
    ), np.array(segments)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(12)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), segments], abs=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == segments) >= 0.98
    assert (
        np.square(distances).sum()
        <= 0.7 * np.square(points - points.mean(axis=0)).sum()
    )
    assert len(np.unique(np.column_stack([points, segments]), axis=0)) == len(
        np.unique(points, axis=0)
    )


def test_few_distinct_unit_vectors_get_own_segments_and_new_products_use_nearest(
    spark, house
):
    basis_vectors = np.eye(64)
    segments_df = segment_products(
        house,
        table(
            spark,
            "product_embeddings",
            stored([basis_vectors[0], 2 * basis_vectors[0], basis_vectors[1]]),
        ),
    )
    (_, first_segment, _), (_, scaled_segment, _), (_, second_segment, distance) = (
        collect_sorted_tuples(segments_df, "id", "segment", "distance")
    )
    assert (
        first_segment == scaled_segment,
        {first_segment, second_segment},
        distance,
    ) == (True, {0, 1}, 0.0)

    new_product_df = table(
        spark, "product_embeddings", stored([basis_vectors[1] + 0.1 * basis_vectors[0]])
    )
    assert collect_sorted_tuples(
        assign_segments(new_product_df, house.segment_centres.read()), "segment"
    ) == [(second_segment,)]


def test_empty_clusters_are_filled(spark):
    points_df = normalize_embeddings(
        table(spark, "product_embeddings", stored(np.eye(64)[:6]))
    ).withColumn("weight", lit(1.0))
    centroids, means = fill_empty_clusters(
        points_df, np.array([np.zeros(64), np.full(64, 9.0)]), count=4
    )
    assert len(centroids) == len(means) == 4
