import random
from collections import Counter
from datetime import timedelta
from statistics import median, mode

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, desc, length, lit, when

from shelflake.operators import models
from shelflake.operators.sketches import (
    PRICE_QUANTILES,
    find_heavy_hitters,
    estimate_distinct_products,
    range_sketches,
)
from shelflake.plans.serving import (
    train_age_group_model,
    train_list_price_model,
    summarize_ranges,
)
from shelflake.queries import estimates
from tests.brute_force.values import group_rows
from tests.support import (
    DAY,
    assert_same_rows,
    make_fact_row,
    load_tables,
    collect_rows,
    table,
    collect_sorted_tuples,
)


def load_listings_with_id(sample_dir):
    return [row for row in load_tables(sample_dir)["raw_listings"] if row["id"]]


def test_approx_distinct_products_within_tolerance(spark, sample_dir):
    snapshots = group_rows(load_listings_with_id(sample_dir), "brand", "snapshot_date")
    actual = group_rows(
        collect_rows(estimates.approx_distinct_products(spark, sample_dir)),
        "brand",
        "snapshot_date",
    )
    assert actual.keys() == snapshots.keys()
    for (brand, day), (row,) in actual.items():
        assert row["listings"] == len(snapshots[brand, day])
        for column, window_days in (("day_products", 1), ("week_products", 7)):
            ids = {
                record["id"]
                for lag in range(window_days)
                for record in snapshots[brand, day - timedelta(days=lag)]
            }
            assert row[column] == pytest.approx(len(ids), rel=0.05, abs=2)


def test_weekly_counts_use_stored_sketches_of_bounded_size(spark, house):
    for day_offset in (0, 6, 7):
        day = DAY + timedelta(days=day_offset)
        columns = {
            "id": col("id").cast("string"),
            "brand": lit("b"),
            "snapshot_date": lit(day),
        }
        counts_df = summarize_ranges(
            house,
            spark.range(day_offset * 20_000, day_offset * 20_000 + 200_000).withColumns(
                columns
            ),
        )
    weekly_counts = [
        count
        for _, count in collect_sorted_tuples(
            counts_df, "snapshot_date", "week_products"
        )
    ]
    assert weekly_counts == pytest.approx([200_000, 320_000, 220_000], rel=0.03)
    assert max(
        collect_sorted_tuples(house.range_sketches.read(), length("products"))
    ) < (40_000,)


def test_distinct_estimates_are_invariant_to_order_duplicates_and_partitioning(spark):
    columns = {
        "id": col("id").cast("string"),
        "brand": lit("b"),
        "snapshot_date": lit(DAY),
    }
    listings_df = spark.range(0, 80_000, 1, 1).withColumns(columns)
    variants = (
        listings_df,
        listings_df.sortWithinPartitions(desc("id")),
        listings_df.union(listings_df).repartition(5),
    )
    baseline, *others = (
        collect_sorted_tuples(
            estimate_distinct_products(range_sketches(df)),
            "day_products",
            "week_products",
        )
        for df in variants
    )
    assert others == [baseline, baseline]


def test_approx_price_quantiles_within_rank_tolerance(spark, sample_dir):
    priced_rows = [
        row for row in load_tables(sample_dir)["fact_products"] if row["price_sale"] > 0
    ]
    groups = group_rows(
        [row | {"age_group": row["age_group"] or "unknown"} for row in priced_rows],
        "brand",
        "age_group",
    )
    actual = group_rows(
        collect_rows(estimates.approx_price_quantiles(spark, sample_dir)),
        "brand",
        "age_group",
    )
    assert actual.keys() == groups.keys()
    for key, (row,) in actual.items():
        prices = [record["price_sale"] for record in groups[key]]
        assert row["prices"] == len(prices)
        for name, quantile in PRICE_QUANTILES.items():
            assert row[name] in prices
            assert sum(price < row[name] for price in prices) <= (
                quantile + 0.005
            ) * len(prices)
            assert sum(price <= row[name] for price in prices) >= (
                quantile - 0.005
            ) * len(prices)


def test_approx_repeated_products_finds_heavy_hitters(spark, sample_dir):
    product_counts = Counter(
        (row["brand"], row["id"]) for row in load_listings_with_id(sample_dir)
    )
    brand_counts = Counter(row["brand"] for row in load_listings_with_id(sample_dir))
    actual = group_rows(
        collect_rows(estimates.approx_repeated_products(spark, sample_dir)),
        "brand",
        "id",
    )
    assert {
        key
        for key, count in product_counts.items()
        if count >= 0.02 * brand_counts[key[0]]
    } <= actual.keys()
    for key, (row,) in actual.items():
        assert (
            row["brand_listings"] == brand_counts[key[0]] <= 100 * product_counts[key]
        )
        assert row["estimated_listings"] == pytest.approx(
            product_counts[key], abs=0.005 * brand_counts[key[0]]
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    repeated_id = (
        when(row_id % 50 == 0, "mild")
        .when(row_id % 150 == 2, "rare")
        .when(row_id % 3 == 1, "hot")
    )
    listings_df = spark.range(600_000).select(
        lit("b").alias("brand"),
        repeated_id.otherwise(row_id.cast("string")).alias("id"),
    )
    actual = dict(
        collect_sorted_tuples(
            find_heavy_hitters(listings_df), "id", "estimated_listings"
        )
    )
    assert actual == pytest.approx({"hot": 196_000, "mild": 12_000}, abs=3_000)


def validate_and_split_by_role(
    predictions_df, sample_dir, label_column, get_label, unlabelled_role
):
    """Validate labels and roles against the fact history, and return the train and test rows."""
    history = sorted(
        load_tables(sample_dir)["fact_products"], key=lambda row: row["dwid"]
    )
    expected = []
    for rows in group_rows(history, "brand", "id").values():
        label = get_label(rows[-1])
        role = (
            unlabelled_role
            if label is None
            else "train" if rows[0]["dwid"] == history[0]["dwid"] else "test"
        )
        expected.append({**rows[0], "role": role, label_column: label})
    assert_same_rows(
        predictions_df.select("brand", "id", "role", label_column), expected
    )
    rows_by_role = group_rows(collect_rows(predictions_df), "role")
    assert len(rows_by_role["test",]) >= 100
    return rows_by_role["train",], rows_by_role["test",]


def test_age_group_model_beats_majority_class_baseline_on_new_products(
    spark, sample_dir
):
    def get_label(row):
        return (
            row["age_group"]
            if row["age_group"] in ("adult", "youth", "kids", "toddlers")
            else None
        )

    train, test = validate_and_split_by_role(
        estimates.age_group_model(spark, sample_dir),
        sample_dir,
        "label",
        get_label,
        "unlabelled",
    )
    majority_label = mode(row["label"] for row in train)
    assert (
        sum(row["predicted"] != row["label"] for row in test)
        <= sum(row["label"] != majority_label for row in test) / 2
    )


def test_price_model_beats_median_baseline_on_new_products(spark, sample_dir):
    def get_label(row):
        return row["price_original"] if (row["price_original"] or 0) > 0 else None

    predictions_df = estimates.price_estimate_model(spark, sample_dir)
    train, test = validate_and_split_by_role(
        predictions_df, sample_dir, "list_price", get_label, "unpriced"
    )
    median_price = median(row["list_price"] for row in train)
    model_error = median(abs(row["estimate"] / row["list_price"] - 1) for row in test)
    assert (
        model_error
        <= median(abs(median_price / row["list_price"] - 1) for row in test) / 2
    )


def make_synthetic_catalog(test_age_group, test_price):
    rng = random.Random(1)
    rows = []
    for i in range(60):
        age_group, word, price = rng.choice(
            [("youth", "Junior", 1_000.0), ("kids", "Cub", 4_000.0)]
        )
        title = f"Model{i} {word}"
        rows.append(
            make_fact_row(
                1, f"old{i}", title=title, age_group=age_group, price_original=price
            )
        )
    test_labels = {"age_group": test_age_group, "price_original": test_price}
    rows.append(make_fact_row(2, "new", title="Unseen Cub", **test_labels))
    return [
        *rows,
        make_fact_row(2, "strange", "unseen", price_sale=-1.0, **test_labels),
    ]


def test_saved_age_group_model_has_no_test_label_leakage(spark, house):
    fact_df, altered_df = (
        table(spark, "fact_products", make_synthetic_catalog(label, 1.0))
        for label in ("adult", "toddlers")
    )
    result = train_age_group_model(house, fact_df)
    predicted = dict(collect_sorted_tuples(result.products, "id", "predicted"))
    assert (predicted["new"], set(predicted.values())) == ("kids", {"kids", "youth"})
    assert (
        dict(
            collect_sorted_tuples(
                train_age_group_model(house, altered_df).products, "id", "predicted"
            )
        )
        == predicted
    )

    reloaded_predictions_df = models.predict_age_groups(
        models.build_age_group_examples(fact_df), PipelineModel.load(result.location)
    )
    assert (
        dict(collect_sorted_tuples(reloaded_predictions_df, "id", "predicted"))
        == predicted
    )


def test_saved_price_model_has_no_test_label_leakage(spark, house):
    fact_df, altered_df = (
        table(spark, "fact_products", make_synthetic_catalog("kids", price))
        for price in (1.0, 1e9)
    )
    result = train_list_price_model(house, fact_df)
    estimated = dict(collect_sorted_tuples(result.products, "id", "estimate"))
    assert estimated["new"] == pytest.approx(4_000, rel=0.1)
    assert estimated["strange"] > 0
    assert (
        dict(
            collect_sorted_tuples(
                train_list_price_model(house, altered_df).products, "id", "estimate"
            )
        )
        == estimated
    )

    reloaded_predictions_df = models.predict_list_prices(
        models.build_list_price_examples(fact_df), PipelineModel.load(result.location)
    )
    assert (
        dict(collect_sorted_tuples(reloaded_predictions_df, "id", "estimate"))
        == estimated
    )


def test_rare_token_affects_predictions_when_vocabulary_exceeds_feature_count(
    spark, house
):
    long_title = " ".join(f"w{i}" for i in range(70_000))
    adult = {"age_group": "adult", "price_original": 100.0}
    kids = {"age_group": "kids", "price_original": 10.0}
    rows = [
        make_fact_row(1, f"old{i}", title=long_title if i < 2 else "", **adult)
        for i in range(6)
    ]
    rows += [
        make_fact_row(1, "rare", title="zephyr", **kids),
        make_fact_row(2, "like", title="zephyr"),
        make_fact_row(2, "unlike"),
    ]
    fact_df = table(spark, "fact_products", rows)
    predicted = dict(
        collect_sorted_tuples(
            train_age_group_model(house, fact_df).products, "id", "predicted"
        )
    )
    estimated = dict(
        collect_sorted_tuples(
            train_list_price_model(house, fact_df).products, "id", "estimate"
        )
    )
    assert (predicted["like"], predicted["unlike"]) == ("kids", "adult")
    assert estimated["like"] < estimated["unlike"] / 2


@pytest.mark.parametrize(
    ("first_day", "predicted", "estimate"),
    [
        ({}, "adult", None),
        ({"age_group": "kids", "price_original": 50.0}, "kids", 50.0),
        ({"age_group": "adult", "price_original": 1.0}, "adult", 1.0),
    ],
)
def test_models_handle_zero_or_one_training_example(
    spark, house, first_day, predicted, estimate
):
    new_product = make_fact_row(2, "b", age_group="youth", price_original=9.0)
    fact_df = table(
        spark, "fact_products", [make_fact_row(1, "a", **first_day), new_product]
    )
    assert (
        collect_sorted_tuples(
            train_age_group_model(house, fact_df).products, "predicted"
        )
        == [(predicted,)] * 2
    )
    assert (
        collect_sorted_tuples(
            train_list_price_model(house, fact_df).products, "estimate"
        )
        == [(estimate,)] * 2
    )
