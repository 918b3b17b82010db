import random
from datetime import date

from shelflake.operators.identity import resolve_identity_groups
from shelflake.queries import load_expected_sql
from tests.expectations import run_sql
from tests.support import (
    assert_same_rows,
    make_fact_row,
    table,
    collect_sorted_tuples,
    write_tables,
)


def test_long_shuffled_chain_and_shared_image_each_form_one_group(spark):
    product_ids = random.Random(1).sample([f"c{i:03d}" for i in range(300)], 300)
    chain_rows = [
        make_fact_row(2 + offset, product_id, url=str(i + offset))
        for i, product_id in enumerate(product_ids)
        for offset in (0, 1)
    ]
    shared_image_rows = [make_fact_row(1, f"h{i:03d}", image="0") for i in range(150)]
    isolated_rows = [
        make_fact_row(5, product_id, "other", url="", image="no_image.png")
        for product_id in ("c000", "c001")
    ]

    groups_df = resolve_identity_groups(
        table(spark, "fact_products", chain_rows + shared_image_rows + isolated_rows)
    )
    assert collect_sorted_tuples(
        groups_df.groupBy(
            "brand", "group_id", "group_size", "group_first_seen"
        ).count(),
        "*",
    ) == [
        ("other", "c000", 1, date(2025, 4, 5), 1),
        ("other", "c001", 1, date(2025, 4, 5), 1),
        ("tilo", "c000", 300, date(2025, 4, 2), 300),
        ("tilo", "h000", 150, date(2025, 4, 1), 150),
    ]


def test_connected_components_match_recursive_sql_on_random_graph(spark, tmp_path):
    rng = random.Random(2)
    match_keys = [str(i) for i in range(300)]
    rows = [
        make_fact_row(
            1, str(i), url=rng.choice(match_keys), image=rng.choice(match_keys)
        )
        for i in range(330)
    ]
    expected = run_sql(
        write_tables(tmp_path, fact_products=rows),
        load_expected_sql("product_identity_groups"),
    )
    assert_same_rows(
        resolve_identity_groups(table(spark, "fact_products", rows)),
        expected.to_pylist(),
    )
