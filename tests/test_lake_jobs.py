from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelflake.errors import FactValidationError, InvalidRequestError, NoInputError
from shelflake.lakehouse import Lakehouse
from shelflake.plans.by_key import check_file
from shelflake.plans.cleaning import clean_lake
from shelflake.plans.fact import build_day, build_fact_partitions, build_from_clean_zone
from shelflake.plans.quality import gate_files
from shelflake.sources.fact_table import (
    day_partition_filter,
    multi_day_partition_filter,
)
from shelflake.sources.lake_folder import read_lake_folder, stream_lake_folder
from shelflake.streaming.fact import ingest_drops
from tests.odd_rows import STANDARD_COLUMNS, to_csv_text, generate_edge_case_tables
from tests.support import (
    STOREFRONTS,
    assert_same_rows,
    make_fact_row,
    make_lake_object,
    get_executed_plan,
    table,
    collect_sorted_tuples,
    write_lake,
)


def drop(*prices):
    records = [
        [f"p{price}", "t", "s", "u", "i", price, 9, "[]", "adult", "x", None]
        for price in prices
    ]
    return to_csv_text(STANDARD_COLUMNS, records)


def create_lake_objects_df(spark, contents):
    return table(
        spark,
        "lake_objects",
        [
            make_lake_object(f"raw/2025/04/{key}", body)
            for key, body in contents.items()
        ],
    )


@pytest.fixture
def storefronts(spark):
    return table(spark, "storefronts", STOREFRONTS)


@pytest.fixture
def lake(tmp_path):
    contents = {
        "01/tilo_a.csv": "id,price_sale,Title\n007,5,kept\n",
        "01/manual/other_b.CSV": 'price_sale,"stock, code",id\n6,s1,007\n',
        "02/tilo_a.csv": "id,price_sale,note\n1,5,\n1,6,\n,x,\n",
        "03/tilo_a.log": "id\n1\n",
        "04/tilo_empty.csv": "",
    }
    for key, body in contents.items():
        path = tmp_path / "lake/raw/2025/04" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    return str(tmp_path / "lake")


def test_build_day_loads_folder_and_preserves_unknown_columns(house, lake):
    write_result = build_day(house, lake, year="0", day="01", today=date(2025, 4, 30))
    assert (write_result.rows, write_result.location) == (2, house.fact.path)

    fact_df = house.fact.read(unknown_columns=True)
    assert fact_df.columns[:5] == ["dwid", "year", "month", "day", "brand"]
    assert collect_sorted_tuples(
        fact_df, "brand", "id", "title", "price_original", "Title_", "stock, code"
    ) == [
        ("other", "007", "", None, "", "s1"),
        ("tilo", "007", "", None, "kept", ""),
    ]
    (parquet_file,) = Path(house.fact.path, "year=2025/month=4/day=1").glob("*.parquet")
    assert pq.read_schema(parquet_file).names[:3] == ["dwid", "brand", "id"]


def test_build_day_reports_all_validation_failures_in_one_error(house, lake):
    expected_message = "duplicate_keys: 1; missing_id: 1; missing_price_sale: 1; all_null_columns: note"
    with pytest.raises(FactValidationError, match=expected_message):
        build_day(house, lake, 2025, 4, 2)
    assert not Path(house.fact.path).exists()
    assert collect_sorted_tuples(house.day_reports.read(), "dwid", "overall") == [
        ("20250402", False)
    ]


@pytest.mark.parametrize("day", [3, 9])
def test_build_day_raises_without_csv_files(house, lake, day):
    with pytest.raises(NoInputError):
        build_day(house, lake, 2025, 4, day)


def test_refresh_overwrites_only_partitions_that_pass_validation(spark, house):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(house.fact.path).glob("*/*/day=[23]/*.parquet")
        }

    house.fact.import_history(
        table(
            spark,
            "fact_products",
            [make_fact_row(day, "old", "other") for day in (1, 2, 3)],
        )
    )
    mtimes_before = get_file_mtimes()
    objects_df = create_lake_objects_df(
        spark,
        {
            "01/tilo_a.csv": "id,price_sale\nnew,1\n",
            "02/tilo_a.csv": "id,price_sale\nnew,\n",
        },
    )
    for _ in range(2):
        result = build_fact_partitions(house, objects_df)
        assert (result.published, list(result.rejected)) == (["20250401"], ["20250402"])
        assert collect_sorted_tuples(house.fact.read(), "day", "id") == [
            (1, "new"),
            (2, "old"),
            (3, "old"),
        ]
    assert len(mtimes_before) == 2
    assert get_file_mtimes() == mtimes_before


def test_staging_files_from_interrupted_write_are_ignored(spark, house):
    house.fact.import_history(table(spark, "fact_products", [make_fact_row(1, "old")]))
    uncommitted_df = table(spark, "fact_products", [make_fact_row(1, "half")]).drop(
        "gender"
    )
    uncommitted_df.write.partitionBy("year", "month", "day").parquet(
        f"{house.fact.path}/.spark-staging-stopped"
    )
    assert collect_sorted_tuples(house.fact.read(), "id") == [("old",)]

    build_fact_partitions(
        house,
        create_lake_objects_df(spark, {"01/tilo_a.csv": "id,price_sale\nnew,1\n"}),
    )
    assert collect_sorted_tuples(house.fact.read(), "id") == [("new",)]


def test_imported_history_round_trips_and_supports_partition_pruning(spark, house):
    history_df = table(
        spark, "fact_products", generate_edge_case_tables(seed=2)["fact_products"]
    )
    house.fact.import_history(history_df)
    assert_same_rows(house.fact.history().drop("gender"), history_df)
    assert (["female", "male"],) in collect_sorted_tuples(
        house.fact.history(), "gender"
    )
    for predicate in (
        day_partition_filter(date(2025, 4, 2)),
        multi_day_partition_filter(["20250402", "20250403"]),
    ):
        plan = get_executed_plan(house.fact.read().filter(predicate))
        assert "DataFilters: []" in plan
        assert "PartitionFilters: []" not in plan


def test_check_file_runs_suite_of_requested_brand(house, storefronts, lake):
    report_df = check_file(
        house, storefronts, "GRIDO", "raw/2025/04/02/tilo_a.csv", lake
    )
    assert dict(collect_sorted_tuples(report_df, "check_name", "violations")) == {
        "subtitle_and_extra": 2,
        "duplicate_ids": 1,
        **dict.fromkeys(
            ["price_nulls", "price_non_negative", "gender_list", "extra_valid_json"]
        ),
    }
    empty_file_report_df = check_file(
        house, storefronts, "tilo", "raw/2025/04/04/tilo_empty.csv", lake
    )
    assert (
        collect_sorted_tuples(empty_file_report_df, "row_count", "passed")
        == [(0, False)] * 5
    )


@pytest.mark.parametrize(
    ("brand", "key", "error"),
    [
        ("nobody", "x.csv", InvalidRequestError),
        ("tilo", None, InvalidRequestError),
        ("tilo", "x.csv", NoInputError),
    ],
)
def test_check_file_rejects_invalid_requests(
    house, storefronts, lake, brand, key, error
):
    with pytest.raises(error):
        check_file(house, storefronts, brand, key, lake)


def test_quality_gate_releases_held_drop_after_correction(spark, house, storefronts):
    contents = {"01/fedo_a.csv": drop(1), "01/fedo_b.csv": drop(-2)}
    contents |= {"01/tilo_a.csv": drop(-3), "01/other_a.csv": drop("x")}
    gate_files(house, storefronts, create_lake_objects_df(spark, contents))
    other_brand_rows = [("p-3", "released"), ("px", "released")]
    assert collect_sorted_tuples(house.gated.read(), "id", "area") == sorted(
        [("p1", "held"), ("p-2", "held"), *other_brand_rows]
    )
    assert ("raw/2025/04/01/fedo_b.csv", "p-2") in collect_sorted_tuples(
        house.gated.read(), "object_key", "id"
    )

    gate_files(
        house,
        storefronts,
        create_lake_objects_df(
            spark, {"01/fedo_a.csv": drop(1), "01/fedo_b.csv": drop(2)}
        ),
    )
    assert collect_sorted_tuples(house.gated.read(), "id", "area") == sorted(
        [("p1", "released"), ("p2", "released"), *other_brand_rows]
    )


def test_fact_build_excludes_drops_held_by_quality_gate(spark, house, storefronts):
    objects_df = create_lake_objects_df(
        spark, {"01/fedo_a.csv": drop(-2), "01/other_a.csv": "id,price_sale\na,1\n"}
    )
    gate_files(house, storefronts, objects_df)
    assert build_fact_partitions(house, objects_df).published == ["20250401"]
    assert collect_sorted_tuples(house.fact.read(), "brand") == [("other",)]


def test_table_folder_and_stream_sources_handle_hidden_and_empty_files_consistently(
    spark, tmp_path
):
    keys = (
        "01/tilo_a.csv",
        "01/_b.csv",
        "02/tilo_a.csv",
        "02/_late/fedo_a.csv",
        "02/.x.csv",
        "02/_SUCCESS",
    )
    contents = {f"raw/2025/04/{key}": "id,price_sale\na,1\n" for key in keys} | {
        "raw/2025/04/03/tilo_a.csv": ""
    }
    root = write_lake(tmp_path / "lake", contents)
    lakehouses = [
        Lakehouse(spark, str(tmp_path / name)) for name in ("table", "folder", "stream")
    ]
    build_fact_partitions(
        lakehouses[0],
        table(
            spark,
            "lake_objects",
            [make_lake_object(*item) for item in contents.items()],
        ),
    )
    build_fact_partitions(lakehouses[1], read_lake_folder(spark, root))
    for _ in range(2):
        ingest_drops(
            lakehouses[2], stream_lake_folder(spark, root, lakehouses[2].path("inbox"))
        )

    assert spark.read.parquet(lakehouses[2].path("inbox")).count() == 5
    for lakehouse in lakehouses:
        reports = collect_sorted_tuples(
            lakehouse.day_reports.read(), "dwid", "overall", "row_count"
        )
        assert reports == [
            ("20250401", False, 2),
            ("20250402", True, 3),
            ("20250403", False, 0),
        ]
        assert collect_sorted_tuples(lakehouse.fact.read(), "day", "brand") == [
            (2, ".x.csv"),
            (2, "fedo"),
            (2, "tilo"),
        ]


def test_fact_build_unions_clean_zone_with_external_drops_and_excludes_held_brands(
    spark, house, storefronts
):
    def publish(contents, day=None):
        clean_lake(house, storefronts, create_lake_objects_df(spark, contents), day=day)
        return build_from_clean_zone(
            house, storefronts, create_lake_objects_df(spark, contents), day
        )

    contents = {
        "01/tilo_a.csv": drop(1),
        "01/fedo_a.csv": drop(-2),
        "01/other_a.csv": "id,price_sale,note\nx,3,kept\n",
    }
    assert publish(contents | {"02/tilo_a.csv": drop(4)}).written.rows == 4
    assert collect_sorted_tuples(
        house.fact.read(unknown_columns=True),
        "day",
        "brand",
        "price_sale",
        "gender",
        "note",
    ) == [
        (1, "fedo", 0.0, "[]", ""),
        (1, "other", 3.0, "", "kept"),
        (1, "tilo", 1.0, "[]", ""),
        (2, "tilo", 4.0, "[]", ""),
    ]

    rerun = publish(
        contents | {"01/fedo_thin.csv": "id\ny\n", "01/tilo_header.csv": "id\n"},
        date(2025, 4, 1),
    )
    assert rerun.published == ["20250401"]
    assert collect_sorted_tuples(house.fact.read(), "day", "brand") == [
        (1, "other"),
        (1, "tilo"),
        (2, "tilo"),
    ]
    assert collect_sorted_tuples(
        house.drop_reports.read().filter("status = 'failed'"), "brand"
    ) == [("fedo",)]
