import csv
import random
from datetime import timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, length, lit, raise_error, to_json

from shelflake.errors import NoInputError
from shelflake.operators.lake_audit import conform_records
from shelflake.plans.extraction import land_listings
from shelflake.schema import STANDARD_HEADER
from shelflake.sources import lake_folder
from shelflake.sources.lake import read_lines, read_records
from shelflake.sources.lake_folder import read_lake_folder
from shelflake.sources.zones import read_csv_drop
from tests.odd_rows import to_csv_text
from tests.support import (
    DAY,
    assert_same_rows,
    make_lake_object,
    listing,
    listings,
    get_executed_plan,
    table,
    collect_sorted_tuples,
    write_lake,
)

EDGE_CASE_TEXT = st.text('a ,"\\\r\n\t#軽', max_size=6)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT, EDGE_CASE_TEXT),
        min_size=60,
        max_size=60,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_arbitrary_csv_values_round_trip(spark, records, quoting):
    files_df = table(
        spark,
        "lake_objects",
        [
            make_lake_object(
                "f", to_csv_text(["url", "note", "id"], records, quoting=quoting)
            )
        ],
    )
    note_col = get("other_fields.value", 0)
    expected = [
        (record_no, *(value or None for value in record))
        for record_no, record in enumerate(records, 1)
    ]
    assert (
        collect_sorted_tuples(
            read_records(files_df), "record_no", "url", note_col, "id"
        )
        == expected
    )


def test_long_fields_are_not_truncated(spark):
    title = 'a "quoted",\n' * 100_000
    files_df = table(
        spark,
        "lake_objects",
        [make_lake_object("f", to_csv_text(["title", "id"], [[title, "1"]]))],
    )
    assert collect_sorted_tuples(read_records(files_df), "title", "id") == [
        (title, "1")
    ]


def test_malformed_csv_does_not_fail_scan(spark):
    files_df = table(
        spark,
        "lake_objects",
        [make_lake_object("f", 'id,title\n1\n\n2,5" heel,surplus\n3,"open')],
    )
    assert collect_sorted_tuples(read_records(files_df), "id", "title") == [
        ("1", None),
        ("2", '5" heel'),
        ("3", "open"),
    ]


def test_generated_ids_are_unique_and_deterministic(spark):
    bodies = {"a": "title\nx\nx\n", "b": "title\nx\n", "c": 'id\n""\n'}
    files_df = table(
        spark, "lake_objects", [make_lake_object(*item) for item in bodies.items()]
    )
    original_rows = collect_sorted_tuples(
        conform_records(files_df), "object_key", "generated_id"
    )
    repartitioned_rows = collect_sorted_tuples(
        conform_records(files_df.repartition(3)), "object_key", "generated_id"
    )
    assert original_rows == repartitioned_rows
    assert (
        len({generated_id for _, generated_id in original_rows[:3] if generated_id})
        == 3
    )
    assert original_rows[3] == ("c", None)


def test_read_lake_folder_matches_object_table_format(spark, tmp_path):
    bodies = {
        "raw/2025/05/12/a+b c%20.csv": "id\né\n",
        "raw/2025/05/12/x/empty.csv": "",
        "raw/2025/05/13/b.log": "x",
    }
    root = tmp_path / "my lake"
    for key, body in bodies.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_text(body, encoding="utf-8")

    def read_objects(prefix):
        return collect_sorted_tuples(
            read_lake_folder(spark, str(root), prefix), "object_key", "body"
        )

    assert read_objects("") == list(bodies.items())
    assert read_objects("raw/2025/05/12/") == list(bodies.items())[:2]
    assert read_objects("raw/2030/") == []


@pytest.mark.parametrize("piece_chars", [1, 300])
def test_chunked_read_of_large_file_matches_whole_file_read(
    spark, tmp_path, monkeypatch, piece_chars
):
    monkeypatch.setattr(lake_folder, "MAX_WHOLE_BYTES", 3)
    monkeypatch.setattr(lake_folder, "PIECE_CHARS", piece_chars)
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a ,"\\\r\n\n軽', k=rng.randrange(8))) for _ in range(3)]
        for _ in range(400)
    ]
    bodies = {
        "a [1].csv": "\N{BOM}" + to_csv_text(["url", "no\nte", "id"], records),
        "ragged.csv": '\n\nid,title\n1\n\n2,5" heel,surplus\n3,"open',
        "header.csv": "id,title\r\n",
        "blank.csv": "\n\n\n\n",
    }
    chunks_df = read_lake_folder(spark, write_lake(tmp_path, bodies))
    assert chunks_df.agg(F.max(length("body"))).first()[0] < piece_chars + 200
    whole_files_df = table(
        spark, "lake_objects", [make_lake_object(*item) for item in bodies.items()]
    )
    normalized_cols = {"created_at": lit(0), "other_fields": to_json("other_fields")}
    assert_same_rows(
        read_lines(chunks_df).withColumns(normalized_cols),
        read_lines(whole_files_df).withColumns(normalized_cols),
    )


def test_read_csv_drop_preserves_line_breaks_and_matches_headers_case_sensitively(
    spark, tmp_path
):
    (tmp_path / "drop.csv").write_bytes(
        b'subtitle,subTitle,title\nno,yes,"a\r\nb"\r\n,,c\r\n'
    )
    records_df = read_csv_drop(spark, str(tmp_path / "drop.csv"))
    assert collect_sorted_tuples(records_df, "record_order", "subtitle", "title") == [
        (1, "yes", "a\r\nb"),
        (2, None, "c"),
    ]


def test_raw_zone_is_written_as_csv_with_standard_header(spark, house):
    title = ' a,"b"\\\r\n軽 '
    write_result = land_listings(
        house,
        listings(spark, [listing(-7, id="007", title=title, url="", row_brand="x")]),
    )
    (path,) = Path(
        write_result.location, "snapshot_date=2025-05-12", "drop_brand=tilo"
    ).glob("*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        (record,) = csv.DictReader(file)

    assert list(record) == [*STANDARD_HEADER, "record_order"]
    assert (record["id"], record["title"], record["brand"], record["record_order"]) == (
        "007",
        title,
        "x",
        "-7",
    )
    assert collect_sorted_tuples(house.raw.read(), "record_order", "title", "url") == [
        ([-7], title, None)
    ]


def test_land_listings_overwrites_only_matching_partition(spark, house):
    next_day = DAY + timedelta(days=1)
    land_listings(
        house,
        listings(
            spark, [listing(1), listing(2, "fedo"), listing(3, snapshot_date=next_day)]
        ),
    )
    assert land_listings(house, listings(spark, [listing(4), listing(5)])).rows == 2
    assert collect_sorted_tuples(house.raw.read(), col("record_order")[0]) == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_land_listings_raises_on_empty_input_without_writing(spark, house):
    with pytest.raises(NoInputError):
        land_listings(house, listings(spark, []))
    assert not Path(house.root).exists()


class TestKeyedTable:
    SCHEMA = "name string, amount int"

    @pytest.fixture
    def stock(self, house):
        return house.table("stock", self.SCHEMA, ("name",), compact_after=3)

    @pytest.fixture
    def rows(self, spark):
        return lambda *values: spark.createDataFrame(values, self.SCHEMA)

    def test_upsert_replaces_all_rows_with_matching_keys(self, stock, rows):
        assert collect_sorted_tuples(stock.read(), "*") == []
        stock.upsert(rows(("a", 1), ("a", 2), ("b", 1), (None, 1)))
        snapshot_df = stock.read()
        assert stock.upsert(rows(("a", 3), ("c", 1), (None, 2))).rows == 3
        assert collect_sorted_tuples(stock.read(), "*") == [
            (None, 2),
            ("a", 3),
            ("b", 1),
            ("c", 1),
        ]
        assert collect_sorted_tuples(snapshot_df, "*") == [
            (None, 1),
            ("a", 1),
            ("a", 2),
            ("b", 1),
        ]

    def test_read_uses_single_anti_join_against_newer_keys(self, stock, rows):
        stock.upsert(rows(("a", 1), ("b", 1)))
        stock.upsert(rows(("a", 2)))
        plan = get_executed_plan(stock.read())
        assert (
            plan.count("Join"),
            plan.count("LeftAnti"),
            plan.count("ReadSchema: struct<name:string>"),
        ) == (1, 1, 1)

    def test_failed_write_leaves_table_unchanged(self, stock, rows):
        stock.upsert(rows(("a", 1)))
        with pytest.raises(PySparkException):
            stock.replace(rows(("a", 2)).withColumn("amount", raise_error("stopped")))
        stock.upsert(rows(("b", 1)))
        assert collect_sorted_tuples(stock.read(), "*") == [("a", 1), ("b", 1)]

    def test_compaction_preserves_rows_and_batch_idempotency(self, stock, rows):
        for i in range(5):
            stock.upsert(rows(("a", i), (f"n{i}", 0)), batch=f"run-{i}")
        assert stock.upsert(rows(("a", -1)), batch="run-0").rows == 0
        assert collect_sorted_tuples(stock.read(), "*") == [
            ("a", 4),
            *((f"n{i}", 0) for i in range(5)),
        ]
        assert len(stock.obsolete_folders()) == 4

    def test_compaction_does_not_rewrite_large_base_commit(self, spark, stock, rows):
        stock.replace(
            spark.range(50_000).selectExpr("string(id) AS name", "0 AS amount")
        )
        base_files = stock.read().inputFiles()
        for i in range(1, 6):
            stock.upsert(rows(("0", i), (str(i), 1)))
        assert stock.obsolete_folders()
        assert set(base_files) < set(stock.read().inputFiles())
        assert collect_sorted_tuples(stock.read(), count("*"), F.sum("amount")) == [
            (50_000, 10)
        ]

    def test_replace_with_empty_dataframe_clears_table(self, stock, rows):
        stock.upsert(rows(("a", 1)))
        stock.replace(rows())
        assert collect_sorted_tuples(stock.read(), "*") == []
