import json

import pytest

from shelflake.cli import main
from tests.small_crawl import CATEGORIES, PAGES, SIZE_FACETS, make_response_rows
from tests.support import (
    DAY,
    NOON,
    STOREFRONTS,
    make_fact_row,
    make_lake_object,
    listing,
    collect_sorted_tuples,
    write_lake,
    write_tables,
)


@pytest.fixture
def shelflake(spark, house, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its exit code and parsed JSON output."""
    folder = write_tables(
        tmp_path / "tables",
        storefronts=STOREFRONTS,
        categories=CATEGORIES,
        size_facets=SIZE_FACETS,
        responses=make_response_rows(PAGES),
        extract_requests=[{"request_id": 1, "run_date": DAY, "brand": "tilo"}],
        raw_listings=[listing(1, id="a")],
        lake_objects=[
            make_lake_object(
                "raw/2025/04/02/tilo_a.csv", "id,title,price_sale\na,Soar,1\nb,Dash,2\n"
            )
        ],
        fact_products=[make_fact_row(1, "a", title="Glide")],
        product_embeddings=[
            {
                "id": "a",
                "embedding": [1.0],
                "last_updated": NOON.replace(month=4, day=1),
            }
        ],
        staged_vectors=[{"stage_id": 1, "id": "z", "staged_at": NOON}],
    )

    def run_cli(command):
        exit_code = main(
            ["--tables", folder, "--house", house.root, *command.split()], spark
        )
        captured = capsys.readouterr()
        return exit_code, json.loads(captured.out or captured.err)

    return run_cli


def test_end_to_end_from_crawled_pages_to_serving_table(shelflake, house):
    assert shelflake("run-daily --date 2025-05-12") == (
        0,
        {
            "rows": 4,
            "location": house.clean.path,
            "drops": {"passed": 3},
            "passed": True,
        },
    )
    assert shelflake("publish-catalog --date 2025-05-12")[1]["embedded"] == 4
    assert shelflake("refresh-catalog")[1]["rows"] == 4
    assert shelflake("summarize-ranges")[1]["drops"] == 3
    assert sorted(shelflake("segment")[1]["products"].values()) == [1, 1, 2]
    assert shelflake("train-models")[1]["age_group"].startswith(house.root)
    assert shelflake("search --text sprnt")[0] == 1
    assert shelflake("set-text-model")[1]["dimensions"] == 384
    assert shelflake("index-texts") == (0, {"embedded": 2})
    assert [
        product["title"] for product in shelflake("search --text sprnt")[1]["products"]
    ] == ["Sprint", "Glide"]


def test_each_stage_accepts_object_key_from_previous_stage(shelflake, house, tmp_path):
    assert (
        shelflake(f"crawl-frontier --date 2030-01-01 --output {tmp_path / 'frontier'}")[
            1
        ]["rows"]
        == 3
    )
    raw_key = shelflake("extract --brand grido --date 2025-05-12")[1]["object_key"]
    exit_code, clean_result = shelflake(f"clean-file --brand Grido --key {raw_key}")
    assert (exit_code, clean_result["rows"]) == (0, 2)
    exit_code, report = shelflake(
        f"check-file --brand grido --key {house.path(clean_result['key'])}"
    )
    assert (exit_code, report["rows"], report["passed"]) == (0, 2, True)

    external_files = {
        "raw/2025/05/12/other_a.csv": "id,title,subTitle,image,price_sale\nx,t,s,i,1\n"
    }
    lake_dir = write_lake(tmp_path / "lake", external_files)
    assert shelflake(f"publish-days --date 2025-05-12 --lake {lake_dir}")[1][
        "published"
    ] == ["20250512"]
    assert collect_sorted_tuples(house.fact.read(), "brand", "id") == [
        ("grido", "g1"),
        ("grido", "g2"),
        ("other", "x"),
    ]


def test_failures_return_nonzero_exit_code(shelflake, tmp_path):
    exit_code, summary = shelflake("run-daily --date 2030-01-01")
    assert (exit_code, summary["drops"]) == (1, {"empty": 3})
    assert shelflake("backfill --embedder missing:name")[0] == 2
    assert shelflake(f"--tables {tmp_path} land") == (
        1,
        {"error": f"There is no table raw_listings in {tmp_path}"},
    )


def test_extract_request_commands(shelflake):
    exit_code, result = shelflake("extract --brand Grido --pages 1 --date 2025-05-12")
    assert (exit_code, result["records"], result["object_key"]) == (
        0,
        1,
        "raw/2025/05/12/grido_all_extracted.csv",
    )
    expected_error = {"error": "The request was rejected: unknown_brand"}
    assert shelflake("extract --brand nobody --date 2025-05-12") == (2, expected_error)
    assert shelflake("serve-requests") == (0, {"no_category": 1})
    assert shelflake("run-requests") == (
        0,
        {"keys": 0, "rows": 0, "failed": 0, "passed": True},
    )


def test_listing_commands(shelflake):
    assert shelflake("clean") == (
        1,
        {"error": "There is no drop of a storefront to clean"},
    )
    assert shelflake("land")[1]["rows"] == 1
    assert shelflake("clean --brand TILO")[1]["rows"] == 1
    assert shelflake("quarantine") == (
        0,
        {"gender_not_list": 1, "price_not_numeric": 1},
    )
    assert shelflake("stream --job fault-counts") == (0, {"rows": 1})


def test_commands_read_files_from_lake_directory(shelflake, tmp_path):
    key = "raw/2025/04/01/tilo_a.csv"
    (tmp_path / key).parent.mkdir(parents=True)
    (tmp_path / key).write_text("id,price_sale\na,1\n")
    exit_code, report = shelflake(
        f"check-file --brand tilo --key {key} --lake {tmp_path}"
    )
    assert (exit_code, report["rows"], report["violations"]["required_columns"]) == (
        1,
        1,
        9,
    )
    assert (
        shelflake(f"clean-file --brand tilo --key {key} --lake {tmp_path}")[1]["rows"]
        == 1
    )
    exit_code, clean_result = shelflake(
        f"clean-drops --date 2025-04-01 --lake {tmp_path}"
    )
    assert (
        exit_code,
        list(clean_result["drops"].values()),
        list(clean_result["incomplete_files"]),
    ) == (0, [1], [key])
    assert (
        shelflake(f"build-day --year 2025 --month 4 --day 1 --lake {tmp_path}")[1][
            "rows"
        ]
        == 1
    )
    assert (
        shelflake(f"build-day --year 2025 --month 4 --day 9 --lake {tmp_path}")[0] == 1
    )
    assert shelflake(f"gate --lake {tmp_path}") == (0, {"hold": 1})
    assert (
        shelflake(f"build-day --year 2025 --month 4 --day 1 --lake {tmp_path}")[0] == 1
    )


def test_migrates_existing_warehouse(shelflake):
    assert shelflake("import-warehouse --model shelflake.embedders:hash_words")[0] == 0
    assert shelflake("build-all-days")[1]["published"] == ["20250402"]
    assert shelflake("backfill --year 2025")[0] == 2
    assert shelflake("backfill --max-concurrency 2") == (0, {"embedded": 1})
    assert shelflake("refresh-stale") == (0, {"embedded": 1})
    assert shelflake("switch-model")[1]["rows"] == 2
    assert shelflake("merge-vectors") == (0, {"inserted": 1})


def test_query_writes_result_to_new_directory(shelflake, tmp_path):
    output_dir = str(tmp_path / "out")
    assert shelflake(f"query --name listing_spells --output {output_dir}") == (
        0,
        {"rows": 1, "location": output_dir},
    )
