import json
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from shelflake.errors import NoInputError
from shelflake.operators.cleaning import CleaningRules, clean_listings
from shelflake.operators.extraction import (
    extract_records,
    get_latest_attempts,
    get_requested_records,
    prune_retries,
)
from shelflake.operators.targets import (
    CrawlConfig,
    get_crawl_days,
    cross_join_crawl_days,
    build_selected_targets,
)
from shelflake.plans import daily_run
from shelflake.plans.by_key import check_file, run_requests
from shelflake.plans.daily_run import run_daily_pipeline
from shelflake.plans.extraction import (
    extract_catalog,
    parse_final_pages,
    find_listings_by_key,
    parse_required_pages,
    get_pending_fetches,
    serve_requests,
)
from shelflake.queries import crawl
from shelflake.session import using_settings
from shelflake.sources.tables import Tables
from shelflake.sources.zones import CsvZone
from tests.odd_rows import generate_edge_case_tables
from tests.small_crawl import (
    CATEGORIES,
    PAGES,
    SIZE_FACETS,
    TILE_DETAIL,
    make_response_rows,
)
from tests.support import (
    DAY,
    STOREFRONTS,
    assert_same_rows,
    executed_plans,
    listing,
    listings,
    get_shuffle_write_bytes,
    table,
    collect_sorted_tuples,
    write_tables,
)

NEXT_DAY = DAY + timedelta(days=1)


@pytest.fixture
def config(spark):
    return CrawlConfig(
        table(spark, "storefronts", STOREFRONTS),
        table(spark, "categories", CATEGORIES),
        table(spark, "size_facets", SIZE_FACETS),
    )


def test_raw_records_include_record_order_and_extra(spark, house, config):
    extract_catalog(house, config, table(spark, "responses", make_response_rows(PAGES)))
    raw_rows = collect_sorted_tuples(
        house.raw.read(), "record_order", "row_brand", "id", "gender", "extra"
    )
    feed_extra = {
        "category": "men",
        "sizes": ["9 US"],
        "best_seller": True,
        "out_of_stock": False,
    }
    assert [(*row[:-1], json.loads(row[-1])) for row in raw_rows] == [
        ([1, 1], "tilo", "t1", '["male"]', {"category": "road", "sizes": ["9"]}),
        ([2, 1, 1], "fedo", "f1", '["male"]', feed_extra),
        ([3, 1, 1], "grido", "g1", '["male"]', {"category_path": "/court"}),
        ([3, 2, 1], "grido", "g2", '["male"]', {"category_path": "/court"}),
    ]


def test_empty_extraction_is_reported_and_writes_nothing(spark, house, config):
    extraction = extract_catalog(
        house,
        config,
        table(spark, "responses", make_response_rows(PAGES, status=500)),
        ["tile"],
    )
    assert collect_sorted_tuples(extraction.drops, "brand", "rows_in") == [("tilo", 0)]
    assert extraction.written.rows == 0
    assert not Path(house.root).exists()


def test_blocked_brand_does_not_affect_others_and_rerun_adds_no_duplicates(
    spark, house, config
):
    unblocked_pages = {key: body for key, body in PAGES.items() if key[0] != "fedo"}
    responses_df = table(
        spark,
        "responses",
        make_response_rows(PAGES) + make_response_rows(unblocked_pages, NEXT_DAY),
    )

    assert run_daily_pipeline(house, config, responses_df, NEXT_DAY).written.rows == 3
    assert collect_sorted_tuples(
        house.drop_reports.read(),
        "snapshot_date",
        "brand",
        "status",
        "rows_in",
        "rows_cleaned",
    ) == [
        (NEXT_DAY, "fedo", "empty", 0, 0),
        (NEXT_DAY, "grido", "passed", 2, 2),
        (NEXT_DAY, "tilo", "passed", 1, 1),
    ]

    run_daily_pipeline(house, config, responses_df)
    assert (
        house.raw.read().count(),
        house.clean.read().count(),
        house.drop_reports.read().count(),
    ) == (7, 7, 6)


def test_rerun_recovers_from_failed_clean_zone_write(spark, house, config, monkeypatch):
    responses_df = table(spark, "responses", make_response_rows(PAGES))
    original_write = CsvZone.write

    def fail_on_clean_zone(zone, listings, replacing=None):
        if zone == house.clean:
            raise OSError("made-up outage")
        return original_write(zone, listings, replacing)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CsvZone, "write", fail_on_clean_zone)
        run_daily_pipeline(house, config, responses_df)
    run_daily_pipeline(house, config, responses_df)
    assert (
        house.raw.read().count(),
        house.clean.read().count(),
        house.drop_reports.read().count(),
    ) == (4, 4, 3)


def test_drop_emptied_by_cleaning_is_reported_and_old_records_are_deleted(
    spark, house, config
):
    responses_df = table(spark, "responses", make_response_rows(PAGES))
    house.clean.write(listings(spark, [listing(1, "fedo", id="earlier")]))
    result = run_daily_pipeline(
        house, config, responses_df, rules=CleaningRules(excluded_keywords=("sprint",))
    )
    assert ("fedo", "empty", 1, 0) in collect_sorted_tuples(
        result.report, "brand", "status", "rows_in", "rows_cleaned"
    )
    assert collect_sorted_tuples(house.clean.read(), "id") == [
        ("g1",),
        ("g2",),
        ("t1",),
    ]


def test_report_lists_failed_check(spark, tmp_path, monkeypatch):
    def clean_and_corrupt_extra(*args):
        # Inject a fault, since correct cleaning never produces a record that fails validation.
        return clean_listings(*args).withColumn(
            "extra", expr("if(id = 'g1', '{bad', extra)")
        )

    monkeypatch.setattr(daily_run, "clean_listings", clean_and_corrupt_extra)
    config = {
        "storefronts": STOREFRONTS,
        "categories": CATEGORIES,
        "size_facets": SIZE_FACETS,
    }
    report_df = crawl.daily_run_report(
        spark, write_tables(tmp_path, responses=make_response_rows(PAGES), **config)
    )
    assert collect_sorted_tuples(report_df, "brand", "status", "failed_checks") == [
        ("fedo", "passed", ""),
        ("grido", "failed", "extra_valid_json"),
        ("tilo", "passed", ""),
    ]


def test_rerun_overwrites_only_its_own_keys_even_when_empty(spark, house, config):
    request_ids = count()

    def run_for_categories(*categories, rules=CleaningRules()):
        rows = [
            {
                "request_id": next(request_ids),
                "run_date": DAY,
                "brand": "fedo",
                "category": name,
            }
            for name in categories
        ]
        inputs = table(spark, "responses", make_response_rows(PAGES)), table(
            spark, "extract_requests", rows
        )
        return collect_sorted_tuples(
            run_requests(house, config, *inputs, rules),
            "cleaned_key",
            "extracted",
            "cleaned",
            "passed",
        )

    all_key, men_key = (
        f"clean/2025/05/12/fedo_{name}_extracted.csv" for name in ("all", "men")
    )
    assert run_for_categories("all", "men", "unknown") == [
        (all_key, 1, 1, True),
        (men_key, 1, 1, True),
    ]
    assert run_for_categories(
        "men", rules=CleaningRules(excluded_keywords=("sprint",))
    ) == [(men_key, 1, 0, True)]
    assert collect_sorted_tuples(
        house.cleaned_files.read().filter("id IS NOT NULL"), "object_key"
    ) == [(all_key,)]
    with pytest.raises(NoInputError):
        check_file(house, config.storefronts, "tilo", all_key)


def test_latest_successful_request_determines_object_contents(spark, house, config):
    def serve(*requests):
        fields = ("request_id", "brand", "category", "max_pages")
        rows = [{"run_date": DAY, **dict(zip(fields, request))} for request in requests]
        responses_df = table(spark, "responses", make_response_rows(PAGES))
        serve_requests(
            house, config, responses_df, table(spark, "extract_requests", rows)
        )

    def read_stored_rows(category):
        return collect_sorted_tuples(
            find_listings_by_key(
                house, f"raw/2025/05/12/grido_{category}_extracted.csv"
            ),
            "request_id",
            "id",
        )

    serve((1, "grido", "/gone"), (2, "nobody", "all"))
    assert not Path(house.root).exists()

    serve((5, "grido", "all"), (6, "GRIDO", "all", "1"), (7, "grido", "all", "two"))
    assert read_stored_rows("all") == [(6, "g1")]

    serve((3, "grido", "all"), (8, "grido", "/court"))
    assert read_stored_rows("all") == [(6, "g1")]
    assert read_stored_rows("/court") == [(8, "g1"), (8, "g2")]


def test_draining_frontier_completes_crawl(spark, config):
    fetched = {}
    for _ in range(5):
        pending = collect_sorted_tuples(
            get_pending_fetches(
                config, table(spark, "responses", make_response_rows(fetched)), DAY
            ),
            "brand",
            "url",
        )
        if not pending:
            break
        fetched |= {key: PAGES[key] for key in pending}
    assert not pending
    assert fetched == PAGES


def test_retry_storm_does_not_change_extracted_records(spark, house, config):
    responses_df = table(spark, "responses", make_response_rows(PAGES))
    earlier_ids = explode(sequence(lit(-500), lit(-1)))
    retries_df = responses_df.withColumns({"response_id": earlier_ids, "body": lit("")})
    expected_df = extract_catalog(house, config, responses_df).records
    with executed_plans(spark) as plans:
        actual_df = extract_catalog(
            house, config, responses_df.union(retries_df).repartition(5)
        ).records
    assert_same_rows(actual_df, expected_df)
    assert any("last_id" in plan for plan in plans)


@pytest.mark.parametrize(
    ("max_pages", "left"), [(len(PAGES), len(PAGES)), (1, 2 * len(PAGES) - 1)]
)
def test_prune_retries_deduplicates_most_retried_pages(spark, max_pages, left):
    retry_rows = [
        row
        for response_id in range(100, 150)
        for row in make_response_rows(
            {TILE_DETAIL: ""}, status=503, first_id=response_id
        )
    ]
    responses_df = table(
        spark,
        "responses",
        make_response_rows(PAGES) + make_response_rows(PAGES, first_id=20) + retry_rows,
    )
    pruned_df = prune_retries(responses_df, max_pages)
    assert pruned_df.count() == left
    assert_same_rows(get_latest_attempts(pruned_df), get_latest_attempts(responses_df))


@pytest.mark.parametrize(
    ("max_bytes", "also_parsed"), [(1 << 25, ["fedo"]), (10, ["fedo", "grido", "tilo"])]
)
def test_single_category_request_parses_only_required_pages(
    spark, config, monkeypatch, max_bytes, also_parsed
):
    monkeypatch.setattr("shelflake.scaling.MAX_BROADCAST_BYTES", max_bytes)
    selections = [
        ("tilo", DAY, "/road"),
        ("grido", DAY, "/court"),
        ("fedo", DAY, "all"),
    ]
    unrelated_pages = {
        (brand, "https://other.example"): "" for brand, _, _ in selections
    }
    targets_df = build_selected_targets(
        config,
        spark.createDataFrame(
            selections, "brand string, crawl_date date, selector string"
        ),
    )
    pages_df = parse_required_pages(
        table(spark, "responses", make_response_rows(PAGES | unrelated_pages)),
        config,
        targets_df,
    )
    assert collect_sorted_tuples(pages_df, "brand", "url") == sorted(
        [*PAGES, *(key for key in unrelated_pages if key[0] in also_parsed)]
    )


@pytest.mark.parametrize("is_odd", [False, True])
def test_parsing_required_pages_yields_same_records_as_full_parse(
    spark, tmp_path, data_root, is_odd
):
    tables = Tables(
        spark,
        (
            write_tables(tmp_path, **generate_edge_case_tables(seed=1))
            if is_odd
            else str(data_root / "sf0.01")
        ),
    )
    config = CrawlConfig.read(tables)
    responses_df = tables.read("responses")
    selections_df = cross_join_crawl_days(
        config.categories.selectExpr("brand", "category AS selector"),
        get_crawl_days(responses_df),
    )
    targets_df = build_selected_targets(config, selections_df)
    actual_df, expected_df = (
        extract_records(targets_df, config.size_facets, pages_df)
        for pages_df in (
            parse_required_pages(responses_df, config, targets_df),
            parse_final_pages(responses_df, config),
        )
    )
    assert not expected_df.isEmpty()
    assert_same_rows(actual_df, expected_df)


def match_requests(spark, requests, records):
    selection_schema = "brand string, crawl_date date, selector string"
    requests = spark.createDataFrame(
        requests, f"request_id int, {selection_schema}, page_cap bigint"
    )
    records = spark.createDataFrame(
        records, f"id string, {selection_schema}, page_no int"
    )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return collect_sorted_tuples(
            get_requested_records(requests.coalesce(1), records), "request_id", "id"
        )


def test_request_join_does_not_shuffle_full_brand_records(spark):
    shuffle_bytes = []
    for num_records in (1, 2_000):
        records = [(f"p{i}", "tilo", DAY, "all", None) for i in range(num_records)]
        bytes_before = get_shuffle_write_bytes(spark)
        assert (
            len(match_requests(spark, [(1, "tilo", DAY, "all", None)], records))
            == num_records
        )
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert shuffle_bytes[1] == shuffle_bytes[0]


def test_request_join_is_null_safe_keeps_duplicates_and_applies_page_cap(spark):
    selections = [("grido", DAY, selector) for selector in ("all", "/court", "", None)]
    selections += [("grido", None, "all"), (None, DAY, "all")]
    requests = [
        (request_id, *selection, 1) for request_id, selection in enumerate(selections)
    ]
    cards = [("a", 1), ("a", 1), (None, 1), ("b", 2)]
    records = [
        (product_id, *selection, page_no)
        for selection in selections
        for product_id, page_no in cards
    ]

    capped = [
        (request_id, product_id)
        for request_id in range(len(selections))
        for product_id in (None, "a", "a")
    ]
    uncapped = [(9, product_id) for product_id in (None, "a", "a", "b")]
    assert (
        match_requests(spark, [*requests, (9, *selections[0], None)], records)
        == capped + uncapped
    )
    assert match_requests(spark, [], records) == []
