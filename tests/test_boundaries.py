"""Boundary tests for both sides of each threshold, with hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from shelflake.operators import availability, history, listing_audit, pricing
from shelflake.operators.embedding import select_next_batch
from shelflake.operators.embedding_audit import find_invalid_vectors
from shelflake.operators.lake_audit import add_retention_status
from shelflake.queries import crawl
from tests.small_crawl import CATEGORIES, PAGES, SIZE_FACETS, make_response_rows
from tests.support import (
    DAY,
    STOREFRONTS,
    make_fact_row,
    listing,
    listings,
    table,
    collect_sorted_tuples,
    write_tables,
)


def april_date(day):
    return date(2025, 4, day)


@pytest.fixture
def fact(spark):
    return lambda *rows: table(spark, "fact_products", rows)


def test_accepted_http_statuses_depend_on_profile(spark, tmp_path):
    statuses = (200, 201, 399, 400, None)
    responses = [
        response
        for day_offset, status in enumerate(statuses)
        for response in make_response_rows(
            PAGES, DAY + timedelta(days=day_offset), status, first_id=100 * day_offset
        )
    ]
    config = {
        "storefronts": STOREFRONTS,
        "categories": CATEGORIES,
        "size_facets": SIZE_FACETS,
    }
    folder = write_tables(tmp_path, responses=responses, **config)

    extracted = set(
        collect_sorted_tuples(
            crawl.daily_brand_run(spark, folder), "brand", "crawl_date"
        )
    )
    accepted_statuses = {"grido": [200], "tilo": [200, 201, 399], "fedo": statuses}
    assert {(brand, statuses[(day - DAY).days]) for brand, day in extracted} == {
        (brand, status)
        for brand in accepted_statuses
        for status in accepted_statuses[brand]
    }
    assert collect_sorted_tuples(
        crawl.tile_card_links(spark, folder), "response_id"
    ) == [(0,), (100,), (200,)]


def test_price_low_lookback_window_is_14_days(fact):
    rows = [
        make_fact_row(day, product_id, price_sale=price)
        for product_id, last_day in (("remembered", 15), ("forgotten", 16))
        for day, price in ((1, 5.0), (2, 10.0), (3, 0.0), (last_day, 8.0))
    ]
    assert collect_sorted_tuples(
        pricing.find_new_price_lows(fact(*rows)),
        "id",
        "prior_low",
        "prior_days",
        "drop_rate",
    ) == [("forgotten", 10.0, 1, 0.2)]


def test_price_index_ignores_products_missing_from_previous_snapshot(fact):
    prices = {
        1: {"a": 10.0, "b": 10.0, "away": 1.0},
        2: {"a": 40.0, "b": 10.0, "new": 999.0},
        5: {"away": 7.0},
    }
    rows = [
        make_fact_row(day, product_id, price_sale=price)
        for day in prices
        for product_id, price in prices[day].items()
    ]
    assert collect_sorted_tuples(
        pricing.compute_brand_price_index(fact(*rows)), "dwid", "matched", "price_index"
    ) == [
        ("20250401", 0, 100),
        ("20250402", 2, pytest.approx(200)),
        ("20250405", 0, pytest.approx(200)),
    ]


def test_missing_snapshot_does_not_count_as_delisting(fact):
    rows = [
        *(make_fact_row(day, "a") for day in (1, 4, 6)),
        make_fact_row(5, "b"),
        make_fact_row(2, "a", "other"),
    ]
    spells_df = history.listing_spells(fact(*rows)).filter(
        "brand = 'tilo' AND id = 'a'"
    )
    assert collect_sorted_tuples(
        spells_df, "spell_no", "start_date", "end_date", "gone_on"
    ) == [
        (1, april_date(1), april_date(4), april_date(5)),
        (2, april_date(6), april_date(6), None),
    ]


def test_malformed_extra_json_does_not_count_as_stockout(fact):
    extra_by_day = {
        1: '{"sizes": [7, "8"]}',
        2: "{bad",
        3: '{"sizes": []}',
        6: '{"sizes": ["7"]}',
    }
    stockouts_df = availability.find_size_stockouts(
        fact(
            *(
                make_fact_row(day, "a", extra=extra)
                for day, extra in extra_by_day.items()
            )
        )
    )
    assert collect_sorted_tuples(stockouts_df, "size_label", "out_on", "days_out") == [
        ("7", april_date(3), 3),
        ("8", april_date(3), None),
    ]


def test_drop_is_low_volume_below_half_of_prior_week_median(spark):
    product_counts = {0: 8, 1: 4, 2: 2, 3: 2, 7: 1, 10: 1}
    rows = [
        listing(0, id=str(i), snapshot_date=DAY + timedelta(days=day_offset))
        for day_offset, count in product_counts.items()
        for i in range(count)
    ]
    results = collect_sorted_tuples(
        listing_audit.detect_low_volume_drops(listings(spark, rows)),
        "snapshot_date",
        "baseline",
        "state",
    )
    assert [row[1:] for row in results[2:]] == [
        (None, "no_baseline"),
        (4.0, "normal"),
        (3.0, "thin"),
        (None, "no_baseline"),
    ]


def test_object_expires_on_day_30(spark):
    midnight = datetime(2025, 4, 17, tzinfo=UTC)
    created_at_by_key = {
        "raw/a": midnight - timedelta(microseconds=1),
        "raw/b": midnight,
        "RAW/c": midnight,
    }
    objects_df = table(
        spark,
        "lake_objects",
        [
            {"object_key": key, "created_at": ts}
            for key, ts in created_at_by_key.items()
        ],
    )
    assert dict(
        collect_sorted_tuples(
            add_retention_status(objects_df, date(2025, 5, 16)), "object_key", "state"
        )
    ) == {
        "raw/a": "expired",
        "raw/b": "live",
        "RAW/c": "exempt",
    }


def test_unit_norm_tolerance_is_one_percent(spark, fact):
    vectors = [
        {"id": str(norm), "embedding": [norm] + [0.0] * 63}
        for norm in (0.989, 0.991, 1.009, 1.011)
    ]
    invalid_df = find_invalid_vectors(
        fact(make_fact_row(1, "1.011")), table(spark, "product_embeddings", vectors)
    )
    assert collect_sorted_tuples(invalid_df.filter("problem = 'not_unit'"), "id") == [
        ("0.989",),
        ("1.011",),
    ]
    assert collect_sorted_tuples(invalid_df.filter("problem = 'orphan'"), "id") == [
        ("0.989",),
        ("0.991",),
        ("1.009",),
    ]


def test_next_batch_sorts_null_titles_last(spark, fact):
    rows = [
        make_fact_row(day, "a", title=title)
        for day, title in enumerate([None, "b", "", "b"], 1)
    ]
    batch_df = select_next_batch(
        fact(*rows, make_fact_row(1, "b")),
        table(spark, "product_embeddings", []),
        size=3,
    )
    assert collect_sorted_tuples(batch_df, "batch_pos", "id", "title") == [
        (1, "a", ""),
        (2, "a", "b"),
        (3, "a", None),
    ]
