from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import array_contains, col

from shelflake.errors import InvalidRequestError, NoInputError
from shelflake.operators.cleaning import clean_listings
from shelflake.plans.by_key import check_file, clean_file
from shelflake.plans.cleaning import clean_drops, clean_lake
from shelflake.plans.fact import MAX_OPEN_DAYS
from shelflake.plans.publish import PublishResult, publish_catalog
from shelflake.plans.quality import quarantine_listings
from shelflake.profiles import with_profile
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    DAY,
    NOON,
    STOREFRONTS,
    assert_same_rows,
    executed_plans,
    make_fact_row,
    make_lake_object,
    listing,
    listings,
    collect_rows,
    table,
    collect_sorted_tuples,
)

DESCRIPTIVE_FIELDS = {
    "title": "t",
    "subtitle": "s",
    "url": "u",
    "image": "i",
    "age_group": "adult",
    "extra": "{}",
}


@pytest.fixture
def storefronts(spark):
    return table(spark, "storefronts", STOREFRONTS)


def test_cleaning_applies_profile_specific_rules(spark, storefronts):
    dirty_fields = {
        "id": "a",
        "price_sale": "-5",
        "price_original": "0",
        "gender": "['Male', 'FEMALE']",
        "extra": "{bad",
    }
    rows = [
        listing(1, storefront["brand"], **dirty_fields) for storefront in STOREFRONTS
    ]
    rows += [
        listing(2, storefront["brand"], id="a", image="b.jpg", price_sale="9")
        for storefront in STOREFRONTS
    ]
    cleaned_df = clean_listings(with_profile(listings(spark, rows), storefronts))
    default_extra = '{"category":"","sizes":[]}'
    assert collect_sorted_tuples(
        cleaned_df,
        "profile",
        "title",
        "image",
        "price_sale",
        "price_original",
        "gender",
        "extra",
    ) == [
        ("feed", None, None, 0.0, 0.0, ["unisex"], default_extra),
        ("grid", None, "b.jpg", 0.0, 0.0, ["unisex"], "{bad"),
        ("tile", "", "no_image.png", -5.0, -5.0, ["male", "female"], default_extra),
    ]


def test_cleaning_is_invariant_to_partitioning_and_later_duplicates(spark, storefronts):
    raw_df = with_profile(
        listings(spark, generate_edge_case_tables(seed=2)["raw_listings"]), storefronts
    )
    duplicated_df = (
        raw_df.withColumn("record_order", col("record_order") + 10_000)
        .union(raw_df)
        .repartition(7)
    )
    assert_same_rows(clean_listings(duplicated_df), clean_listings(raw_df))


@pytest.mark.parametrize("brand", ["TILO", "fedo", "Grido"])
@pytest.mark.parametrize("by_full_path", [True, False])
def test_clean_file_accepts_full_path_or_key(
    house, storefronts, tmp_path, brand, by_full_path
):
    body = '\N{BOM}brand,price_sale,id,gender,note\r\nwrong,5,007,male,"x\r\ny"\r\nwrong,6,007,male,\r\n'
    (tmp_path / "drop.csv").write_bytes(body.encode())
    key, root = (
        ((tmp_path / "drop.csv").as_uri(), None)
        if by_full_path
        else ("drop.csv", str(tmp_path))
    )

    result = clean_file(house, storefronts, brand, key, DAY, root)
    assert (result.rows, result.drop.written.location) == (1, house.clean.path)
    assert set(
        collect_sorted_tuples(
            check_file(house, storefronts, brand, result.key), "row_count", "passed"
        )
    ) == {(1, True)}
    assert collect_sorted_tuples(result.drop.accounts, "rows_in", "duplicates") == [
        (2, 1)
    ]
    assert collect_sorted_tuples(
        house.clean.read(), "row_brand", "id", "subtitle", "price_sale", "gender"
    ) == [(brand.lower(), "007", None, "5.0", '["male"]')]


def test_clean_file_deduplicates_raw_zone_file_in_stored_order(
    spark, house, storefronts
):
    house.raw.write(
        listings(
            spark,
            [listing(10, id="a", title="Later"), listing(9, id="a", title="First")],
        )
    )
    (path,) = house.raw.read().inputFiles()
    clean_file(house, storefronts, "tilo", path, DAY)
    assert collect_sorted_tuples(house.clean.read(), "title") == [("First",)]


@pytest.mark.parametrize(
    ("brand", "key", "error"),
    [
        ("nobody", "no_ids.csv", InvalidRequestError),
        ("grido", "no_ids.csv", InvalidRequestError),
        ("grido", "", InvalidRequestError),
        ("grido", "gone.csv", NoInputError),
    ],
)
def test_clean_file_rejects_invalid_requests(
    house, storefronts, tmp_path, brand, key, error
):
    (tmp_path / "no_ids.csv").write_text("title\nx\n")
    with pytest.raises(error):
        clean_file(house, storefronts, brand, key, DAY, str(tmp_path))


def test_cleaning_one_brand_overwrites_only_its_partitions(spark, house, storefronts):
    def create_listings_df(product_id):
        return listings(
            spark,
            [
                listing(1, brand, id=product_id)
                for brand in ("tilo", "fedo", "outsider")
            ],
        )

    clean_drops(house, storefronts, create_listings_df("old"))
    clean_drops(house, storefronts, create_listings_df("new"), brand="Tilo")
    assert collect_sorted_tuples(house.clean.read(), "brand", "id") == [
        ("fedo", "old"),
        ("tilo", "new"),
    ]


def test_rerun_with_no_valid_rows_truncates_only_affected_partition(
    spark, house, storefronts
):
    next_day = DAY + timedelta(days=1)
    rows = [
        listing(1, id="a"),
        listing(2, "fedo", id="b"),
        listing(3, id="c", snapshot_date=next_day),
    ]
    clean_drops(house, storefronts, listings(spark, rows))
    files_before = set(house.clean.read().inputFiles())

    rerun = clean_drops(
        house, storefronts, listings(spark, [listing(4, id=""), listing(5, "grido")])
    )
    assert collect_sorted_tuples(rerun.accounts, "brand", "rows_out") == [
        ("grido", 0),
        ("tilo", 0),
    ]
    assert collect_sorted_tuples(house.clean.read(), "id") == [("b",), ("c",)]
    assert len(files_before & set(house.clean.read().inputFiles())) == 2
    (truncated_file,) = Path(house.clean.folder("tilo", DAY)).glob("*.csv")
    assert truncated_file.read_text().startswith("id,title,")
    assert not Path(house.clean.folder("grido", DAY)).exists()


def test_clean_lake_combines_and_deduplicates_all_files_in_drop(
    spark, house, storefronts
):
    def run_cleaning(contents, **filters):
        objects = [
            make_lake_object(f"raw/2025/05/{key}", body)
            for key, body in contents.items()
        ]
        return clean_lake(
            house, storefronts, table(spark, "lake_objects", objects), **filters
        )

    contents = {
        "12/tilo_women_extracted.csv": "title,id\nLater,both\nHers,w\n",
        "12/tilo_men_extracted.csv": "id,title\nm,His\nboth,First\n",
        "12/tilo_no_ids.csv": "title\nx\n",
        "13/tilo_a.csv": "id,title\nn,Next\n",
    }
    result = run_cleaning(contents)
    assert collect_sorted_tuples(house.clean.read(), "title") == [
        ("First",),
        ("Hers",),
        ("His",),
        ("Next",),
    ]
    assert collect_sorted_tuples(
        result.accounts, "rows_in", "missing_id", "duplicates", "rows_out"
    ) == [(1, 0, 0, 1), (5, 1, 1, 3)]
    assert (
        result.incomplete_files.filter(array_contains("missing_columns", "id")).count()
        == 1
    )

    assert collect_sorted_tuples(
        run_cleaning(dict.fromkeys(contents, ""), brand="TILO", day=DAY).accounts,
        "rows_in",
        "rows_out",
    ) == [(0, 0)]
    assert collect_sorted_tuples(house.clean.read(), "title") == [("Next",)]


def test_invalid_listings_are_quarantined_until_corrected(spark, house):
    valid_fields = {
        "id": "a",
        "price_sale": "1",
        "price_original": "1",
        "gender": "[]",
        "extra": "",
    }
    rows = [
        listing(1, **valid_fields),
        listing(2, **valid_fields | {"id": "", "price_sale": "-1"}),
    ]
    quarantined_df = quarantine_listings(house, listings(spark, rows))
    assert collect_sorted_tuples(quarantined_df, "row_id", "reasons") == [
        (2, ["missing_id", "price_negative"])
    ]
    assert_same_rows(
        house.screened.read().drop("reasons", "area"), listings(spark, rows)
    )

    assert quarantine_listings(
        house, listings(spark, [listing(1, **valid_fields), listing(2, **valid_fields)])
    ).isEmpty()
    assert collect_sorted_tuples(house.screened.read(), "row_id", "area") == [
        (1, "accepted"),
        (2, "accepted"),
    ]


def test_publish_holds_failed_drop_and_is_idempotent(spark, house, storefronts):
    rows = [
        listing(1, id="a"),
        listing(2, id="a"),
        listing(3, "grido", id="b", extra="{bad"),
        listing(4, "grido", id="c"),
        listing(5, "grido", id="a", snapshot_date=DAY + timedelta(days=1)),
        listing(6, "outsider", id="d"),
    ]
    rows = [DESCRIPTIVE_FIELDS | row for row in rows]
    assert publish_catalog(
        house, storefronts, listings(spark, rows), run_time=NOON
    ) == PublishResult(4, 2, 2, 1, {})
    statuses = collect_sorted_tuples(house.drop_reports.read(), "brand", "status")
    assert statuses == [("grido", "failed"), ("grido", "passed"), ("tilo", "passed")]
    fact_rows = collect_rows(house.fact.read())
    embedding_rows = collect_rows(house.embeddings.read())

    assert publish_catalog(house, storefronts, listings(spark, rows)) == PublishResult(
        4, 2, 2, 0, {}
    )
    assert_same_rows(house.fact.read(), fact_rows)
    assert_same_rows(house.embeddings.read(), embedding_rows)


@pytest.mark.parametrize(
    ("days", "is_gathered"), [(2, False), (MAX_OPEN_DAYS + 1, True)]
)
def test_publish_repartitions_cleaned_records_only_for_long_backfills(
    spark, house, storefronts, days, is_gathered
):
    edge_cases = [
        {"id": "a", "subtitle": None},
        {"id": "a"},
        {"id": "b"},
        {"id": ""},
        {"id": None},
    ]
    dated_rows = [
        DESCRIPTIVE_FIELDS | row | {"snapshot_date": DAY + timedelta(days=day)}
        for day in range(days)
        for row in edge_cases
    ]
    rows = [listing(row_id, **row) for row_id, row in enumerate(dated_rows)]
    with executed_plans(spark) as plans:
        result = publish_catalog(house, storefronts, listings(spark, rows * 2))

    assert result == PublishResult(2 * days, 0, 2 * days, 2, {})
    assert (
        collect_sorted_tuples(house.fact.read(), "id", "subtitle")
        == [("a", "")] * days + [("b", "s")] * days
    )
    assert (
        any("Exchange hashpartitioning(year" in plan for plan in plans) == is_gathered
    )
    assert any("Sort [year" in plan for plan in plans) == is_gathered


@pytest.mark.parametrize("another_brand_passes", [True, False])
def test_publish_preserves_existing_rows_of_newly_held_brand(
    spark, house, storefronts, another_brand_passes
):
    def publish(*rows):
        dated_rows = [
            DESCRIPTIVE_FIELDS | row | {"snapshot_date": date(2025, 4, 1)}
            for row in rows
        ]
        return publish_catalog(house, storefronts, listings(spark, dated_rows))

    existing_rows = [
        make_fact_row(1, "old", brand) for brand in ("grido", "outsider", "tilo")
    ]
    house.fact.import_history(table(spark, "fact_products", existing_rows))
    result = publish(
        listing(1, "grido", id="new", extra="{bad"),
        *[listing(2, id="new")] * another_brand_passes,
    )

    expected_tilo_id = "new" if another_brand_passes else "old"
    assert collect_sorted_tuples(house.fact.read(), "brand", "id") == [
        ("grido", "old"),
        ("outsider", "old"),
        ("tilo", expected_tilo_id),
    ]
    assert (result.held, result.loaded) == (1, another_brand_passes)
    assert collect_sorted_tuples(house.day_reports.read(), "overall") == [
        (another_brand_passes,)
    ]


def test_day_with_all_null_column_is_not_published_or_embedded(
    spark, house, storefronts
):
    listings_df = listings(
        spark, [listing(1, id="a", **DESCRIPTIVE_FIELDS | {"title": " ", "url": None})]
    )
    rejected = {"20250512": ["all_null_columns: title,url"]}
    assert publish_catalog(house, storefronts, listings_df) == PublishResult(
        1, 0, 0, 0, rejected
    )
