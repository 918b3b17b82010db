"""Data quality check suites for each profile. All files and suites are evaluated in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    when,
)

from shelflake.functions.audiences import is_list_literal
from shelflake.functions.extra import has_category_and_sizes, unpack_extra
from shelflake.functions.json_text import is_json
from shelflake.functions.prices import to_price
from shelflake.functions.sizes import all_sizes_allowed
from shelflake.functions.text import is_non_empty, get_matching_names
from shelflake.profiles import FEED, GRID, PROFILES, TILE, when_profile, is_profile
from shelflake.schema import DROP_KEY, PRICE_FIELDS, STANDARD_HEADER
from shelflake.sources.lake import has_records, parse_header
from shelflake.sources.zones import cast_fields_to_string

CHECKS_TYPE = "array<struct<check_name: string, violations: bigint, passed: boolean>>"

# The three excluded columns are optional because cleaning can fill them in.
REQUIRED_COLUMNS = [
    name for name in STANDARD_HEADER if name not in ("subTitle", "brand", "extra")
]


def count_missing_columns(*columns: str) -> Column:
    """Count how many of ``columns`` are missing from the header."""
    return size(array_except(lit(list(columns)), "header"))


def count_violations(is_violation: Column, *required_columns: str) -> Column:
    """Count violations. Return null, which fails the check, if the header lacks any of ``required_columns``."""
    return when(count_missing_columns(*required_columns) == 0, count_if(is_violation))


def count_duplicates(is_record: Column, column: str) -> Column:
    """Count duplicate values of ``column``, excluding first occurrences and treating nulls as equal."""
    distinct_count = count_distinct(when(is_record, struct(column)))
    return count_violations(is_record, column) - distinct_count


def tile_suite(is_record: Column) -> dict[str, Column]:
    extra = col("extra")
    invalid_sale, invalid_original = (
        col(name).isNotNull() & col(f"{name}_number").isNull() for name in PRICE_FIELDS
    )
    is_valid_extra = has_category_and_sizes(extra) & all_sizes_allowed(
        unpack_extra(extra)["sizes"]
    )
    return {
        "required_columns": count_missing_columns(*STANDARD_HEADER),
        "prices_numeric": count_violations(
            is_record & (invalid_sale | invalid_original), *PRICE_FIELDS
        ),
        "no_missing_ids": count_violations(is_record & col("id").isNull(), "id"),
        "gender_is_list": count_violations(
            is_record & ~is_list_literal(col("gender")), "gender"
        ),
        "extra_valid_json": count_violations(
            is_record & extra.isNotNull() & ~is_valid_extra, "extra"
        ),
    }


def feed_suite(is_record: Column) -> dict[str, Column]:
    extra = col("extra")
    return {
        "required_columns": count_missing_columns(*STANDARD_HEADER),
        "prices_ok": count_violations(
            is_record & (_has_missing_price() | _has_negative_price()), *PRICE_FIELDS
        ),
        "gender_is_list": count_violations(
            is_record & ~is_list_literal(col("gender")), "gender"
        ),
        "extra_valid": count_violations(
            is_record & extra.isNotNull() & ~has_category_and_sizes(extra), "extra"
        ),
    }


def grid_suite(is_record: Column) -> dict[str, Column]:
    extra = col("extra")
    return {
        "subtitle_and_extra": count_missing_columns("subTitle", "extra"),
        "price_nulls": count_violations(
            is_record & _has_missing_price(), *PRICE_FIELDS
        ),
        "price_non_negative": count_violations(
            is_record & _has_negative_price(), *PRICE_FIELDS
        ),
        "gender_list": count_violations(
            is_record & ~is_list_literal(col("gender")), "gender"
        ),
        "extra_valid_json": count_violations(
            is_record & extra.isNotNull() & ~is_json(extra), "extra"
        ),
        "duplicate_ids": count_duplicates(is_record, "id"),
    }


# Each suite maps check names to aggregate expressions that count violations among rows matching ``is_record``.
CHECK_SUITES = {TILE: tile_suite, FEED: feed_suite, GRID: grid_suite}


def check_files(lines: DataFrame, profiles: Sequence[str] = PROFILES) -> DataFrame:
    """Validate CSV lines by ``profile``, returning one row per file with ``checks``, ``row_count`` and ``overall``.

    Every check runs even if another fails. ``checks`` and ``overall`` are null for files outside ``profiles``.
    """
    return _run_suites(lines, ["object_key", *DROP_KEY], profiles)


def check_drops(records: DataFrame) -> DataFrame:
    """Validate each drop of cleaned records as if it had been written to a file."""
    lines = cast_fields_to_string(records).withColumns(
        {"header": lit(list(STANDARD_HEADER)), "record_no": lit(1)}
    )
    return _run_suites(lines, DROP_KEY, PROFILES)


def check_required_columns(files: DataFrame) -> DataFrame:
    """Count the files per drop that have records but lack a required column, reported in ``earlier_checks``."""
    has_missing_column = (
        size(array_except(lit(REQUIRED_COLUMNS), parse_header(col("body")))) > 0
    )
    violations = count_distinct(
        when(has_missing_column & has_records(col("body")), col("object_key"))
    )
    check = array(struct(lit("essential_columns"), violations, violations == 0)).cast(
        CHECKS_TYPE
    )
    return files.groupBy(*DROP_KEY).agg(check.alias("earlier_checks"))


def explode_checks(reports: DataFrame, *keys: str) -> DataFrame:
    return reports.select(*keys, inline("checks"), "row_count", "overall")


def compute_gate_decisions(file_reports: DataFrame) -> DataFrame:
    """Compute the quality gate decision per drop. A failed file blocks only its own brand for that day."""
    drops = file_reports.groupBy("snapshot_date", "brand").agg(
        count("*").alias("files"),
        F.sum("row_count").alias("records"),
        F.sum((~col("overall")).cast("int")).alias("failed_files"),
    )
    failed = col("failed_files")
    return drops.withColumn(
        "decision",
        when(failed == 0, "release").when(failed > 0, "hold").otherwise("unchecked"),
    )


def build_listing_error_conditions() -> dict[str, Column]:
    """Return the row-level error conditions for raw listings of any brand. No condition evaluates to null."""
    sale = to_price(col("price_sale"))
    original = to_price(col("price_original"))
    extra = col("extra")
    return {
        "missing_id": ~is_non_empty(col("id")),
        "price_not_numeric": sale.isNull() | original.isNull(),
        "price_negative": least(sale, original, lit(0.0)) < 0,
        "gender_not_list": ~is_list_literal(col("gender")),
        "extra_not_json": is_non_empty(extra) & ~is_json(extra),
    }


def with_error_reasons(listings: DataFrame) -> DataFrame:
    """Add a ``reasons`` array of each listing's validation errors, empty for valid listings."""
    return listings.withColumn(
        "reasons", get_matching_names(build_listing_error_conditions())
    )


def fault_counts(listings: DataFrame) -> DataFrame:
    """Count invalid listings per drop and error category. Also supports streaming DataFrames."""
    conditions = build_listing_error_conditions()
    error_categories = {
        "missing_id": conditions["missing_id"],
        "bad_price": conditions["price_not_numeric"] | conditions["price_negative"],
        "bad_gender": conditions["gender_not_list"],
        "bad_extra": conditions["extra_not_json"],
    }
    counts = listings.groupBy(*DROP_KEY).agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in error_categories.items()
        ),
    )
    return counts.withColumn("passed", greatest(*error_categories) == 0)


def _has_missing_price() -> Column:
    return col("price_sale_number").isNull() | col("price_original_number").isNull()


def _has_negative_price() -> Column:
    return least("price_sale_number", "price_original_number") < 0


def _run_suites(
    lines: DataFrame, keys: Sequence[str], profiles: Sequence[str]
) -> DataFrame:
    is_record = col("record_no") > 0

    def build_check_results(profile: str) -> Column:
        suite = CHECK_SUITES[profile](is_profile(profile) & is_record)
        checks = [
            struct(lit(name), violations, violations.eqNullSafe(0))
            for name, violations in suite.items()
        ]
        return array(*checks).cast(CHECKS_TYPE)

    checks = when_profile(
        **{profile: build_check_results(profile) for profile in profiles}
    )
    reports = (
        lines.withColumns(
            {f"{name}_number": to_price(col(name)) for name in PRICE_FIELDS}
        )
        .groupBy(*keys, "profile", "header")
        .agg(checks.alias("checks"), count_if(is_record).alias("row_count"))
    )
    return reports.withColumn("overall", array_min("checks.passed")).drop("header")
