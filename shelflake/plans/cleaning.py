"""Jobs that clean listings and write them to the clean zone."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, struct, when

from shelflake.lakehouse import Lakehouse
from shelflake.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    summarize_cleaning_outcomes,
    clean_and_count,
)
from shelflake.operators.lake_audit import missing_columns
from shelflake.profiles import (
    is_profile,
    resolve_brand,
    get_active_profiles,
    with_profile,
)
from shelflake.schema import DROP_KEY
from shelflake.sources.formats import WriteResult
from shelflake.sources.lake import filter_objects_by_day, get_raw_csv_files, read_lines
from shelflake.workspace import materialize, stage


@dataclass(frozen=True)
class Cleaning:
    """The cleaned ``records``, the write result (``written``), and a summary of outcomes per drop (``accounts``).

    File-based jobs also report ``incomplete_files`` with their ``missing_columns``.
    """

    records: DataFrame
    written: WriteResult
    accounts: DataFrame
    incomplete_files: DataFrame | None = None


def clean_drops(
    house: Lakehouse,
    storefronts: DataFrame,
    listings: DataFrame,
    brand: str | None = None,
    profile: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> Cleaning:
    """Clean listings using each brand's profile rules, optionally filtered by profile or brand (case-insensitive).

    Every input drop overwrites its previous version, even if all its records are rejected. Brands without a storefront
    are not written. Listings are scanned once, and only for the selected brands.
    """
    if brand is not None:
        storefronts = storefronts.filter(
            col("brand") == resolve_brand(storefronts, brand)
        )
    if profile is not None:
        storefronts = storefronts.filter(is_profile(profile))
    listings = with_profile(
        listings, storefronts, "inner" if brand or profile else "left"
    )
    outcomes = materialize(
        clean_and_count(
            listings, rules, [profile] if profile else get_active_profiles(storefronts)
        )
    )

    records = outcomes.filter(col("reason").isNull()).drop("reason", "listings")
    write_result = house.clean.write(
        records, replacing=outcomes.filter(col("profile").isNotNull())
    )
    return Cleaning(records, write_result, summarize_cleaning_outcomes(outcomes))


def clean_lake(
    house: Lakehouse,
    storefronts: DataFrame,
    objects: DataFrame,
    brand: str | None = None,
    day: date | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> Cleaning:
    """Clean all raw files for each storefront and day together, deduplicating products across files.

    Records are ordered by object key, then by position in the file. Files without ids contribute no records.
    """
    if brand is not None:
        storefronts = storefronts.filter(
            col("brand") == resolve_brand(storefronts, brand)
        )
    files = with_profile(
        get_raw_csv_files(filter_objects_by_day(objects, day)), storefronts
    ).drop("profile")
    lines = stage(read_lines(files), "lines")
    record_order = when(col("record_no") > 0, struct("object_key", "record_no"))
    result = clean_drops(
        house, storefronts, lines.withColumn("record_order", record_order), rules=rules
    )
    header_checks = lines.filter(col("record_no") == 0).select(
        "object_key", *DROP_KEY, missing_columns(col("header"))
    )
    return replace(
        result, incomplete_files=header_checks.filter(size("missing_columns") > 0)
    )
