"""Clean and validate records by object key, so each stage reads from the key returned by the previous stage.

Extraction lands a request's records under a ``raw/`` key, and files delivered to the lake use the same prefix.
Cleaning writes its output under the matching ``clean/`` key, which the quality checks then read.
"""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, regexp_replace

from shelflake.errors import InvalidRequestError, NoInputError
from shelflake.lakehouse import Lakehouse
from shelflake.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_and_count
from shelflake.operators.extraction import get_latest_per_object_key
from shelflake.operators.quality import check_files, explode_checks
from shelflake.operators.targets import CrawlConfig
from shelflake.plans.cleaning import Cleaning, clean_drops
from shelflake.plans.extraction import (
    REQUEST_COLUMNS,
    find_listings_by_key,
    serve_requests,
)
from shelflake.profiles import resolve_brand, get_active_profiles, with_profile
from shelflake.scaling import collect_distinct_days, broadcast_join_if_small
from shelflake.schema import DROP_KEY, STANDARD_HEADER
from shelflake.sources.keyed_table import KeyedTable
from shelflake.sources.lake import (
    RAW_PREFIX,
    build_day_prefix,
    matches_object_key,
    extract_key_date,
    read_lines,
)
from shelflake.sources.lake_folder import read_lake_file
from shelflake.sources.zones import (
    cast_fields_to_string,
    from_file_layout,
    read_csv_drop,
    to_file_layout,
)
from shelflake.workspace import materialize

CLEAN_PREFIX = "clean/"

_FILE_KEY = (*DROP_KEY, "object_key")
_KEY_DATE_PATTERN = re.compile(
    rf"(?:^|/){RAW_PREFIX}([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/"
)


@dataclass(frozen=True)
class CleanedFile:
    """A cleaned file's output ``key``, its number of ``rows``, and the cleaning result for its ``drop``."""

    key: str
    rows: int
    drop: Cleaning


def run_requests(
    house: Lakehouse,
    config: CrawlConfig,
    responses: DataFrame,
    requests: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Extract, clean and validate a batch of requests. Return counts, ``checks`` and ``passed`` per landed key."""
    landed = get_latest_per_object_key(
        serve_requests(house, config, responses, requests)
    )
    cleaned = clean_by_object_key(house, config.storefronts, landed, rules)
    checked = check_by_object_key(
        house, config.storefronts, cleaned.withColumn("object_key", col("cleaned_key"))
    )
    check_results = checked.select(
        col("object_key").alias("cleaned_key"), "checks", col("overall").alias("passed")
    )
    return materialize(cleaned.join(check_results, "cleaned_key"))


def clean_by_object_key(
    house: Lakehouse,
    storefronts: DataFrame,
    keys: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean the landed records of each ``brand`` and ``object_key`` independently.

    Returns the ``cleaned_key`` and the ``extracted`` and ``cleaned`` record counts for each key.
    """
    return _clean_each_file(
        house, storefronts, find_records(house.requested, keys), rules
    )


def check_by_object_key(
    house: Lakehouse, storefronts: DataFrame, keys: DataFrame
) -> DataFrame:
    """Run the brand's check suite on the cleaned records of each ``object_key``.

    Returns ``checks``, ``row_count`` and ``overall`` for each key.
    """
    records = cast_fields_to_string(find_records(house.cleaned_files, keys))
    layout_columns = {
        "header": lit(list(STANDARD_HEADER)),
        "record_no": col("record_order").isNotNull().cast("int"),
    }
    return check_files(with_profile(records.withColumns(layout_columns), storefronts))


def find_records(table: KeyedTable, keys: DataFrame) -> DataFrame:
    """Look up the records for each ``brand`` and ``object_key``. Raise ``NoInputError`` if any key has none."""
    keys = materialize(
        keys.withColumn("snapshot_date", extract_key_date(col("object_key")))
        .select(*_FILE_KEY)
        .distinct()
    )
    stored = from_file_layout(
        table.read(_build_partition_filter(keys)), REQUEST_COLUMNS
    )
    records = materialize(broadcast_join_if_small(stored, keys, _FILE_KEY))
    if missing := keys.join(
        records.select(*_FILE_KEY).distinct(), list(_FILE_KEY), "left_anti"
    ).first():
        raise NoInputError(
            f"There are no records of {missing.brand} under the key {missing.object_key}"
        )
    return records


def clean_file(
    house: Lakehouse,
    storefronts: DataFrame,
    brand: str,
    key: str,
    day: date | None = None,
    lake_root: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> CleanedFile:
    """Clean the records landed under ``key``, falling back to a CSV file under ``lake_root``.

    Also overwrites the brand's drop in the clean zone, using all records landed for that day or, for a CSV, only that
    file. ``key`` may be an object key or a full path. ``day`` is required only if the key has no date.
    """
    brand = resolve_brand(storefronts, brand)
    key = _strip_lakehouse_prefix(house, key)
    if not find_listings_by_key(house, key).isEmpty():
        listings = find_records(
            house.requested, _create_single_key_df(house, brand, key)
        )
        day_listings = from_file_layout(
            house.requested.read(col("snapshot_date") == _parse_key_date(key))
        )
    else:
        day = day or _parse_key_date(key)
        metadata = {
            "brand": brand,
            "snapshot_date": day,
            "object_key": build_day_prefix(day) + _KEY_DATE_PATTERN.split(key)[-1],
        }
        metadata_columns = {name: lit(value) for name, value in metadata.items()} | {
            "request_id": lit(None).cast("long")
        }
        listings = day_listings = read_csv_drop(
            house.spark, key, lake_root or house.root
        ).withColumns(metadata_columns)
    report = _clean_each_file(
        house, storefronts.filter(col("brand") == brand), listings, rules
    ).first()
    drop_result = clean_drops(house, storefronts, day_listings, brand, rules=rules)
    return CleanedFile(report.cleaned_key, report.cleaned, drop_result)


def check_file(
    house: Lakehouse,
    storefronts: DataFrame,
    brand: str,
    key: str,
    lake_root: str | None = None,
) -> DataFrame:
    """Run the brand's check suite on the cleaned records for ``key``, falling back to a file under ``lake_root``."""
    brand = resolve_brand(storefronts, brand)
    key = _strip_lakehouse_prefix(house, key)
    if not house.cleaned_files.read(matches_object_key(key)).isEmpty():
        return explode_checks(
            check_by_object_key(
                house, storefronts, _create_single_key_df(house, brand, key)
            ),
            "object_key",
        )
    key_columns = {
        "brand": lit(brand),
        "snapshot_date": extract_key_date(col("object_key")),
    }
    file = with_profile(
        read_lake_file(house.spark, key, lake_root or house.root).withColumns(
            key_columns
        ),
        storefronts,
    )
    return explode_checks(check_files(read_lines(file)), "object_key")


def _clean_each_file(
    house: Lakehouse, storefronts: DataFrame, listings: DataFrame, rules: CleaningRules
) -> DataFrame:
    listings = with_profile(listings, storefronts)
    outcomes = materialize(
        clean_and_count(
            listings, rules, get_active_profiles(storefronts), within=REQUEST_COLUMNS
        )
    )
    cleaned_key = regexp_replace("object_key", f"^{RAW_PREFIX}", CLEAN_PREFIX)
    report = outcomes.groupBy(*DROP_KEY, *REQUEST_COLUMNS).agg(
        F.sum("listings").alias("extracted"),
        count_if(col("reason").isNull()).alias("cleaned"),
    )
    # For keys with no valid records, upsert a tombstone row (null record_order) to replace their previous records.
    tombstones = report.filter(col("cleaned") == 0).select(*DROP_KEY, *REQUEST_COLUMNS)
    rows = outcomes.filter(col("reason").isNull()).unionByName(
        tombstones, allowMissingColumns=True
    )
    house.cleaned_files.upsert(
        to_file_layout(rows.withColumn("object_key", cleaned_key), REQUEST_COLUMNS)
    )
    return report.withColumn("cleaned_key", cleaned_key)


def _strip_lakehouse_prefix(house: Lakehouse, key: str | None) -> str:
    if not key:
        raise InvalidRequestError("A key is required")
    return key.removeprefix(house.path(""))


def _parse_key_date(key: str) -> date:
    try:
        return date(*map(int, _KEY_DATE_PATTERN.findall(key)[0]))
    except (IndexError, ValueError) as error:
        raise InvalidRequestError(
            f"The key {key!r} has no date, so a day is required"
        ) from error


def _create_single_key_df(house: Lakehouse, brand: str, key: str) -> DataFrame:
    return house.spark.range(1).select(
        lit(brand).alias("brand"), lit(key).alias("object_key")
    )


def _build_partition_filter(keys: DataFrame) -> Column:
    return col("snapshot_date").isin(
        collect_distinct_days(keys.dropna(), "snapshot_date")
    )
