"""Jobs that build daily partitions of the fact table."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from shelflake.errors import FactValidationError, NoInputError
from shelflake.functions.dates import to_dwid
from shelflake.lakehouse import Lakehouse
from shelflake.operators.fact import CandidateDays, validate_days, to_fact_rows
from shelflake.operators.quality import check_required_columns
from shelflake.parameters import DatePart, build_date_or_today
from shelflake.plans.quality import gate_cleaned_records
from shelflake.profiles import with_profile
from shelflake.scaling import broadcast_join_if_small
from shelflake.schema import DROP_KEY
from shelflake.sources.formats import WriteResult
from shelflake.sources.lake import (
    build_day_prefix,
    filter_objects_by_day,
    get_raw_csv_files,
)
from shelflake.sources.lake_folder import read_lake_folder
from shelflake.workspace import stage

# Without a shuffle, each task writes one file per day. Beyond a month, avoiding small files is worth the shuffle.
MAX_OPEN_DAYS = 31
_ROWS_PER_WRITE_TASK = 500_000


@dataclass(frozen=True)
class FactBuildResult:
    """The dwids of the ``published`` days, and all validation failures of each ``rejected`` day, keyed by dwid."""

    published: list[str]
    rejected: dict[str, list[str]]
    written: WriteResult


def build_fact_partitions(house: Lakehouse, objects: DataFrame) -> FactBuildResult:
    """Build a partition for every day with files in the lake, excluding drops quarantined by ``gate_files``.

    A rejected day's existing partition is left unchanged.
    """
    quarantined = (
        house.gated.read().filter(col("area") == "held").select(*DROP_KEY).distinct()
    )
    return publish_days(
        house,
        CandidateDays.from_lake(
            broadcast_join_if_small(
                get_raw_csv_files(objects), quarantined, DROP_KEY, "left_anti"
            )
        ),
    )


def build_from_clean_zone(
    house: Lakehouse,
    storefronts: DataFrame,
    objects: DataFrame,
    day: date | None = None,
) -> FactBuildResult:
    """Build one day or all days from the storefronts' clean records plus the raw files of all other brands.

    A storefront's drop is quarantined, and its check results stored, if its records fail validation or one of its files
    lacks a required column. Each valid day is rebuilt in full from both sources, so neither overwrites the other.
    """
    cleaned = with_profile(house.clean.read(), storefronts)
    cleaned = stage(
        cleaned.filter(col("snapshot_date") == day) if day else cleaned, "clean-records"
    )
    files = with_profile(
        get_raw_csv_files(filter_objects_by_day(objects, day)), storefronts, "left"
    )
    is_external_brand = col("profile").isNull()

    drops = cleaned.groupBy(*DROP_KEY).agg(count("*").alias("rows_in"))
    drops = drops.join(
        check_required_columns(files.filter(~is_external_brand)), list(DROP_KEY), "full"
    ).fillna(0, ["rows_in"])
    report, valid_records = gate_cleaned_records(house, drops, cleaned)
    days = CandidateDays.from_cleaned(valid_records, report).union(
        CandidateDays.from_lake(files.filter(is_external_brand))
    )
    return publish_days(house, days)


def build_day(
    house: Lakehouse,
    lake: DataFrame | str,
    year: DatePart = None,
    month: DatePart = None,
    day: DatePart = None,
    today: date | None = None,
) -> WriteResult:
    """Build one day's partition from a DataFrame of lake objects or a lake directory.

    Missing date parts default to today's. Raises if the day fails validation or has no input.
    """
    prefix = build_day_prefix(build_date_or_today(year, month, day, today))
    objects = (
        read_lake_folder(house.spark, lake, prefix) if isinstance(lake, str) else lake
    )
    result = build_fact_partitions(
        house, objects.filter(col("object_key").startswith(prefix))
    )
    for dwid, failures in result.rejected.items():
        raise FactValidationError(
            f"Day {dwid} was not published: {'; '.join(failures)}"
        )
    if not result.published:
        raise NoInputError(
            f"There are no CSV files under {prefix}, or the gate holds them all"
        )
    return result.written


def publish_days(
    house: Lakehouse,
    days: CandidateDays,
    replacing: DataFrame | None = None,
    gather: bool = True,
) -> FactBuildResult:
    """Validate the candidate days, write those that pass and record the results for all of them.

    Each day is overwritten in full unless ``replacing`` is given, in which case only those drops are replaced and other
    brands are preserved. With ``gather=False``, up to ``MAX_OPEN_DAYS`` days are written without a shuffle, which suits
    evenly distributed records.

    The report has one row per calendar day, so it is safe to collect to the driver. It is written last, so a day is
    never recorded as passed before its rows are in place.
    """
    report = validate_days(days)
    report_table = report.toArrow()
    valid_days = report_table.filter(report_table["overall"]).to_pylist()
    write_result = WriteResult(
        sum(day["row_count"] for day in valid_days), house.fact.path
    )

    if valid_days:
        records = days.records.filter(
            col("snapshot_date").isin([day["snapshot_date"] for day in valid_days])
        )
        unknown_columns = {
            name for day in valid_days for name in day["unknown_columns"]
        }
        rows = to_fact_rows(records, unknown_columns)
        num_unshuffled_days = (
            0 if gather or len(valid_days) > MAX_OPEN_DAYS else len(valid_days)
        )
        if num_unshuffled_days:
            parallelism = house.spark.sparkContext.defaultParallelism
            rows = rows.coalesce(
                max(parallelism, math.ceil(write_result.rows / _ROWS_PER_WRITE_TASK))
            )
        if replacing is not None:
            replaced_keys = replacing.select(
                "brand", to_dwid(col("snapshot_date")).alias("dwid")
            )
            existing_rows = house.fact.read_days(
                day["snapshot_date"] for day in valid_days
            )
            retained_rows = broadcast_join_if_small(
                existing_rows, replaced_keys, ["brand", "dwid"], "left_anti"
            )
            rows = rows.unionByName(retained_rows, allowMissingColumns=True).fillna("")
        house.fact.write_days(rows, num_unshuffled_days)
    house.day_reports.upsert(
        house.spark.createDataFrame(report_table, report.schema).coalesce(1)
    )

    rejected = {
        day["dwid"]: _format_failures(day["checks"])
        for day in report_table.to_pylist()
        if not day["overall"]
    }
    return FactBuildResult(
        sorted(day["dwid"] for day in valid_days), rejected, write_result
    )


def _format_failures(checks: list[dict]) -> list[str]:
    return [
        f"{check['check_name']}: {check['detail'] or check['violations']}"
        for check in checks
        if check["violations"]
    ]
