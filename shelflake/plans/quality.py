"""Jobs that run data quality checks and quarantine failing records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    flatten,
    lit,
    size,
    when,
)

from shelflake.lakehouse import Lakehouse
from shelflake.operators.quality import (
    check_drops,
    check_files,
    compute_gate_decisions,
    explode_checks,
    with_error_reasons,
)
from shelflake.profiles import PROFILES, is_profile, get_active_profiles, with_profile
from shelflake.scaling import broadcast_join_if_small
from shelflake.schema import DROP_KEY
from shelflake.sources.lake import get_raw_csv_files, read_lines
from shelflake.workspace import materialize, stage


def check_lake(
    storefronts: DataFrame, objects: DataFrame, profiles: Sequence[str] = PROFILES
) -> DataFrame:
    """Validate the raw files of storefronts with the given profiles, returning one row per file and check."""
    files = with_profile(
        get_raw_csv_files(objects), storefronts.filter(is_profile(*profiles))
    )
    return explode_checks(check_files(read_lines(files), profiles), "object_key")


def gate_files(
    lakehouse: Lakehouse, storefronts: DataFrame, objects: DataFrame
) -> DataFrame:
    """Release or hold the delivered files of each drop, and return the decisions.

    The released and held areas are written in a single commit, so each record is in exactly one of them, even
    after a corrected drop moves from one to the other.
    """
    lines = stage(
        read_lines(with_profile(get_raw_csv_files(objects), storefronts, "left")),
        "lines",
    )
    decisions = materialize(
        compute_gate_decisions(check_files(lines, get_active_profiles(storefronts)))
    )
    records = lines.filter(col("record_no") > 0)
    area = when(col("decision") == "hold", "held").otherwise("released")
    lakehouse.gated.upsert(
        broadcast_join_if_small(
            records, decisions.select(*DROP_KEY, area.alias("area")), DROP_KEY
        )
    )
    return decisions


def gate_cleaned_records(
    lakehouse: Lakehouse, drops: DataFrame, cleaned: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate cleaned records and upsert a report row per drop. Return the report and the records that passed.

    Each drop is evaluated independently as ``passed``, ``failed`` or ``empty`` (no rows left after cleaning).
    If ``drops`` has an ``earlier_checks`` column, those results also count toward the status.
    """
    report = drops.join(check_drops(cleaned), list(DROP_KEY), "left")
    if "earlier_checks" in drops.columns:
        report = report.withColumn(
            "checks", flatten(array_compact(array("earlier_checks", "checks")))
        )
    has_failed = array_contains("checks.passed", False)
    status = (
        when(has_failed, "failed").when(col("overall"), "passed").otherwise("empty")
    )
    rows_cleaned = coalesce("row_count", lit(0)).alias("rows_cleaned")
    report = report.select(
        *DROP_KEY, status.alias("status"), "rows_in", rows_cleaned, "checks"
    )
    report = materialize(report)
    lakehouse.drop_reports.upsert(report)
    return report, broadcast_join_if_small(
        cleaned, report.filter(col("status") == "passed").select(*DROP_KEY), DROP_KEY
    )


def quarantine_listings(lakehouse: Lakehouse, listings: DataFrame) -> DataFrame:
    """Split complete drops into accepted and quarantined listings, and return all listings now in quarantine."""
    area = when(size("reasons") > 0, "quarantine").otherwise("accepted")
    lakehouse.screened.upsert(with_error_reasons(listings).withColumn("area", area))
    return lakehouse.screened.read().filter(col("area") == "quarantine")
