"""End-to-end pipeline from raw listings to a published, searchable catalog."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelflake.embedders import EmbeddingService
from shelflake.lakehouse import Lakehouse
from shelflake.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_listings
from shelflake.operators.fact import CandidateDays
from shelflake.plans.embedding import OFFLINE_SERVICE, backfill
from shelflake.plans.fact import publish_days
from shelflake.plans.quality import gate_cleaned_records
from shelflake.profiles import with_profile
from shelflake.schema import DROP_KEY
from shelflake.sources.fact_table import multi_day_partition_filter
from shelflake.workspace import materialize


@dataclass(frozen=True)
class PublishResult:
    """Row counts for each stage, and the failures for each day rejected by the fact quality gate."""

    cleaned: int
    held: int
    loaded: int
    embedded: int
    rejected_days: dict[str, list[str]]


def publish_catalog(
    lakehouse: Lakehouse,
    storefronts: DataFrame,
    listings: DataFrame,
    service: EmbeddingService = OFFLINE_SERVICE,
    run_time: datetime | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> PublishResult:
    """Clean complete days of listings, hold back failed drops, publish the rest and embed new ids.

    Previously published data is preserved for held drops, brands from other sources and days rejected by the fact
    quality gate. All other drops are overwritten and ids that already have an embedding are skipped, so the job is
    idempotent across reruns and restarts.
    """
    listings = with_profile(listings, storefronts)
    cleaned = materialize(clean_listings(listings, rules))
    report, passed_records = gate_cleaned_records(
        lakehouse, listings.groupBy(*DROP_KEY).agg(count("*").alias("rows_in")), cleaned
    )
    drops_to_replace = report.filter(col("status") != "failed")
    build = publish_days(
        lakehouse,
        CandidateDays.from_cleaned(passed_records, report),
        drops_to_replace,
        gather=False,
    )
    embedded_count = backfill(
        lakehouse,
        lakehouse.fact.read().filter(multi_day_partition_filter(build.published)),
        service,
        run_time=run_time,
    )

    rows_cleaned = col("rows_cleaned")
    cleaned_count, held_count = report.agg(
        F.sum(rows_cleaned), F.sum(when(col("status") == "failed", rows_cleaned))
    ).first()
    return PublishResult(
        cleaned_count or 0,
        held_count or 0,
        build.written.rows,
        embedded_count,
        build.rejected,
    )
