"""The scheduled daily job: extract, clean and validate every brand."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from shelflake.lakehouse import Lakehouse
from shelflake.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_listings
from shelflake.operators.extraction import records_to_listings
from shelflake.operators.targets import CrawlConfig
from shelflake.plans.extraction import extract_catalog
from shelflake.plans.quality import gate_cleaned_records
from shelflake.sources.formats import WriteResult
from shelflake.workspace import materialize


@dataclass(frozen=True)
class DailyRunResult:
    """The ``records`` written to the clean zone and the quality ``report`` for every drop."""

    records: DataFrame
    report: DataFrame
    written: WriteResult


def run_daily_pipeline(
    house: Lakehouse,
    config: CrawlConfig,
    responses: DataFrame,
    day: date | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DailyRunResult:
    """Process crawl responses into the clean zone for one day, or for every captured day.

    An empty or failing brand is reported without blocking the others, and its existing clean records for that day are
    removed. Every write overwrites whole drops, so an interrupted run can safely be restarted.
    """
    extraction = extract_catalog(house, config, responses, day=day)
    cleaned = materialize(
        clean_listings(records_to_listings(extraction.records), rules)
    )
    report, valid_records = gate_cleaned_records(house, extraction.drops, cleaned)
    return DailyRunResult(
        valid_records, report, house.clean.write(valid_records, replacing=report)
    )
