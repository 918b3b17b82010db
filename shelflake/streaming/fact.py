"""Streaming jobs that load the fact table or consume it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnan, lag, lead, lit, nanvl

from shelflake.lakehouse import Lakehouse
from shelflake.operators.fact import CandidateDays, parse_typed_lines
from shelflake.operators.pricing import has_valid_price
from shelflake.plans.fact import publish_days
from shelflake.scaling import broadcast_join_if_small
from shelflake.schema import PRODUCT_KEY
from shelflake.sources.lake import get_raw_csv_files
from shelflake.streaming.runner import build_date_filter, run_available_now
from shelflake.workspace import materialize, stage

_PRICE_CHANGES_SCHEMA = "brand string, id string, dwid string, previous_dwid string, old_price double, new_price double, change_rate double"


def ingest_drops(lakehouse: Lakehouse, objects: DataFrame) -> DataFrame:
    """Rebuild a day of the fact table whenever a file arrives for it. Return rows for days whose latest build passed.

    Each file is parsed once and appended to a log partitioned by date. A day is validated as a whole, so it is rebuilt
    from all its logged lines, using the latest delivery of each object key. If a late file makes a day fail
    validation, its previous rows stay in the fact table and ``day_reports`` records the failure.
    """
    lines = parse_typed_lines(get_raw_csv_files(objects)).withColumn(
        "arrival", current_timestamp()
    )
    ingest_log = lakehouse.table_like(
        "ingested_lines", lines, key=(), partition_by=("snapshot_date",), gather=False
    )

    def rebuild_days(batch_df: DataFrame, batch_id: str) -> None:
        batch_df = stage(batch_df, "arrived-lines")
        ingest_log.upsert(batch_df, batch_id)
        day_lines = ingest_log.read(build_date_filter(batch_df, "snapshot_date"))
        files = day_lines.filter(col("header").isNotNull()).select(
            "object_key", "arrival"
        )
        files = files.withColumn(
            "last", F.max("arrival").over(Window.partitionBy("object_key"))
        )
        latest_lines = broadcast_join_if_small(
            day_lines,
            files.filter("arrival < last"),
            ["object_key", "arrival"],
            "left_anti",
        )
        publish_days(lakehouse, CandidateDays.from_lines(latest_lines))

    run_available_now(lakehouse, "ingested_lines", lines, rebuild_days)
    return broadcast_join_if_small(
        lakehouse.fact.read(),
        lakehouse.day_reports.read().filter("overall").select("dwid"),
        ["dwid"],
    )


def log_price_changes(lakehouse: Lakehouse, fact: DataFrame) -> DataFrame:
    """Append an event for each sale price change. Days must arrive complete and in order.

    The ``last_prices`` table stores each product's latest price. It is compacted after every batch, so the next
    batch reads only one version of each row.
    """
    prices = fact.filter(has_valid_price()).select(*PRODUCT_KEY, "dwid", "price_sale")
    change_log = lakehouse.table("price_changes", _PRICE_CHANGES_SCHEMA, key=())
    last_prices = lakehouse.table_like(
        "last_prices", prices, PRODUCT_KEY, compact_after=1
    )

    def log_batch(batch_df: DataFrame, batch_id: str) -> None:
        transitions = materialize(_get_price_transitions(batch_df))
        # Commit the change log first, so that a replay after a failed log write still sees the previous prices.
        change_log.upsert(
            _detect_price_changes(transitions, last_prices.read()), batch_id
        )
        last_prices.upsert(transitions.filter("is_last"), batch_id)

    run_available_now(lakehouse, "price_states", prices, log_batch)
    return change_log.read()


def _get_price_transitions(prices: DataFrame) -> DataFrame:
    """Return each product's first, last and changed rows in a batch, with the previous row's day and price."""
    # Fix the partition count: these narrow rows compress so well that AQE would give each task far more rows to sort.
    prices = prices.repartition(
        int(prices.sparkSession.conf.get("spark.sql.shuffle.partitions")), *PRODUCT_KEY
    )
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("dwid", "price_sale")
    transitions = prices.withColumns(
        {
            "previous_dwid": lag("dwid").over(product_window),
            "old_price": lag("price_sale").over(product_window),
            "is_last": lead("price_sale").over(product_window).isNull(),
        }
    )
    return transitions.filter(
        col("is_last") | col("old_price").isNull() | _is_price_change()
    )


def _detect_price_changes(transitions: DataFrame, last_prices: DataFrame) -> DataFrame:
    """Return a batch's price change events. Only each product's first row needs a lookup in ``last_prices``."""
    first_rows = transitions.filter(col("old_price").isNull()).select(
        *PRODUCT_KEY, "dwid", "price_sale"
    )
    join_condition = [
        col(f"firsts.{name}").eqNullSafe(col(f"known.{name}")) for name in PRODUCT_KEY
    ]
    cross_batch_transitions = (
        first_rows.alias("firsts")
        .join(last_prices.alias("known"), join_condition)
        .select(
            "firsts.*",
            col("known.dwid").alias("previous_dwid"),
            col("known.price_sale").alias("old_price"),
        )
    )
    changes = (
        transitions.filter(col("old_price").isNotNull())
        .drop("is_last")
        .unionByName(cross_batch_transitions)
        .filter(_is_price_change())
    )
    old_price, new_price = (
        nanvl(name, lit(None)) for name in ("old_price", "price_sale")
    )
    return changes.withColumns(
        {
            "old_price": old_price,
            "new_price": new_price,
            "change_rate": (new_price - old_price) / old_price,
        }
    )


def _is_price_change() -> Column:
    """Check whether the sale price changed. NaN always counts as a change and is logged as null."""
    return (col("price_sale") != col("old_price")) | isnan("price_sale")
