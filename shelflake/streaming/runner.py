"""Helpers for running streaming queries with exactly-once semantics."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelflake.lakehouse import Lakehouse
from shelflake.scaling import collect_distinct_days

# The default state store keeps all state on the executor heap, which does not scale to one row per product.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(
    lakehouse: Lakehouse,
    name: str,
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> None:
    """Call ``batch_fn(batch_df, batch_id)`` for each micro-batch of available input and block until all are done.

    On restart, Spark replays the unfinished batch. ``batch_id`` is stable across replays and unique across batches
    and queries, so tables can use it as an idempotency key.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        batch_fn(batch_df, f"{query_id.result()}-{epoch_id}")

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", lakehouse.path(f"checkpoints/{name}")
    )
    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    query_id.set_result(query.id)
    query.awaitTermination()


def upsert_aggregate(
    lakehouse: Lakehouse, name: str, aggregate: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into the table ``name`` and return its contents.

    The rows hold running totals, so rewriting a replayed batch is idempotent. A replayed batch must not be skipped,
    because Spark's state only advances when the batch is computed.
    """
    table = lakehouse.table_like(name, aggregate, key)
    run_available_now(
        lakehouse, name, aggregate, lambda batch_df, _: table.upsert(batch_df), "update"
    )
    return table.read()


def build_date_filter(df: DataFrame, column: str) -> Column:
    """Build a filter for the dates present in a batch, using literals to enable partition pruning."""
    return col(column).isin(collect_distinct_days(df, column))
