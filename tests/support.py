"""Test helpers for building small tables and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflake.schema import TABLE_SCHEMAS
from shelflake.session import using_settings

DAY = date(2025, 5, 12)
NOON = datetime(2025, 5, 12, 12, tzinfo=UTC)

# One synthetic storefront per profile.
STOREFRONTS = [
    {
        "brand": "tilo",
        "profile": "tile",
        "site_root": "https://t.example",
        "base_url": "https://t.example/en",
    },
    {
        "brand": "fedo",
        "profile": "feed",
        "site_root": "https://f.example",
        "base_url": "https://f.example/en",
        "api_base": "https://api.f.example",
    },
    {
        "brand": "grido",
        "profile": "grid",
        "site_root": "https://g.example",
        "base_url": "https://g.example",
    },
]


@cache
def load_tables(folder):
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }


def table(spark, name, rows):
    """Create a DataFrame with the schema of the named input table. Omitted columns are null."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_table(path, name, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(StructType.fromDDL(TABLE_SCHEMAS[name]), rows), path)


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_lake(folder, bodies_by_key):
    """Write each body to a file under ``folder``, using its object key as the relative path."""
    for key, body in bodies_by_key.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(body.encode())
    return str(folder)


def listing(row_id, brand="tilo", **fields):
    return {
        "row_id": row_id,
        "brand": brand,
        "snapshot_date": DAY,
        "landed_at": NOON,
        **fields,
    }


def listings(spark, rows):
    raw_df = table(spark, "raw_listings", rows)
    return raw_df.withColumn("record_order", raw_df["row_id"])


def make_fact_row(day, product_id, brand="tilo", **fields):
    """Build a fact row for the given day of April 2025."""
    date_fields = {"dwid": f"202504{day:02d}", "year": 2025, "month": 4, "day": day}
    return {
        **date_fields,
        "brand": brand,
        "id": product_id,
        "price_sale": 10.0,
        **fields,
    }


def make_lake_object(key, body):
    return {"object_key": key, "created_at": NOON, "body": body}


def evaluate(spark, column_func, values, data_type="string"):
    """Apply a column function to each value and return the results as a list."""
    df = spark.createDataFrame(pa.table({"value": values}), f"value {data_type}")
    return [
        row["result"]
        for row in collect_rows(df.select(column_func(df["value"]).alias("result")))
    ]


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets on the columns of ``actual``, within a small float tolerance."""
    expected = collect_rows(expected) if isinstance(expected, DataFrame) else expected
    actual_rows, expected_rows = (
        sorted(
            (
                [_normalize_timestamp(row[name]) for name in actual.columns]
                for row in rows
            ),
            key=_sort_key,
        )
        for rows in (collect_rows(actual), expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _is_close(left, right)
    ]
    assert not mismatches, f"got {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def side_by_side(request, spark, run, settings=None):
    """Submit ``run(session, name)`` for the ``name`` parameter of each selected test that uses the calling fixture.

    A query on tiny tables leaves most cores idle, so several run concurrently, each in its own Spark session.
    Yields a dict of futures keyed by name.
    """

    def run_in_new_session(name):
        session = spark.newSession()
        with using_settings(session, settings or {}):
            return run(session, name)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_in_new_session, name) for name in names}
        pool.shutdown(cancel_futures=True)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the final physical plan of each query executed in the block."""
    listener_bus = spark._jsc.sc().listenerBus()
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id():
        listener_bus.waitUntilEmpty()
        latest = store.executionsList(max(store.executionsCount() - 1, 0), 1)
        return latest.head().executionId() if latest.size() else -1

    first_id = get_latest_execution_id() + 1
    with using_settings(
        spark,
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield plans
    for execution_id in range(first_id, get_latest_execution_id() + 1):
        plans.append(
            store.execution(execution_id)
            .get()
            .physicalPlanDescription()
            .partition("== Initial Plan ==")[0]
        )


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written so far."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return spark._jsc.sc().statusStore().executorSummary("driver").totalShuffleWrite()


def _to_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _normalize_timestamp(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row):
    return [
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right
