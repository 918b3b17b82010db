"""Pair each query that has an exact expected result with an independent reference implementation."""

import inspect
from pathlib import Path

import duckdb

from shelflake.queries import discover_queries, load_expected_sql
from shelflake.schema import TABLE_SCHEMAS
from tests.brute_force.crawl import CrawlReference
from tests.brute_force.lake import LakeReference
from tests.brute_force.vectors import VectorsReference
from tests.support import assert_same_rows, load_tables

# Columns whose exact values are implementation-defined. Other tests cover their properties.
UNCHECKED_COLUMNS = {
    "csv_conform_schema": ["generated_id"],
    "embedding_backfill": ["embedding"],
    "embedding_backfill_day": ["embedding"],
    "stream_embed_new_products": ["embedding"],
}

_REFERENCE_MODELS = {
    name: model
    for model in (CrawlReference, LakeReference, VectorsReference)
    for name in vars(model)
    if not name.startswith("_")
}

EXACT_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in _REFERENCE_MODELS
    or Path(inspect.getfile(query)).with_name(f"{name}.sql").exists()
}


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def assert_query_matches_reference(spark, data_dir, query_name):
    actual_df = EXACT_QUERIES[query_name](spark, data_dir).drop(
        *UNCHECKED_COLUMNS.get(query_name, [])
    )
    if query_name in _REFERENCE_MODELS:
        expected = list(
            getattr(_REFERENCE_MODELS[query_name](load_tables(data_dir)), query_name)()
        )
    else:
        expected_table = run_sql(data_dir, load_expected_sql(query_name))
        assert actual_df.columns == expected_table.column_names
        expected = expected_table.to_pylist()
    assert_same_rows(actual_df, expected)
    return len(expected)
