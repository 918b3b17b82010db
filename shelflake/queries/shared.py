"""Helpers shared by several queries for setting up initial state and formatting output columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json

from shelflake.functions.text import join_with_commas
from shelflake.lakehouse import Lakehouse
from shelflake.plans.embedding import import_embeddings
from shelflake.schema import PRICE_FIELDS
from shelflake.sources.tables import Tables

DESCRIPTION_COLUMNS = (
    "id",
    "title",
    "subtitle",
    "url",
    "image",
    "price_sale",
    "price_original",
    "gender",
    "age_group",
)


def create_lakehouse_with_embeddings(spark: SparkSession, sf_dir: str) -> Lakehouse:
    """Create a scratch lakehouse with its embedding table seeded from ``product_embeddings``."""
    lakehouse = Lakehouse.scratch(spark)
    import_embeddings(lakehouse, Tables(spark, sf_dir).read("product_embeddings"))
    return lakehouse


def select_flattened(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, converting string arrays to comma-separated strings."""
    array_columns = {
        name for name, data_type in df.dtypes if data_type == "array<string>"
    }
    return df.select(
        *(
            join_with_commas(col(name)).alias(name) if name in array_columns else name
            for name in columns
        )
    )


def restore_column_types(records: DataFrame) -> DataFrame:
    """Restore the numeric and array column types of cleaned records read back from CSV."""
    price_columns = {name: col(name).cast("double") for name in PRICE_FIELDS}
    return records.withColumns(
        {**price_columns, "gender": from_json("gender", "array<string>")}
    )


def with_category_and_sizes(records: DataFrame) -> DataFrame:
    """Parse category and sizes from the ``extra`` JSON. It is written by this library, so it needs no validation."""
    parsed_extra = from_json(
        "extra", "category string, category_path string, sizes array<string>"
    )
    return records.withColumn("opened", parsed_extra).withColumns(
        {
            "category": coalesce("opened.category", "opened.category_path"),
            "sizes": col("opened.sizes"),
        }
    )
