"""Queries for sketch-based approximations and model predictions."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.lakehouse import Lakehouse
from shelflake.operators import sketches
from shelflake.plans.serving import (
    train_age_group_model,
    train_list_price_model,
    summarize_ranges,
)
from shelflake.sources.tables import Tables


def approx_distinct_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each brand's distinct product count per day and per week from stored daily sketches."""
    return summarize_ranges(Lakehouse.scratch(spark), Tables(spark, sf_dir).listings())


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate price quantiles for each brand and age group."""
    return sketches.estimate_price_quantiles(
        Tables(spark, sf_dir).read("fact_products")
    )


def approx_repeated_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: promoted products that appear very frequently in a brand's listings."""
    return sketches.find_heavy_hitters(Tables(spark, sf_dir).listings())


def age_group_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save an age group classifier on text and price, and return a prediction for every product."""
    result = train_age_group_model(
        Lakehouse.scratch(spark), Tables(spark, sf_dir).read("fact_products")
    )
    return result.products.select("brand", "id", "role", "label", "predicted")


def price_estimate_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a list price regression model on brand and text, and return an estimate for every product."""
    result = train_list_price_model(
        Lakehouse.scratch(spark), Tables(spark, sf_dir).read("fact_products")
    )
    products = result.products.withColumnRenamed("label", "list_price")
    return products.select("brand", "id", "role", "list_price", "estimate")
