"""Models that impute missing age groups and list prices.

Products listed on the first day of the history form the ``train`` set and those added later form the
``test`` set, so test errors measure performance on unseen products.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    concat_ws,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from shelflake.functions.dates import from_dwid
from shelflake.functions.text import or_empty
from shelflake.operators.history import summarize_products

AGE_GROUPS = ["adult", "youth", "kids", "toddlers"]

# Size of the hashed feature space. Hashing lets every term contribute, regardless of vocabulary size.
NUM_HASHED_FEATURES = 1 << 16

# A model whose highest class index is 1 is treated as binary and holds a reference to the session, which Spark
# cannot always serialize into tasks. Indexing the age groups from 2 prevents this, however few of them occur.
_FIRST_CLASS_INDEX = 2


def build_age_group_examples(fact: DataFrame) -> DataFrame:
    """Build one example per product from its latest state, with ``terms``, an age group ``label`` and a ``role``."""
    price, brand = col("price_sale"), col("brand")
    price_band = when(price > 0, floor(log2(price) * 2)).cast("string")
    terms = _build_feature_terms(
        band=price_band, brand_band=concat_ws(" ", brand, price_band)
    )
    label = when(col("age_group").isin(AGE_GROUPS), col("age_group"))
    return _build_examples(fact, terms, label, "unlabelled")


def fit_age_group_model(examples: DataFrame) -> PipelineModel | None:
    """Fit a multinomial logistic regression on the training set. Return None if that set is empty."""
    target = array_position(lit(AGE_GROUPS), col("label")) - 1 + _FIRST_CLASS_INDEX
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=30
    )
    return _fit_pipeline(examples, target, estimator)


def predict_age_groups(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``predicted`` age group, falling back to the default age group if there is no model."""
    if model is None:
        return examples.withColumn("predicted", lit(AGE_GROUPS[0]))
    predicted = lit(AGE_GROUPS)[col("prediction").cast("int") - _FIRST_CLASS_INDEX]
    return model.transform(examples).select(
        *examples.columns, predicted.alias("predicted")
    )


def build_list_price_examples(fact: DataFrame) -> DataFrame:
    """Build one example per product from its latest state, with ``terms``, a list price ``label`` and a ``role``."""
    label = when(col("price_original") > 0, col("price_original"))
    return _build_examples(
        fact, _build_feature_terms(age=col("age_group")), label, "unpriced"
    )


def fit_list_price_model(examples: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression on the log price, since brand and feature effects are multiplicative."""
    estimator = LinearRegression(
        solver="l-bfgs", regParam=1e-3, standardization=False, maxIter=30
    )
    return _fit_pipeline(examples, log("label"), estimator)


def predict_list_prices(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the price ``estimate``, rounded to the cent with a minimum of 0.01. It is null if there is no model."""
    if model is None:
        return examples.withColumn("estimate", lit(None).cast("double"))
    estimate = greatest(F.round(exp(least("prediction", lit(700.0))), 2), lit(0.01))
    return model.transform(examples).select(
        *examples.columns, estimate.alias("estimate")
    )


def _build_feature_terms(**categorical_features: Column) -> Column:
    """Build ``name=value`` terms from the title and subtitle tokens, the brand and the given categorical features."""

    def tokenize(name: str) -> Column:
        tokens = regexp_extract_all(lower(or_empty(col(name))), lit(r"(?U)\w+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{name}="), token))

    categorical_features["brand"] = col("brand")
    categorical_terms = [
        concat(lit(f"{name}="), or_empty(value))
        for name, value in categorical_features.items()
    ]
    return concat(tokenize("title"), tokenize("subtitle"), array(*categorical_terms))


def _build_examples(
    fact: DataFrame, terms: Column, label: Column, unlabelled_role: str
) -> DataFrame:
    first_day = fact.agg(from_dwid(F.min("dwid"))).scalar()
    role = (
        when(label.isNull(), unlabelled_role)
        .when(col("first_seen") == first_day, "train")
        .otherwise("test")
    )
    products = summarize_products(
        fact, ("title", "subtitle", "price_sale", "price_original", "age_group")
    )
    return products.select(
        "brand", "id", role.alias("role"), label.alias("label"), terms.alias("terms")
    )


def _fit_pipeline(
    examples: DataFrame,
    target: Column,
    estimator: LogisticRegression | LinearRegression,
) -> PipelineModel | None:
    train = examples.filter(col("role") == "train").select(
        "terms", target.cast("double").alias("label")
    )
    if train.isEmpty():
        return None
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    return Pipeline(stages=[hashing_tf, estimator]).fit(train)
