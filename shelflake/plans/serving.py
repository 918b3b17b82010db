"""Jobs that build and persist serving tables, summaries and models."""

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from shelflake.lakehouse import Lakehouse
from shelflake.operators import models
from shelflake.operators.history import build_current_catalog
from shelflake.operators.segments import fit_segments
from shelflake.operators.sketches import estimate_distinct_products, range_sketches
from shelflake.schema import EMBEDDING_DIMENSIONS
from shelflake.workspace import materialize


@dataclass(frozen=True)
class TrainingResult:
    """Predictions for every product, and the path for ``PipelineModel.load`` (None if no model was trained)."""

    products: DataFrame
    location: str | None


def refresh_catalog(lakehouse: Lakehouse, fact: DataFrame) -> DataFrame:
    """Atomically replace the serving table. Readers see the previous version until the write completes."""
    lakehouse.catalog.replace(build_current_catalog(fact))
    return lakehouse.catalog.read()


def summarize_ranges(lakehouse: Lakehouse, listings: DataFrame) -> DataFrame:
    """Upsert a sketch for each drop, and estimate distinct product counts from all stored sketches."""
    lakehouse.range_sketches.upsert(range_sketches(listings))
    return estimate_distinct_products(lakehouse.range_sketches.read())


def segment_products(
    lakehouse: Lakehouse,
    embeddings: DataFrame,
    num_segments: int = 12,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Cluster products into style segments and store the centroids for assigning new products."""
    segments, centroids = fit_segments(embeddings, num_segments, dimensions=dimensions)
    lakehouse.segment_centres.replace(centroids)
    return segments


def train_age_group_model(lakehouse: Lakehouse, fact: DataFrame) -> TrainingResult:
    examples = materialize(models.build_age_group_examples(fact))
    model = models.fit_age_group_model(examples)
    return TrainingResult(
        models.predict_age_groups(examples, model),
        _save_model(lakehouse, "age_group", model),
    )


def train_list_price_model(lakehouse: Lakehouse, fact: DataFrame) -> TrainingResult:
    examples = materialize(models.build_list_price_examples(fact))
    model = models.fit_list_price_model(examples)
    return TrainingResult(
        models.predict_list_prices(examples, model),
        _save_model(lakehouse, "list_price", model),
    )


def _save_model(
    lakehouse: Lakehouse, name: str, model: PipelineModel | None
) -> str | None:
    """Save the model to a unique directory, so that a model in use is never overwritten."""
    if model is None:
        return None
    location = lakehouse.path(f"models/{name}/{uuid.uuid4().hex}")
    model.save(location)
    return location
