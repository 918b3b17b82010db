"""Free-text catalog search, using the same stored model to embed both products and queries.

The model is stored as a pickle, so loading it can execute arbitrary code. Only use a lakehouse whose writers you trust.
"""

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, when

from shelflake.embedders import EmbeddingService
from shelflake.errors import ModelMismatchError, NoInputError
from shelflake.functions.text import is_non_empty, trim
from shelflake.functions.titles import build_embedding_text
from shelflake.functions.vectors import is_zero, l2_normalize
from shelflake.lakehouse import Lakehouse
from shelflake.operators.embedding import embed_in_chunks, embed_texts
from shelflake.operators.history import get_latest_snapshots
from shelflake.operators.search import find_nearest_products
from shelflake.operators.word_model import get_distinct_texts, train_word_model
from shelflake.scaling import skew_aware_join
from shelflake.schema import PRODUCT_KEY
from shelflake.workspace import materialize

# A common embedding size for small sentence encoders.
SEARCH_DIMENSIONS = 384


@dataclass(frozen=True)
class TextModel:
    service: EmbeddingService
    name: str
    dimensions: int


def train_text_model(
    lakehouse: Lakehouse, fact: DataFrame, dimensions: int = SEARCH_DIMENSIONS
) -> TextModel:
    """Train a word model on all product texts and save it as the active text model."""
    return save_text_model(
        lakehouse,
        EmbeddingService(
            train_word_model(materialize(get_distinct_texts(fact)), dimensions)
        ),
    )


def save_text_model(lakehouse: Lakehouse, service: EmbeddingService) -> TextModel:
    """Save an embedder of any dimension as the active text model. Product vectors are stored separately per model."""
    model = TextModel(service, service.model, service.embed(["shoe"]).shape[1])
    row = pa.table(
        {
            "model": [model.name],
            "dimensions": [model.dimensions],
            "service": [cloudpickle.dumps(service)],
        }
    )
    lakehouse.text_model.replace(lakehouse.spark.createDataFrame(row))
    return model


def load_text_model(
    lakehouse: Lakehouse, max_concurrency: int | None = None
) -> TextModel:
    row = lakehouse.text_model.read().first()
    if row is None:
        raise NoInputError("The lakehouse has no text model yet")
    service = cloudpickle.loads(row.service)
    service = replace(
        service, max_concurrency=max_concurrency or service.max_concurrency
    )
    return TextModel(service, row.model, row.dimensions)


def index_catalog(
    lakehouse: Lakehouse, fact: DataFrame, max_concurrency: int | None = None
) -> int:
    """Embed current product texts that have no vector for the active model, and return the number embedded."""
    return index_texts(lakehouse, _get_current_products(fact), max_concurrency)


def index_texts(
    lakehouse: Lakehouse, texts: DataFrame, max_concurrency: int | None = None
) -> int:
    """Like ``index_catalog``, for any ``embed_text``. Vectors are upserted in chunks; a restart skips completed ones."""
    model = load_text_model(lakehouse, max_concurrency)
    table = lakehouse.text_vectors(model.name)
    pending = (
        texts.select("embed_text")
        .distinct()
        .join(_validate_vectors(table.read(), model), "embed_text", "left_anti")
    )
    return sum(
        table.upsert(chunk).rows for chunk in embed_in_chunks(pending, model.service)
    )


def search_catalog(
    lakehouse: Lakehouse, fact: DataFrame, searches: DataFrame, count: int = 10
) -> DataFrame:
    """Embed each non-blank ``search_text`` and find the nearest indexed products that match the search's filters."""
    model = load_text_model(lakehouse)
    vectors = _validate_vectors(lakehouse.text_vectors(model.name).read(), model)
    products = _get_current_products(fact)
    if vectors.isEmpty() and not products.isEmpty():
        raise ModelMismatchError(
            f"The catalog has not been indexed with the model {model.name}"
        )
    products = skew_aware_join(products, vectors, ["embed_text"], "inner")
    queries = searches.filter(is_non_empty(trim(col("search_text"))))
    queries = queries.select(
        "search_id",
        col("search_text").alias("embed_text"),
        "brand",
        "gender",
        "max_price",
    )
    queries = _validate_vectors(materialize(embed_texts(queries, model.service)), model)

    embedding = col("embedding")
    normalized = when(is_zero(embedding), embedding).otherwise(l2_normalize(embedding))
    hits = find_nearest_products(
        queries.withColumn("vector", normalized),
        products.withColumn("vector", normalized),
        count,
    )
    hits = hits.join(
        queries.select("search_id", embedding.alias("search_vector")), "search_id"
    )
    hits = skew_aware_join(
        hits,
        products.select(*PRODUCT_KEY, "title", embedding.alias("product_vector")),
        PRODUCT_KEY,
        "inner",
    )
    return hits.select(
        "search_id",
        "place",
        *PRODUCT_KEY,
        "title",
        "score",
        "search_vector",
        "product_vector",
    )


def _get_current_products(fact: DataFrame) -> DataFrame:
    text = build_embedding_text(col("title"), col("subtitle"))
    products = get_latest_snapshots(fact).select(
        *PRODUCT_KEY, "title", "gender", "price_sale", text.alias("embed_text")
    )
    return products.filter(col("embed_text") != "")


def _validate_vectors(vectors: DataFrame, model: TextModel) -> DataFrame:
    vector_metadata = vectors.select(
        "model", array_size("embedding").alias("dimensions")
    )
    matches_model = col("model").eqNullSafe(model.name) & col("dimensions").eqNullSafe(
        model.dimensions
    )
    if mismatch := vector_metadata.filter(~matches_model).first():
        raise ModelMismatchError(
            f"Found a vector of {mismatch.model} with {mismatch.dimensions} elements, "
            f"but the model is {model.name} with {model.dimensions}"
        )
    return vectors
