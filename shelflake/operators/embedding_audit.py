"""Coverage, freshness and data quality reports that compare the embedding table with the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    max_by,
    size,
    sort_array,
    when,
)

from shelflake.functions.dates import to_dwid, utc_date
from shelflake.functions.text import join_with_commas
from shelflake.functions.vectors import is_usable, is_zero, norm
from shelflake.operators.embedding import title_ordering_key, embedding_text_from_key
from shelflake.scaling import skew_aware_join
from shelflake.schema import EMBEDDING_DIMENSIONS, PRODUCT_KEY


def coverage(
    fact: DataFrame, embeddings: DataFrame, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Compute the share of searchable products in each snapshot. Vectors are reduced to a flag before the join."""
    usable = col("is_usable")
    flags = embeddings.select(
        "id", is_usable(col("embedding"), dimensions).alias("is_usable")
    )
    counts = (
        skew_aware_join(fact, flags, ["id"])
        .groupBy("dwid", "brand")
        .agg(
            count("*").alias("products"),
            count_if(usable.isNull()).alias("missing"),
            count_if(usable).alias("usable"),
            count_if(~usable).alias("unusable"),
        )
    )
    return counts.withColumn("coverage", col("usable") / col("products"))


def find_stale_embeddings(fact: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Find the ids whose text has changed since the day their vector was written."""
    write_dates = embeddings.select(
        "id", "last_updated", to_dwid(utc_date(col("last_updated"))).alias("written_on")
    )
    title_key = title_ordering_key("dwid")
    title_versions = (
        skew_aware_join(fact, write_dates, ["id"], "inner")
        .groupBy("id", "last_updated")
        .agg(
            F.max(when(col("dwid") <= col("written_on"), title_key)).alias("then"),
            F.max(title_key).alias("now"),
        )
    )
    texts = title_versions.filter(col("then").isNotNull()).select(
        "id",
        "last_updated",
        embedding_text_from_key(col("then")).alias("embedded_text"),
        embedding_text_from_key(col("now")).alias("current_text"),
        col("now.dwid").alias("current_dwid"),
    )
    return texts.filter(col("embedded_text") != col("current_text"))


def find_invalid_vectors(
    fact: DataFrame,
    embeddings: DataFrame,
    norm_tolerance: float = 0.01,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Find stored vectors that are orphaned (no matching product) or malformed, with one row per problem."""
    vector = col("embedding")
    defect = (
        when(vector.isNull(), "null_vector")
        .when(col("dimensions") != dimensions, "wrong_length")
        .when(is_zero(vector), "zero_vector")
        .when(F.abs(col("norm") - 1) > norm_tolerance, "not_unit")
    )
    vector_stats = embeddings.withColumns(
        {"dimensions": array_size(vector), "norm": norm(vector)}
    )
    listed_ids = fact.select("id", lit(True).alias("is_listed")).distinct()
    vector_stats = vector_stats.withColumn("defect", defect).join(
        listed_ids, "id", "left"
    )
    problems = array_compact(array(when(col("is_listed").isNull(), "orphan"), "defect"))
    return vector_stats.select(
        "id", explode(problems).alias("problem"), "dimensions", "norm"
    )


def find_cross_brand_ids(fact: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Find ids used by multiple brands. These key collisions make different products share one vector."""
    products = fact.groupBy(*PRODUCT_KEY).agg(max_by("title", "dwid").alias("title"))
    brands_by_id = products.groupBy("id").agg(
        sort_array(collect_list("brand")).alias("brands"),
        size(collect_set("title")).alias("titles"),
    )
    overlap_days = (
        fact.groupBy("id", "dwid")
        .count()
        .filter(col("count") > 1)
        .groupBy("id")
        .count()
    )
    stored_ids = embeddings.select("id", lit(True).alias("is_stored"))
    brands_by_id = (
        brands_by_id.filter(size("brands") > 1)
        .join(overlap_days, "id", "left")
        .join(stored_ids, "id", "left")
    )
    return brands_by_id.select(
        "id",
        join_with_commas(col("brands")).alias("brands"),
        col("titles").cast("bigint"),
        coalesce("count", lit(0)).alias("shared_days"),
        col("is_stored").isNotNull().alias("embedded"),
    )
