"""Entity resolution for products that a storefront has relisted under new ids.

Ids that share a URL or an image form a graph. Its connected components are found with the large-star and
small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is roughly logarithmic in the length of the longest chain, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from shelflake.functions.dates import from_dwid
from shelflake.functions.text import is_non_empty
from shelflake.functions.urls import PLACEHOLDER_IMAGE
from shelflake.scaling import skew_aware_join
from shelflake.schema import PRODUCT_KEY
from shelflake.workspace import materialize


def resolve_identity_groups(fact: DataFrame) -> DataFrame:
    """Return one row per product with the minimum id, size and first-seen date of its identity group."""
    product_attributes = materialize(
        fact.groupBy(*PRODUCT_KEY, "url", "image").agg(
            F.min("dwid").alias("first_dwid")
        )
    )
    products = product_attributes.groupBy(*PRODUCT_KEY).agg(
        F.min("first_dwid").alias("first_dwid")
    )
    members = products.join(
        connected_components(_build_edges(product_attributes)),
        list(PRODUCT_KEY),
        "left",
    )
    members = members.withColumn("group_id", coalesce("lesser_id", "id"))
    groups = members.groupBy("brand", "group_id").agg(
        count("*").alias("group_size"),
        from_dwid(F.min("first_dwid")).alias("group_first_seen"),
    )
    members = skew_aware_join(members, groups, ["brand", "group_id"], "inner")
    return members.select(*PRODUCT_KEY, "group_id", "group_size", "group_first_seen")


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewire (``brand``, ``id``, ``lesser_id``) edges until each id points to the minimum id in its component."""
    edges = materialize(edges)
    while True:
        large_star_edges = materialize(_large_star(edges))
        edges = materialize(_small_star(large_star_edges))
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def _build_edges(product_attributes: DataFrame) -> DataFrame:
    """Link ids that share a URL or image to the smallest of them, creating one edge per id instead of per pair."""
    join_key = ["brand", "field", "value"]
    match_values = product_attributes.unpivot(
        list(PRODUCT_KEY), ["url", "image"], "field", "value"
    )
    match_values = match_values.filter(
        is_non_empty(col("value")) & (col("value") != PLACEHOLDER_IMAGE)
    )
    edges = skew_aware_join(
        match_values,
        match_values.groupBy(join_key).agg(F.min("id").alias("lesser_id")),
        join_key,
        "inner",
    )
    return (
        edges.filter(col("lesser_id") < col("id"))
        .select(*PRODUCT_KEY, "lesser_id")
        .distinct()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*PRODUCT_KEY).agg(F.min("lesser_id").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``lesser_id`` with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("id", "lesser_id")
    return skew_aware_join(edges, min_neighbours, ["brand", "lesser_id"]).select(
        *PRODUCT_KEY,
        coalesce("least", "lesser_id").alias("lesser_id"),
        col("least").isNotNull().alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each id's edge to its minimum neighbour and connect its other smaller neighbours to that minimum."""
    needs_rewiring = col("lesser_id") != col("least")
    rewired = skew_aware_join(
        edges, _get_min_neighbours(edges), PRODUCT_KEY, "inner"
    ).select(
        "brand",
        when(needs_rewiring, col("lesser_id")).otherwise(col("id")).alias("id"),
        col("least").alias("lesser_id"),
        (col("moved") | needs_rewiring).alias("moved"),
    )
    return rewired.groupBy(*PRODUCT_KEY, "lesser_id").agg(
        bool_or("moved").alias("moved")
    )
