"""Distributed connected components for graphs with integer nodes that are too large for a single machine.

Each iteration replaces the smaller endpoint of every edge with that endpoint's minimum neighbour (pointer jumping),
which halves long chains, and then contracts each task's edges into stars. Neither step adds edges. Only the join on
the smaller endpoint has skewed keys, and adaptive query execution splits those partitions.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from shelflake.scaling import skew_aware_join
from shelflake.workspace import stage

EDGE_SCHEMA = "node long, root long"
_BATCHES_PER_CHUNK = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges from ``node`` to a smaller ``root`` until each node has one edge, to its component's minimum."""
    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node", "root")
        stars = stage(
            sorted_edges.mapInArrow(_contract_to_stars, EDGE_SCHEMA), "components"
        )
        if _are_stars_disjoint(stars):
            return stars
        min_roots = stars.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("least")
        )
        edges = skew_aware_join(stars, min_roots, ["root"]).select(
            "node", coalesce("least", "root").alias("root")
        )


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute components in memory, returning each non-root node and its root, the minimum node of its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in map(pa.concat_batches, batched(batches, _BATCHES_PER_CHUNK)):
        yield pa.record_batch(
            list(to_star_edges(chunk["node"].to_numpy(), chunk["root"].to_numpy())),
            ["node", "root"],
        )


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return whether every leaf appears in exactly one edge, counting both the leaf and the root side."""
    endpoints = stars.select(posexplode(array("root", "node")).alias("is_leaf", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return degrees.filter("is_leaf = 1 AND degree > 1").count() == 0
