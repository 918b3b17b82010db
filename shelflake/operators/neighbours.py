"""Nearest neighbour search by cosine similarity.

Query rows are identified by a ``probe`` struct and candidate rows by a ``member`` struct, whose sort order
breaks ties. Both have a unit ``vector`` and any columns that the eligibility filter reads. The result has
``probe``, ``member``, ``score`` and ``place`` (the rank).

The cross join is never materialized: each task multiplies a bounded block of queries by a bounded block of
candidates and emits only the top k matches per query.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from shelflake.operators.centres import (
    MAX_SCORES_PER_BATCH,
    compute_centroids,
    remoteness,
    to_matrix,
    assign_clusters,
)
from shelflake.scaling import collect_if_small, top_n_per_group
from shelflake.workspace import materialize

# Takes queries and candidates and returns a queries-by-candidates boolean mask of the pairs that may match.
EligibilityFilter = Callable[[pa.Table, pa.Table], np.ndarray]

MAX_CELLS = 32_768
_SCORE_SCALE = 1e6
_TRAINING_ROWS_PER_CELL = 40
_KMEANS_ITERATIONS = 2
_CALIBRATION_PROBES = 500


def pairwise_equal(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return a boolean matrix whose entry ``(i, j)`` is true where ``left[i]`` equals ``right[j]``."""
    unique_values = pc.unique(left)
    return (
        pc.index_in(left, unique_values).to_numpy()[:, None]
        == pc.index_in(right, unique_values).fill_null(-1).to_numpy()
    )


def make_inequality_filter(*columns: str) -> EligibilityFilter:
    def is_eligible(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
        return ~np.logical_or.reduce(
            [pairwise_equal(queries[name], candidates[name]) for name in columns]
        )

    return is_eligible


@dataclass(frozen=True)
class NeighbourSearch:
    """Search for the top ``count`` eligible neighbours. ``block_rows`` bounds the rows per task on each side."""

    count: int
    eligible: EligibilityFilter
    block_rows: int = 8_192

    def exact(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Run a brute-force search. Queries are broadcast if they fit in one block and shuffled otherwise."""
        collected_queries = collect_if_small(queries, self.block_rows)
        if collected_queries is not None:
            return self._scan(collected_queries, queries.schema["probe"], candidates)
        queries, candidates = (
            materialize(df).withColumn("cell", lit(0)) for df in (queries, candidates)
        )
        return self._search_cells(queries, candidates)

    def approximate(
        self, queries: DataFrame, candidates: DataFrame, recall: float, owner_col: str
    ) -> DataFrame:
        """Cluster ``n`` candidates into about ``sqrt(n)`` IVF cells and search only those nearest to each query.

        The number of cells needed to reach ``recall`` is calibrated on a sample. It doubles for queries with too
        few matches, until they have enough or no cells remain. The eligibility filter must reject candidates that
        share the query's ``owner_col`` value, because cells containing only such candidates are skipped.
        """
        candidates = materialize(candidates)
        if candidates.isEmpty() or queries.isEmpty():
            return self.exact(queries.limit(0), candidates)
        centroids = _train_centroids(candidates)
        candidates = materialize(assign_clusters(candidates, centroids))
        cells = _Cells.of(candidates, centroids, owner_col)

        start_rank = 0
        end_rank = self._calibrate(queries, candidates, cells, recall)
        matches = materialize(
            self._search_cells(cells.visits(queries, start_rank, end_rank), candidates)
        )
        while end_rank < len(cells.numbers):
            queries = materialize(
                queries.join(
                    matches.filter(col("place") == self.count), "probe", "left_anti"
                )
            )
            if queries.isEmpty():
                break
            start_rank, end_rank = end_rank, 2 * end_rank
            new_matches = self._search_cells(
                cells.visits(queries, start_rank, end_rank), candidates
            )
            matches = materialize(
                self._ranked(matches.unionByName(new_matches).drop("place"))
            )
        return matches

    def _calibrate(
        self, queries: DataFrame, candidates: DataFrame, cells: "_Cells", recall: float
    ) -> int:
        """Return how many nearest cells must be searched to reach ``recall`` on a sample of queries."""
        sample = (
            queries.orderBy(xxhash64("probe"))
            .limit(_CALIBRATION_PROBES)
            .drop("probe")
            .toArrow()
        )
        sample = sample.append_column(
            "probe", pa.array(range(sample.num_rows), pa.int64())
        )
        candidates_with_cell = candidates.withColumn("member", struct("member", "cell"))
        ground_truth = self._scan(
            sample, StructType.fromDDL("probe bigint")["probe"], candidates_with_cell
        )
        ground_truth = ground_truth.select("probe", "member.cell").toArrow()
        if ground_truth.num_rows == 0:
            return 1
        cell_ranks = (
            cells.remoteness(sample).argsort(axis=1, kind="stable").argsort(axis=1)
        )
        cells_needed = (
            cell_ranks[
                ground_truth["probe"].to_numpy(),
                np.searchsorted(cells.numbers, ground_truth["cell"].to_numpy()),
            ]
            + 1
        )
        return int(np.quantile(cells_needed, recall, method="higher"))

    def _scan(
        self, queries: pa.Table, probe_field: StructField, candidates: DataFrame
    ) -> DataFrame:
        broadcast_queries = candidates.sparkSession.sparkContext.broadcast(queries)

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._best_matches(
                    broadcast_queries.value, pa.table(batch)
                ).to_batches()

        candidates = candidates if queries.num_rows else candidates.limit(0)
        return self._ranked(
            candidates.mapInArrow(
                match_batches, _build_match_schema(probe_field, candidates)
            )
        )

    def _search_cells(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Match queries with candidates in the same ``cell``. Oversized cells are split into blocks on both sides."""
        cell_rows = queries.select("cell", lit(True).alias("is_probe")).union(
            candidates.select("cell", lit(False))
        )
        block_counts = cell_rows.groupBy("cell").agg(
            ceil(count_if("is_probe") / self.block_rows).alias("probe_blocks"),
            ceil(count_if(~col("is_probe")) / self.block_rows).alias("member_blocks"),
        )
        # Safe to broadcast: there are at most MAX_CELLS rows.
        block_counts = broadcast(
            materialize(block_counts.filter(least("probe_blocks", "member_blocks") > 0))
        )

        def group_by_block(df: DataFrame, side: str, other_side: str):
            # Both sides often derive from the same table. Aliasing avoids ambiguous column references.
            columns = [col(name).alias(name) for name in df.columns]
            df = df.join(block_counts, "cell").withColumn(
                f"{side}_block", pmod(xxhash64(side), f"{side}_blocks")
            )
            df = df.withColumn(
                f"{other_side}_block",
                explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)),
            )
            block_key = concat_ws("/", "cell", "probe_block", "member_block")
            return df.select(block_key.alias("block"), *columns).groupBy("block")

        def match_blocks(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return self._best_matches(query_block, candidate_block)

        cogrouped = group_by_block(queries, "probe", "member").cogroup(
            group_by_block(candidates, "member", "probe")
        )
        return self._ranked(
            cogrouped.applyInArrow(
                match_blocks, _build_match_schema(queries.schema["probe"], candidates)
            )
        )

    def _best_matches(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return a block's top candidates per query. Scores are rounded first so that near-equal scores tie."""
        candidates = candidates.sort_by("member")
        top_indices = np.zeros((queries.num_rows, self.count), np.int64)
        top_scores = np.full(top_indices.shape, -np.inf)
        if candidates.num_rows:
            scaled_vectors = to_matrix(candidates["vector"]).T * _SCORE_SCALE
            chunk_size = max(1, MAX_SCORES_PER_BATCH // candidates.num_rows)
            for start in range(0, queries.num_rows, chunk_size):
                chunk = queries.slice(start, chunk_size)
                scores = to_matrix(chunk["vector"]) @ scaled_vectors
                np.rint(scores, out=scores)
                np.copyto(scores, -np.inf, where=~self.eligible(chunk, candidates))
                rows = np.arange(chunk.num_rows)
                for rank in range(self.count):
                    best_cols = scores.argmax(axis=1)
                    top_indices[start + rows, rank], top_scores[start + rows, rank] = (
                        best_cols,
                        scores[rows, best_cols],
                    )
                    scores[rows, best_cols] = -np.inf
        hits = np.nonzero(np.isfinite(top_scores))
        return pa.table(
            {
                "probe": queries["probe"].take(hits[0]),
                "member": candidates["member"].take(top_indices[hits]),
                "score": top_scores[hits] / _SCORE_SCALE + 0.0,
            }
        )

    def _ranked(self, matches: DataFrame) -> DataFrame:
        return top_n_per_group(
            matches, ["probe"], [desc("score"), "member"], self.count
        )


@dataclass(frozen=True)
class _Cells:
    """The non-empty index cells, each with its ``owner`` column value if all of its candidates share one."""

    numbers: np.ndarray
    centres: np.ndarray
    owner: str
    sole_owners: pa.ChunkedArray

    @classmethod
    def of(
        cls, candidates: DataFrame, centroids: np.ndarray, owner_col: str
    ) -> "_Cells":
        sole_owner = when(F.min(owner_col) == F.max(owner_col), F.min(owner_col)).alias(
            "sole_owner"
        )
        cells = candidates.groupBy("cell").agg(sole_owner).toArrow().sort_by("cell")
        cell_ids = cells["cell"].to_numpy()
        return cls(cell_ids, centroids[cell_ids], owner_col, cells["sole_owner"])

    def remoteness(self, queries: pa.Table) -> np.ndarray:
        """Return query-to-cell distance scores, infinite where all of a cell's candidates share the query's owner."""
        is_excluded = pairwise_equal(queries[self.owner], self.sole_owners)
        return np.where(
            is_excluded, np.inf, remoteness(to_matrix(queries["vector"]), self.centres)
        )

    def visits(self, queries: DataFrame, start_rank: int, end_rank: int) -> DataFrame:
        """Explode each query to one row per searchable ``cell`` with distance rank in ``[start_rank, end_rank)``."""
        broadcast_cells = queries.sparkSession.sparkContext.broadcast(vars(self))
        chunk_size = max(1, MAX_SCORES_PER_BATCH // len(self.numbers))

        def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells = _Cells(**broadcast_cells.value)
            for chunk in (
                batch.slice(start, chunk_size)
                for batch in batches
                for start in range(0, batch.num_rows, chunk_size)
            ):
                distances = cells.remoteness(pa.table(chunk))
                nearest = distances.argsort(axis=1, kind="stable")[
                    :, start_rank:end_rank
                ]
                is_searchable = np.isfinite(
                    np.take_along_axis(distances, nearest, axis=1)
                )
                offsets = np.append(0, is_searchable.sum(axis=1).cumsum())
                yield chunk.append_column(
                    "cells",
                    pa.ListArray.from_arrays(
                        offsets, cells.numbers[nearest[is_searchable]]
                    ),
                )

        schema = StructType(
            [*queries.schema, StructField("cells", ArrayType(IntegerType()))]
        )
        return (
            materialize(queries.mapInArrow(add_cells, schema))
            .withColumn("cell", explode("cells"))
            .drop("cells")
        )


def _train_centroids(candidates: DataFrame) -> np.ndarray:
    """Refine randomly initialized centroids with a few k-means iterations on a sample to balance cell sizes."""
    num_rows = candidates.count()
    num_cells = min(math.isqrt(num_rows), MAX_CELLS)
    sample = candidates.sample(
        min(1.0, num_cells * _TRAINING_ROWS_PER_CELL / num_rows), seed=1
    )
    sample = materialize(
        sample.select("vector").distinct().withColumn("weight", lit(1.0))
    )
    centroids = to_matrix(
        sample.orderBy(xxhash64("vector")).limit(num_cells).toArrow()["vector"]
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids = compute_centroids(assign_clusters(sample, centroids))
    return centroids


def _build_match_schema(probe_field: StructField, candidates: DataFrame) -> StructType:
    return StructType(
        [probe_field, candidates.schema["member"], StructField("score", DoubleType())]
    )
