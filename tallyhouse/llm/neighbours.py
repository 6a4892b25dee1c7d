"""Approximate nearest neighbour search using Gaussian random projections and kd-trees.

Under m such projections, a squared distance is multiplied by a chi-square variable with m degrees
of freedom. The search expands its radius around the projected query and scores each candidate
exactly. It stops once any point closer than the current top-k would have been visited with high
probability. See Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High
Dimensional Euclidean Space with a Tiny Index" (2014).

The top levels of the tree partition the vectors across tasks. A query first searches one block of
its own cell, and then probes only the cells within the radius given by the stopping criterion.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.steps import stored
from tallyhouse.llm.vectors import (
    VectorBlock,
    count_blocks_per_cell,
    sample_by_id_hash,
    map_unit_vectors,
    get_vectors_by_id,
)

NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
LEAF_SIZE = 256
SAMPLE_POINTS_PER_CELL = 32

# The initial squared search radius and its maximum growth factor per iteration.
FIRST_STEP, STEP_GROWTH = 0.25, 2.0

# Projections are rounded to this grid so that distances are exact and no point is visited twice.
GRID_STEP = 2.0**-16


def find_nearest_neighbours(
    queries: DataFrame,
    embeddings: DataFrame,
    count: int = 5,
    num_projections: int = 12,
    confidence: float = 0.95,
    block_rows: int = 16_384,
    sample_rows: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``count`` embeddings for each query by cosine similarity.

    Rows have ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine as ``score``. Ties
    go to the lower id, and a query never matches its own id. Each true neighbour is found with a
    probability of at least ``confidence``.

    The cells are fitted on at most ``sample_rows`` projected points and hold every distinct vector.
    Among duplicate vectors, only the ``count`` + 1 lowest ids can appear in a result, so the rest
    are dropped. The vectors and the queries of a cell are both hashed into blocks of about
    ``block_rows``: neither side is broadcast, and task size stays bounded for skewed cells.

    Vectors that are null, zero, lack an id or have a null or non-finite component are ignored.
    Rows are deduplicated by id, and only vectors of the same dimension are compared.
    """
    if not 0 < confidence < 1 or count < 1:
        raise ValueError(
            "confidence must lie between 0 and 1, and count must be positive."
        )
    params = SearchParams(
        count, num_projections, chi_square_quantile(confidence, num_projections), seed
    )
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = (
        _get_valid_vectors(embeddings)
        .withColumn("copy", duplicate_rank)
        .where(col("copy") <= count + 1)
    )
    index = VectorIndex(candidates.drop("copy"), params, block_rows, sample_rows)

    assigned_queries = stored(index.located(_get_valid_vectors(queries)))
    no_threshold = lit(-math.inf)
    initial_neighbours = stored(
        index.answers(
            assigned_queries.withColumns({"bar": no_threshold, "index_block": lit(0)})
        )
    )
    thresholds = initial_neighbours.groupBy(col("query_id").alias("vec_id")).agg(
        when(F.count("*") == count, F.min("score")).alias("bar")
    )
    bounded_queries = assigned_queries.join(thresholds, "vec_id", "left").withColumn(
        "bar", coalesce("bar", no_threshold)
    )
    neighbours = initial_neighbours.union(
        index.answers(index.further_visits(bounded_queries))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = neighbours.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= count)


@dataclass(frozen=True)
class SearchParams:
    """Per-task search parameters. ``stop`` is the chi-square quantile of the stopping criterion."""

    count: int
    projections: int
    stop: float
    seed: int

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Apply the random projection to unit vectors and round the result to the grid."""
        shape = unit_vectors.shape[1], self.projections
        projection_matrix = np.random.default_rng(self.seed).standard_normal(shape)
        return np.rint(unit_vectors @ projection_matrix / GRID_STEP) * GRID_STEP

    def reach(self, cosine: np.ndarray | Column) -> np.ndarray | Column:
        """Return a high-probability bound on the squared projected distance for this cosine."""
        return self.stop * (2 - 2 * cosine)

    def in_block(self, query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        """Return each query's top-k neighbours within one index block.

        The radius expands until it covers the ``reach`` of the query's k-th best score or of its
        score threshold ``bar``.
        """
        if not query_table.num_rows or not index_table.num_rows:
            return NEIGHBOUR_SCHEMA.empty_table()
        query_table = query_table.sort_by("vec_id")
        queries = VectorBlock.of(query_table)
        indexed = VectorBlock.of(index_table.sort_by("vec_id"))
        thresholds = query_table["bar"].to_numpy()
        query_points = self.project(queries.directions())
        points = self.project(indexed.directions())
        tree = KdTree(points, np.arange(len(points)))
        top_k = _TopKCandidates(len(query_points), self.count)
        max_radii = tree.farthest(query_points)
        active = np.arange(len(query_points))
        inner = np.full(len(query_points), -1.0)
        outer = np.full(len(query_points), FIRST_STEP)
        while active.size:
            for query_rows, index_rows in tree.between(
                query_points, active, inner, outer
            ):
                not_self = queries.ids[query_rows] != indexed.ids[index_rows]
                query_rows = query_rows[not_self]
                index_rows = index_rows[not_self]
                top_k.offer(
                    query_rows,
                    indexed.ids[index_rows],
                    queries.cosines(query_rows, indexed, index_rows),
                )
            stop_radii = np.minimum(
                self.reach(np.maximum(top_k.scores[:, -1], thresholds)), max_radii
            )
            active = active[outer[active] < stop_radii[active]]
            inner = outer
            outer = np.minimum(outer * STEP_GROWTH, stop_radii)
        columns = [
            queries.ids.repeat(self.count),
            top_k.ids.ravel(),
            top_k.scores.ravel(),
        ]
        meets_threshold = np.isfinite(top_k.scores) & (
            top_k.scores >= thresholds[:, None]
        )
        return pa.table(columns, schema=NEIGHBOUR_SCHEMA).filter(
            meets_threshold.ravel()
        )


class VectorIndex:
    """Vectors partitioned by cell and block. Only tables with one row per cell are broadcast."""

    def __init__(
        self,
        vectors: DataFrame,
        params: SearchParams,
        block_rows: int,
        sample_rows: int,
    ):
        self._search = params
        self._block_rows = block_rows
        self._point = map_unit_vectors(params.project, pa.float64())
        vectors = stored(vectors.withColumn("point", self._point))
        num_vectors = vectors.count()
        sample = (
            sample_by_id_hash(vectors, num_vectors, sample_rows)
            .select("point")
            .toArrow()["point"]
        )
        num_cells = min(
            math.ceil(num_vectors / block_rows), len(sample) // SAMPLE_POINTS_PER_CELL
        )
        self._cells = KdPartitioner(
            _to_matrix(sample, params.projections), range(max(num_cells, 1))
        )
        assigned = stored(
            vectors.select("vec_id", "vector", self._own_cell().alias("cell"))
        )
        self._sizes = broadcast(
            count_blocks_per_cell(assigned, block_rows, "index_blocks")
        )
        block_id = pmod(F.hash("vec_id"), "index_blocks")
        self._members = assigned.join(self._sizes, "cell").withColumn(
            "index_block", block_id
        )

    def located(self, queries: DataFrame) -> DataFrame:
        """Add each query's projected ``point`` and the ``cell`` that contains it."""
        return queries.withColumn("point", self._point).withColumn(
            "cell", self._own_cell()
        )

    def further_visits(self, queries: DataFrame) -> DataFrame:
        """Replicate each located query to the blocks that may meet its score threshold ``bar``.

        The first block of the query's own cell is skipped because it has already been searched.
        """
        radius = greatest(self._search.reach(col("bar")), lit(FIRST_STEP))
        routed_queries = stored(
            queries.withColumn("cells", self._cells_within(radius)).drop("point")
        )
        return (
            routed_queries.withColumnRenamed("cell", "own_cell")
            .withColumn("cell", explode("cells"))
            .join(self._sizes, "cell")
            .withColumn("index_block", _explode_block_ids("index_blocks"))
            .where("cell != own_cell OR index_block > 0")
        )

    def answers(self, probes: DataFrame) -> DataFrame:
        """Return each query's top-k neighbours in every ``cell`` and ``index_block`` it probes."""
        params = self._search
        group_keys = ("cell", "index_block", "query_block", "dimension")
        probe_counts = probes.groupBy("cell", "index_block").count().groupBy("cell")
        num_blocks = (
            ceil(F.max("count") / self._block_rows).cast("int").alias("query_blocks")
        )
        blocks_per_cell = broadcast(probe_counts.agg(num_blocks))

        def group_by_block(
            rows: DataFrame, query_block: Column, *extra_columns: str
        ) -> GroupedData:
            rows = rows.join(blocks_per_cell, "cell").withColumn(
                "query_block", query_block
            )
            rows = rows.withColumn("dimension", size("vector"))
            return rows.select(*group_keys, "vec_id", "vector", *extra_columns).groupBy(
                *group_keys
            )

        return (
            group_by_block(probes, pmod(F.hash("vec_id"), "query_blocks"), "bar")
            .cogroup(group_by_block(self._members, _explode_block_ids("query_blocks")))
            .applyInArrow(
                lambda queries, indexed: params.in_block(queries, indexed),
                from_arrow_schema(NEIGHBOUR_SCHEMA),
            )
        )

    def _own_cell(self) -> Column:
        return self._cells_within(lit(-1.0))[0]

    def _cells_within(self, radius: Column) -> Column:
        partitioner = self._cells
        num_projections = self._search.projections

        @arrow_udf("array<int>")
        def find_cells(points: pa.Array, radii: pa.Array) -> pa.Array:
            in_range = partitioner.within(
                _to_matrix(points, num_projections), radii.to_numpy()
            )
            cell_ids = [np.flatnonzero(row).astype(np.int32) for row in in_range]
            return pa.array(cell_ids, pa.list_(pa.int32()))

        return find_cells("point", radius)


class KdPartitioner:
    """The top levels of a kd-tree: numbered cells that cover all space and split a sample evenly."""

    def __init__(self, sample: np.ndarray, cell_ids: range):
        self.numbers, self.halves = cell_ids, []
        if mid := len(cell_ids) // 2:
            self.axis = sample.var(axis=0).argmax()
            sorted_sample = sample[np.argsort(sample[:, self.axis], kind="stable")]
            left, right = np.split(sorted_sample, [len(sample) * mid // len(cell_ids)])
            self.edge = right[0, self.axis]
            self.halves = [
                KdPartitioner(left, cell_ids[:mid]),
                KdPartitioner(right, cell_ids[mid:]),
            ]

    def within(self, query_points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a mask of the cells that contain each query or come within its squared radius."""
        in_range = np.zeros((len(query_points), self.numbers.stop), bool)
        stack = [(self, np.arange(len(query_points)), np.zeros(query_points.shape))]
        while stack:
            node, active, axis_distances = stack.pop()
            if not node.halves:
                in_range[active, node.numbers.start] = True
            elif active.size:
                offsets = query_points[active, node.axis] - node.edge
                for child, same_side in zip(node.halves, (offsets < 0, offsets >= 0)):
                    child_distances = axis_distances.copy()
                    child_distances[~same_side, node.axis] = np.square(
                        offsets[~same_side]
                    )
                    should_visit = same_side | (
                        child_distances.sum(axis=1) <= radii[active]
                    )
                    stack.append(
                        (child, active[should_visit], child_distances[should_visit])
                    )
        return in_range


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""

    def cdf(value: float) -> float:
        half = value / 2
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(n * math.log(half) - half - math.lgamma(n + 1)) for n in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


class KdTree:
    """A kd-tree over the given ``rows`` of ``points``, split at the median of the widest axis."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.points = points
        self.rows = rows
        self.halves = []
        self.low = points[rows].min(axis=0)
        self.high = points[rows].max(axis=0)
        if len(rows) > LEAF_SIZE:
            order = np.argsort(
                points[rows, np.argmax(self.high - self.low)], kind="stable"
            )
            self.halves = [
                KdTree(points, child_rows)
                for child_rows in np.array_split(rows[order], 2)
            ]

    def between(
        self,
        query_points: np.ndarray,
        active: np.ndarray,
        inner: np.ndarray,
        outer: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of ``active`` queries and rows at a squared distance in (inner, outer]."""
        active_points = query_points[active]
        box_distances = np.square(
            active_points - np.clip(active_points, self.low, self.high)
        ).sum(axis=1)
        active = active[box_distances <= outer[active]]
        if active.size and self.halves:
            for child in self.halves:
                yield from child.between(query_points, active, inner, outer)
        elif active.size:
            active_points = query_points[active]
            leaf_points = self.points[self.rows]
            distances = (
                np.square(leaf_points).sum(axis=1) - 2 * active_points @ leaf_points.T
            )
            distances += np.square(active_points).sum(axis=1, keepdims=True)
            in_range = (distances > inner[active, None]) & (
                distances <= outer[active, None]
            )
            query_indices, point_indices = np.nonzero(in_range)
            yield active[query_indices], self.rows[point_indices]

    def farthest(self, query_points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each query to the farthest bounding box corner."""
        return np.square(
            np.maximum(query_points - self.low, self.high - query_points)
        ).sum(axis=1)


class _TopKCandidates:
    """The running top-k candidates for each query, sorted by descending score."""

    def __init__(self, num_queries: int, count: int):
        self.scores = np.full((num_queries, count), -np.inf)
        self.ids = np.zeros((num_queries, count), np.int64)

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        count = self.ids.shape[1]
        kth_scores = self.scores[query_rows, -1]
        is_better = (scores > kth_scores) | (
            (scores == kth_scores) & (ids < self.ids[query_rows, -1])
        )
        changed = np.unique(query_rows[is_better])
        query_rows = np.concatenate([query_rows[is_better], changed.repeat(count)])
        ids = np.concatenate([ids[is_better], self.ids[changed].ravel()])
        scores = np.concatenate([scores[is_better], self.scores[changed].ravel()])
        order = np.lexsort((ids, -scores, query_rows))
        top_indices = order[
            np.searchsorted(query_rows[order], changed)[:, None] + np.arange(count)
        ]
        self.ids[changed], self.scores[changed] = ids[top_indices], scores[top_indices]


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return get_vectors_by_id(embeddings).where("vector IS NOT NULL")


def _to_matrix(points: pa.Array, num_projections: int) -> np.ndarray:
    return pc.list_flatten(points).to_numpy().reshape(-1, num_projections)


def _explode_block_ids(block_count_column: str) -> Column:
    return explode(sequence(lit(0), col(block_count_column) - 1))
