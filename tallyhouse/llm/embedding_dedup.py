"""Exact near-duplicate search over embeddings, using 8-bit quantized dot products as a prefilter.

A unit vector x equals its scaled code plus a residual of known norm e(x). By the Cauchy-Schwarz
inequality, the dot product of two scaled codes is within e(x) + e(y) + e(x) e(y) of the cosine
similarity. Only pairs whose upper bound reaches the threshold are recomputed in double precision.

Each vector is assigned to the cell of its nearest pivot. Two similar vectors in different cells
both lie near the hyperplane between those pivots, so only such vectors are replicated to cross-cell
tiles. See Das Sarma et al., "ClusterJoin: A Similarity Joins Framework using Map-Reduce" (2014).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, pmod, sequence

from tallyhouse.llm.links import UnionFind, with_connected_components
from tallyhouse.llm.steps import stored
from tallyhouse.llm.vectors import (
    VectorBlock,
    count_blocks_per_cell,
    group_by_dimension,
    sample_by_id_hash,
    map_unit_vectors,
    get_vectors_by_id,
)
from tallyhouse.operators.combine import lookup_join

MAX_QUANTIZED_VALUE = 127
PANEL_ROWS = 1024
MAX_BLOCKS_PER_CELL = 1 << 32

# Allows for rounding error in the bound itself, which is partly computed in single precision.
ROUNDING_TOLERANCE = 1e-5


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    block_rows: int = 16_384,
    max_pivots: int = 4096,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` into connected components.

    Returns one row per ``vec_id`` with ``n_links`` (its number of direct neighbors),
    ``component_id`` (the lowest id in its component) and ``kept`` (whether it has that id).

    Identical vectors are deduplicated first. The rest are partitioned into cells around up to
    ``max_pivots`` sampled vectors, and each cell is hashed into blocks of about ``block_rows``. A
    tile compares two blocks and emits a count and at most one link per vector. Pivots affect only
    performance, not recall. Data with no cluster structure still needs all pairwise dot products.

    Vectors that are null, zero or contain a null or non-finite component are never linked, nor are
    vectors of different dimensions. Rows with the same id count as one vector, and rows with a
    null id are dropped.
    """
    if threshold > 1:
        raise ValueError("No cosine is above 1.")
    vectors = stored(get_vectors_by_id(embeddings))
    distinct = stored(
        vectors.where("vector IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
    )
    tile_links = stored(
        replicate_to_nearby_tiles(distinct, threshold, block_rows, max_pivots)
        .groupBy("dimension", "low_block", "high_block")
        .applyInArrow(
            lambda tile: _link_tile(tile, threshold),
            "first_id long, root_id long, links long",
        )
    )
    link_totals = tile_links.groupBy("first_id").agg(F.sum("links").alias("links"))
    representatives = distinct.withColumnRenamed("vec_id", "first_id")
    link_counts = lookup_join(
        lookup_join(vectors, representatives, "vector"), link_totals, "first_id"
    ).selectExpr(
        "vec_id",
        "coalesce(first_id, vec_id) AS first_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
    )
    return with_connected_components(
        link_counts, "first_id", tile_links.select("first_id", "root_id")
    ).selectExpr("vec_id", "n_links", "component_id", "vec_id = component_id AS kept")


def replicate_to_nearby_tiles(
    vectors: DataFrame, threshold: float, block_rows: int, max_pivots: int
) -> DataFrame:
    """Assign each vector a ``block`` and replicate it to every block pair where it may match."""
    num_vectors = vectors.count()
    sample = sample_by_id_hash(
        vectors, num_vectors, min(math.ceil(num_vectors / block_rows), max_pivots)
    ).toArrow()
    pivots = {
        unit_vectors.shape[1]: unit_vectors
        for _, unit_vectors in group_by_dimension(sample["vector"])
    }
    cells = map_unit_vectors(partial(_find_nearby_cells, pivots, threshold), pa.int32())
    assigned = stored(
        vectors.withColumn("cells", cells).withColumn("cell", col("cells")[0])
    )
    # Small enough to broadcast: at most one row per pivot.
    block_counts = broadcast(count_blocks_per_cell(assigned, block_rows, "blocks"))
    first_block = col("cell").cast("long") * MAX_BLOCKS_PER_CELL
    return (
        assigned.join(block_counts, "cell")
        .withColumn("block", first_block + pmod(F.hash("vec_id"), "blocks"))
        .select(*vectors.columns, "block", explode("cells").alias("cell"))
        .join(block_counts, "cell")
        .withColumn(
            "partner", explode(sequence(first_block, first_block + col("blocks") - 1))
        )
        .selectExpr(
            *(*vectors.columns, "block", "size(vector) AS dimension"),
            *(
                "least(block, partner) AS low_block",
                "greatest(block, partner) AS high_block",
            ),
        )
    )


def _find_nearby_cells(
    pivots: dict[int, np.ndarray], threshold: float, directions: np.ndarray
) -> list[np.ndarray]:
    """Return each vector's home cell, then nearby cells. A dimension without pivots has one cell."""
    dimension = directions.shape[1]
    centers = pivots.get(dimension, np.eye(1, dimension))
    cosines = directions @ centers.T
    home_cells = cosines.argmax(axis=1)
    pivot_distances = np.sqrt(np.maximum(2 - 2 * centers[home_cells] @ centers.T, 0))
    margins = math.sqrt(2 - 2 * threshold) * pivot_distances + ROUNDING_TOLERANCE
    is_nearby = cosines.max(axis=1, keepdims=True) - cosines <= margins
    is_nearby[np.arange(len(home_cells)), home_cells] = False
    return [
        np.append(cell, np.flatnonzero(row)).astype(np.int32)
        for cell, row in zip(home_cells, is_nearby)
    ]


class QuantizedVectors:
    """Unit vectors quantized to int8, with a scale and quantization error norm per vector."""

    def __init__(self, directions: np.ndarray):
        self.scales = np.abs(directions).max(axis=1) / MAX_QUANTIZED_VALUE
        self.codes = np.rint(directions / self.scales[:, None]).astype(np.int8)
        self.errors = np.linalg.norm(
            directions - self.codes * self.scales[:, None], axis=1
        )
        # Float multiplication is fastest, and is exact while dot products fit in the mantissa.
        fits_float32 = directions.shape[1] * MAX_QUANTIZED_VALUE**2 < 2**24
        self.exact_type = np.float32 if fits_float32 else np.float64

    def possibly_above(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (``left``, ``right``) row pairs whose cosine may reach the threshold."""
        cutoff = threshold - ROUNDING_TOLERANCE
        dtype = self.exact_type
        products = self.codes[left].astype(dtype) @ self.codes[right].astype(dtype).T
        products *= self.scales[right].astype(dtype)
        is_candidate = (
            self._ceiling(left, products.max(axis=1), self.errors[right].max())
            >= cutoff
        )
        left = left[is_candidate]
        upper_bounds = self._ceiling(
            left[:, None], products[is_candidate], self.errors[right]
        )
        rows, columns = np.nonzero(upper_bounds >= cutoff)
        return left[rows], right[columns]

    def _ceiling(
        self, rows: np.ndarray, products: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        return (
            self.scales[rows] * products
            + self.errors[rows]
            + (1 + self.errors[rows]) * errors
        )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and local component root for each vector with a link in this tile."""
    vectors = VectorBlock.of(tile)
    copies = tile["copies"].to_numpy()
    quantized = QuantizedVectors(vectors.directions())
    blocks = tile["block"].to_numpy()
    union_find = UnionFind(tile.num_rows)
    link_counts = np.zeros(tile.num_rows, np.int64)
    block_pair = tile["low_block"][0].as_py(), tile["high_block"][0].as_py()
    for rows, columns in _iter_panels(blocks, *block_pair):
        left, right = quantized.possibly_above(rows, columns, threshold)
        is_unique_pair = (left < right) | (blocks[left] != blocks[right])
        left = left[is_unique_pair]
        right = right[is_unique_pair]
        is_match = vectors.cosines(left, vectors, right) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find.link(left, right)
    result = {
        "first_id": vectors.ids,
        "root_id": vectors.ids[union_find.roots],
        "links": link_counts,
    }
    return pa.table(result).filter(link_counts > 0)


def _iter_panels(
    blocks: np.ndarray, low: int, high: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index batches covering two blocks' cross product, or one block's upper triangle."""
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    for row in range(0, len(left), PANEL_ROWS):
        for column in range(row if low == high else 0, len(right), PANEL_ROWS):
            yield left[row : row + PANEL_ROWS], right[column : column + PANEL_ROWS]
