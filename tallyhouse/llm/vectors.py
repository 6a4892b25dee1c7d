"""Helpers for processing embeddings as Spark rows and as NumPy blocks within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    exists,
    forall,
    greatest,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

COMPONENT_BATCH_SIZE = 1 << 16
VECTOR_BATCH_SIZE = 1024


def get_vectors_by_id(embeddings: DataFrame) -> DataFrame:
    """Deduplicate embeddings to one ``vector`` per ``vec_id``, dropping rows with a null id.

    A vector is valid if its components are finite and not all zero. Each id gets its
    lexicographically smallest valid vector, or null if it has none.
    """
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    return (
        embeddings.where("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(when(is_valid, col("embedding"))).alias("vector"))
    )


def sample_by_id_hash(
    vectors: DataFrame, total_rows: int, sample_size: int
) -> DataFrame:
    """Sample at most ``sample_size`` of ``total_rows`` rows deterministically by id hash."""
    id_hash = xxhash64("vec_id")
    stride = max(total_rows // (2 * sample_size + 32), 1)
    return vectors.where(id_hash % stride == 0).orderBy(id_hash).limit(sample_size)


def count_blocks_per_cell(df: DataFrame, block_rows: int, output_col: str) -> DataFrame:
    """Count the blocks of about ``block_rows`` rows in each ``cell``, as ``output_col``."""
    num_blocks = greatest(F.round(count("*") / block_rows).cast("int"), lit(1))
    return df.groupBy("cell").agg(num_blocks.alias(output_col))


def map_unit_vectors(
    func: Callable[[np.ndarray], Iterable], element_type: pa.DataType
) -> Column:
    """Map each ``vector`` to a list, calling ``func`` on batches of same-dimension unit vectors."""

    @arrow_udf(from_arrow_type(pa.list_(element_type)))
    def map_batch(vectors: pa.Array) -> pa.Array:
        results = {}
        for indices, unit_vectors in group_by_dimension(vectors):
            for start in range(0, len(indices), VECTOR_BATCH_SIZE):
                batch = slice(start, start + VECTOR_BATCH_SIZE)
                results.update(zip(indices[batch].tolist(), func(unit_vectors[batch])))
        return pa.array(
            [results[i] for i in range(len(vectors))], pa.list_(element_type)
        )

    return map_batch("vector")


def group_by_dimension(vectors: pa.Array) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector dimension."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, VectorBlock.of(
            pa.table({"vec_id": indices, "vector": vectors.take(indices)})
        ).directions()


class VectorBlock(NamedTuple):
    """A block of double-precision vectors with the same dimension."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> VectorBlock:
        """Read ``vec_id`` and ``vector``. Scaling by powers of two is exact and avoids overflow."""
        flat = pc.list_flatten(table["vector"]).cast(pa.float64(), safe=False)
        values = flat.to_numpy().reshape(table.num_rows, -1)
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt(np.einsum("ij,ij->i", values, values))
        return cls(table["vec_id"].to_numpy(), values, norms)

    def directions(self) -> np.ndarray:
        """Return the vectors normalized to unit length."""
        return self.values / self.norms[:, None]

    def cosines(
        self, rows: np.ndarray, other: VectorBlock, other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity of each aligned pair in ``rows`` and ``other_rows``."""
        dot_products = np.empty(len(rows))
        batch_size = max(COMPONENT_BATCH_SIZE // self.values.shape[1], 1)
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            pairs = self.values[rows[batch]], other.values[other_rows[batch]]
            dot_products[batch] = np.einsum("ij,ij->i", *pairs)
        return dot_products / (self.norms[rows] * other.norms[other_rows])
