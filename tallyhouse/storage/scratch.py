"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from tallyhouse.session import scratch_folder
from tallyhouse.storage.compression import build_compressed_writer
from tallyhouse.storage.paths import StoragePath

Materializer = Callable[[DataFrame], DataFrame]


def materialize(rows: DataFrame, compressed: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage. Unlike a checkpoint, it also allows downstream column pruning and
    gives Spark accurate size statistics for choosing a join strategy. If ``compressed`` is set,
    the table uses the same codec as the lake's tables.
    """
    spark = rows.sparkSession
    return _materialize_to_parquet(
        rows, StoragePath(spark, scratch_folder(spark, "step")), compressed
    )


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose scratch tables are deleted on exit."""
    temp_paths: list[StoragePath] = []

    def materialize_temp(rows: DataFrame) -> DataFrame:
        path = StoragePath(spark, scratch_folder(spark, "step"))
        materialized_df = _materialize_to_parquet(rows, path)
        temp_paths.append(path)
        return materialized_df

    try:
        yield materialize_temp
    finally:
        for path in temp_paths:
            path.remove()


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and, in the same pass, count all rows or those matching ``condition``."""
    count_expr = count("*") if condition is None else count_if(condition)
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


def _materialize_to_parquet(
    rows: DataFrame, path: StoragePath, compressed: bool = False
) -> DataFrame:
    writer = build_compressed_writer(rows) if compressed else rows.write
    writer.parquet(str(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path.pattern)
