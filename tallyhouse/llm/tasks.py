"""Helpers for sending size-limited text batches and broadcast models to Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.documents import text_bytes

Item = TypeVar("Item")

CHUNK_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size to ``CHUNK_BYTES`` and return ``df`` unchanged.

    With Spark's default, each task holds several off-heap copies of a 64 MB batch. An explicitly
    configured size is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)
    return df


class PerWorker:
    """A value built lazily from broadcast arguments and cached per Python worker across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *ingredients: Any
    ):
        self._build = factory
        self._cell = spark.sparkContext.broadcast({"ingredients": ingredients})

    def get(self) -> Any:
        """Return the cached value, building it on first use. Call this inside a task."""
        cache = self._cell.value
        if "value" not in cache:
            cache["value"] = self._build(*cache["ingredients"])
        return cache["value"]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as Python tuples, converting one row at a time."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch with the given schema."""
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )


def iter_chunks(
    items: Iterable[Item],
    size_fn: Callable[[Item], int],
    target_size: int = CHUNK_BYTES,
) -> Iterator[list[Item]]:
    """Yield chunks of consecutive items, ending each once it reaches or exceeds ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += max(size_fn(item), 1)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def score_texts(score_fn: Callable[[list[bytes]], np.ndarray]) -> Column:
    """Score the ``text`` column by calling ``score_fn`` on chunks of about ``CHUNK_BYTES``."""

    @arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        scores = [
            score_fn(chunk)
            for chunk in iter_chunks((text.as_py() for text in texts), len)
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score_batch(text_bytes())
