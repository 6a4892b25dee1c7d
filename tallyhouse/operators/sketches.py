"""Approximate distinct counts from mergeable HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tallyhouse.operators.combine import union_all

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
MAX_SKETCH_TASKS = 10_000


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since a single task merges all the partial sketches."""
    return df.coalesce(MAX_SKETCH_TASKS)


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate non-null integer, string or binary values into a HyperLogLog sketch."""
    return hll_sketch_agg(column, SKETCH_BITS)


def estimate_rolling_distinct(
    dates: DataFrame, sketches: DataFrame, spans: Mapping[str, int]
) -> DataFrame:
    """Estimate distinct counts over trailing windows ending on each ``full_date`` in ``dates``.

    ``sketches`` has one ``sketch`` per ``full_date``. ``spans`` maps each output column name to
    its window length in days.

    A sliding frame would merge a full window of sketches for every date. Instead, the calendar is
    split into blocks of the window length. Each window is then a suffix of one block plus a prefix
    of the next, and both are cumulative unions that need only one merge per day.
    """
    combined = union_all(
        [sketches, dates.selectExpr("full_date", "TRUE AS is_question")]
    )
    exploded = (
        combined.withColumn("span", explode(lit(sorted(set(spans.values())))))
        .withColumn("is_tail", explode(lit([False, True])))
        .selectExpr(
            "*",
            "unix_date(full_date) - IF(is_tail AND is_question, span - 1, 0) AS day",
        )
    )
    block_window = Window.partitionBy(
        "span", "is_tail", expr("floor(day / span)")
    ).orderBy(expr("IF(is_tail, -day, day)"))
    partial_sketches = exploded.select(
        "full_date",
        "span",
        "is_question",
        count("sketch").over(block_window).alias("merged"),
        hll_union_agg("sketch").over(block_window).alias("half"),
    ).where("is_question")

    def estimate(span: int) -> Column:
        partial_sketch = expr(f"IF(span = {span} AND merged > 0, half, NULL)")
        return hll_sketch_estimate(hll_union_agg(partial_sketch))

    return partial_sketches.groupBy("full_date").agg(
        *(estimate(n).alias(name) for name, n in spans.items())
    )
