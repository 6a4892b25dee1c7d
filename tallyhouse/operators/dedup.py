"""Deterministic deduplication and ranking that avoids shuffling a whole hot key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    row_number,
    spark_partition_id,
    when,
)

from tallyhouse.functions.text import quoted


def build_dedup_order(
    rows: DataFrame, keys: Sequence[str], version_col: str | None
) -> list[Column]:
    """Build the sort order that determines which row to keep for each key.

    Rows sort by ``version_col`` descending, if present. Ties are broken by the remaining columns
    in schema order, ascending with nulls last, so the result does not depend on partitioning.
    """
    version_order = (
        [desc_nulls_last(quoted(version_col))] if version_col in rows.columns else []
    )
    tiebreak_cols = [
        name for name in rows.columns if name != version_col and name not in keys
    ]
    return version_order + [
        asc_nulls_last(quoted(name)) for name in tiebreak_cols or keys
    ]


def build_precedence_sql(columns: Sequence[str], version_col: str | None) -> str:
    """Build SQL testing if struct ``new`` strictly precedes ``old`` in :func:`build_dedup_order`."""
    cases = []
    for name in sorted(columns, key=lambda name: name != version_col):
        new = f"new.{quoted(name)}"
        old = f"old.{quoted(name)}"
        precedes = f"{new} > {old}" if name == version_col else f"{new} < {old}"
        cases.append(
            f"WHEN {new} IS DISTINCT FROM {old} THEN {old} IS NULL OR {precedes}"
        )
    return f"CASE {' '.join(cases)} END IS TRUE"


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies a small rank limit both before and after the shuffle, so each task shuffles at
    most ``n`` rows per key regardless of its input size.
    """
    window = Window.partitionBy(*map(quoted, keys)).orderBy(*order)
    return rows.withColumn(rank_col, row_number().over(window)).where(
        f"{quoted(rank_col)} <= {n}"
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order. Null keys form their own group."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def dedup_by_key(
    rows: DataFrame, keys: Sequence[str], version_col: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to :func:`build_dedup_order`."""
    return first_per_key(rows, keys, build_dedup_order(rows, keys, version_col))


def flag_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], flag: str
) -> DataFrame:
    """Add a ``flag`` column that is true only for the rows :func:`first_per_key` would keep.

    Rows are first ranked within their input partition, and only each partition's top row per key
    is ranked globally. The rest stay grouped by input partition, which bounds the window size.
    """
    keys = [quoted(key) for key in keys]
    local_window = Window.partitionBy(*keys, "_heat").orderBy(*order)
    global_window = Window.partitionBy(*keys, "_lost_in").orderBy(*order)
    return (
        rows.withColumn("_heat", spark_partition_id())
        .withColumn("_lost_in", when(row_number().over(local_window) > 1, col("_heat")))
        .withColumn(
            flag, col("_lost_in").isNull() & (row_number().over(global_window) == 1)
        )
        .drop("_heat", "_lost_in")
    )
