"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from tallyhouse.functions.text import quoted


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    The result equals ``df.join(lookup_df, keys, how)`` for inner, left, semi and anti joins, but
    the plan differs. Adaptive query execution (AQE) splits a hot key only if the join has its own
    shuffles. A plain join loses those when the preceding or following step is partitioned by the
    same key, as a deduplicated dimension is. This function compares the keys with expressions that
    require a different partitioning, which preserves the shuffles. Spark still broadcasts
    ``lookup_df`` if it is small enough.

    Null keys never match unless ``match_nulls`` is set.
    """
    aliases = {
        key: get_unique_column_name(f"_entry_{i}", df, lookup_df)
        for i, key in enumerate(keys)
    }

    def build_equality_sql(key: str, alias: str) -> str:
        if match_nulls:
            return f"{quoted(key)} <=> {alias}"
        if all(
            isinstance(side.schema[key].dataType, IntegralType)
            for side in (df, lookup_df)
        ):
            # Bitwise complements are still plain integers, which Spark hashes and sorts fastest.
            return f"~{quoted(key)} = ~{alias}"
        return f"{quoted(key)} <=> {alias} AND {alias} IS NOT NULL"

    condition = expr(
        " AND ".join(build_equality_sql(key, alias) for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def get_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix a lowercase ``name`` with underscores until it collides with no column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
