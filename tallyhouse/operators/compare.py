"""Change detection between two versions of a table."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, struct, when

from tallyhouse.functions.text import quoted
from tallyhouse.operators.combine import lookup_join
from tallyhouse.storage.scratch import materialize

ROW_HASH = "row_hash"


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, in order, as a comma-separated string."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def build_row_hash_sql(columns: Sequence[str]) -> str:
    """Build a SQL expression that hashes the given columns."""
    return f"xxhash64({', '.join(map(quoted, columns))})"


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` rows that are not in ``existing``.

    Rows are compared on the ``incoming`` columns with null-safe equality, and only where their
    hashes match. If ``existing`` already has a ``row_hash`` column, it is reused.
    """
    row_hash = expr(build_row_hash_sql(incoming.columns)).alias(ROW_HASH)
    if ROW_HASH not in existing.columns:
        existing = existing.select("*", row_hash)
    # Materialize the hashes so Spark knows whether it can broadcast them and avoid a shuffle.
    hashes = materialize(incoming.select(row_hash).distinct())
    candidates = lookup_join(existing, hashes, ROW_HASH, how="semi")
    return lookup_join(
        incoming.distinct(), candidates, *incoming.columns, how="anti", match_nulls=True
    )


def snapshot_diff(
    old: DataFrame, new: DataFrame, keys: Sequence[str], ignore: Collection[str] = ()
) -> DataFrame:
    """Return one row per key that differs between two snapshots. Both must have unique keys.

    ``change_type`` is ``inserted``, ``deleted`` or ``updated``, and ``changed_columns`` lists the
    updated columns. The ``old`` and ``new`` structs hold the full rows. Comparisons are null-safe.
    """
    changed_columns = concat_matching_names(
        {
            name: expr(f"old.{quoted(name)} IS DISTINCT FROM new.{quoted(name)}")
            for name in new.columns
            if name not in keys and name not in ignore
        }
    )
    before = old.select(*keys, struct("*").alias("old"))
    after = new.select(*keys, struct("*").alias("new"))
    return (
        before.join(after, list(keys), "full")
        .withColumn(
            "change_type",
            expr(
                "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' "
                "ELSE 'updated' END"
            ),
        )
        .withColumn(
            "changed_columns", when(col("change_type") == "updated", changed_columns)
        )
        .where("changed_columns IS DISTINCT FROM ''")
    )
