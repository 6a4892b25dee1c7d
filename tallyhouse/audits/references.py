"""Foreign key discovery for the raw tables, since copied data has no foreign key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    sort_array,
    struct,
)

from tallyhouse.functions.text import quoted
from tallyhouse.operators.combine import union_all
from tallyhouse.session import map_concurrently
from tallyhouse.sources.extracts import open_source


def discover_references(
    spark: SparkSession, data_dir: str, min_percent: int = 95
) -> DataFrame:
    """Find candidate foreign keys: bigint columns whose values nearly all occur in another one.

    A pair is listed if at least ``min_percent`` of the first column's non-null rows have a match.
    Column names are ignored, so false positives are possible; a target with unique values is more
    likely to be a key. Each table is read once and no pairwise joins are needed: values are grouped
    by the set of columns they occur in, and the pairs are derived from those few sets.
    """
    source = open_source(spark, data_dir)
    table_names = source.tables()
    candidate_columns, unpivoted_dfs = [], []
    for name, df in zip(table_names, map_concurrently(spark, source.read, table_names)):
        if bigint_columns := [
            column for column, dtype in df.dtypes if dtype == "bigint"
        ]:
            stack_args = ", ".join(
                f"{i}, {quoted(column)}"
                for i, column in enumerate(bigint_columns, len(candidate_columns))
            )
            unpivoted_dfs.append(
                df.selectExpr(
                    f"stack({len(bigint_columns)}, {stack_args}) AS (place, value)"
                )
            )
            candidate_columns += [(name.table, column) for column in bigint_columns]

    pairs_df = (
        union_all(unpivoted_dfs)
        .where("value IS NOT NULL")
        .groupBy("value", "place")
        .agg(count("*").alias("uses"))
        .groupBy("value")
        .agg(sort_array(collect_list(struct("place", "uses"))).alias("holders"))
        .selectExpr("holders.place AS targets", "inline(holders)")
        .groupBy("place", "targets")
        .agg(F.sum("uses").alias("uses"), count("*").alias("values"))
        .withColumn("target", explode("targets"))
        .groupBy("place", "target")
        .agg(
            F.sum("uses").alias("matched_rows"), F.sum("values").alias("shared_values")
        )
    )
    # A column paired with itself gives its non-null row count and distinct count.
    non_null_count = expr("max(IF(place = target, matched_rows, NULL))")
    target_window = Window.partitionBy("target")
    table_lookup, column_lookup = (
        lit(list(labels)) for labels in zip(*candidate_columns)
    )
    candidates_df = pairs_df.select(
        get(table_lookup, "place").alias("table_name"),
        get(column_lookup, "place").alias("column_name"),
        get(table_lookup, "target").alias("target_table"),
        get(column_lookup, "target").alias("target_column"),
        non_null_count.over(Window.partitionBy("place")).alias("checked_rows"),
        "matched_rows",
        "shared_values",
        F.max("shared_values").over(target_window).alias("target_values"),
        non_null_count.over(target_window).alias("target_rows"),
        expr("place <> target AS different"),
    )
    meets_threshold = 100 * col("matched_rows") >= min_percent * col("checked_rows")
    return candidates_df.where(col("different") & meets_threshold).drop("different")
