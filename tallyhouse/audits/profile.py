"""Column profiling for the raw data, computed in one pass per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.text import quoted
from tallyhouse.operators.combine import union_all
from tallyhouse.operators.sketches import SKETCH_BITS, limit_sketch_partitions
from tallyhouse.operators.standardize import get_string_columns
from tallyhouse.session import map_concurrently
from tallyhouse.sources.catalog import TableName
from tallyhouse.sources.extracts import open_source

# HLL sketches support only a few input types, so values are hashed first.
COLUMN_STATS_SQL = """struct(
    count(*) AS row_count,
    count(*) - count({value}) AS null_count,
    {text_figures},
    hll_sketch_estimate(hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {bits}))
        AS approx_distinct)"""
TEXT_STATS_SQL = """
    count_if(trim({value}) = '') AS blank_count,
    count_if(trim({value}) NOT IN ('', {value})) AS padded_count,
    max(length({value})) AS max_length"""
NULL_TEXT_STATS_SQL = """
    bigint(NULL) AS blank_count, bigint(NULL) AS padded_count, int(NULL) AS max_length"""


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column. Only the distinct count is approximate."""
    string_columns = get_string_columns(df)

    def build_stats_sql(name: str) -> str:
        quoted_name = quoted(name)
        text_stats_sql = (
            TEXT_STATS_SQL.format(value=quoted_name)
            if name in string_columns
            else NULL_TEXT_STATS_SQL
        )
        struct_sql = COLUMN_STATS_SQL.format(
            value=quoted_name, text_figures=text_stats_sql, bits=SKETCH_BITS
        )
        return f"{struct_sql} AS {quoted_name}"

    stats_df = limit_sketch_partitions(df).selectExpr(*map(build_stats_sql, df.columns))
    return stats_df.unpivot([], None, "column_name", "figures").select(
        "column_name", "figures.*"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for nulls, blanks, padding, maximum length and distinct count."""
    source = open_source(spark, data_dir)

    def profile_table(name: TableName) -> DataFrame:
        return profile_columns(source.read(name)).select(
            lit(name.table).alias("table_name"), "*"
        )

    return union_all(map_concurrently(spark, profile_table, source.tables()))
