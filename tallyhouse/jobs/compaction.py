"""Compaction of tables with many small files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, input_file_name

from tallyhouse.functions.money import total_money
from tallyhouse.functions.text import quoted
from tallyhouse.session import map_concurrently, setting
from tallyhouse.storage.lake import Lake
from tallyhouse.storage.table import Table

# Partition limit for coalescing, since each task buffers one output file per partition in memory.
SMALL_PARTITION_COUNT = 8
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
FILE_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def compact(table: Table, partition_by: str) -> None:
    """Compact the table and partition it by ``partition_by``, leaving its rows unchanged.

    The target file size is ``spark.sql.adaptive.advisoryPartitionSizeInBytes``. Small files that
    mix a few partition values are coalesced without a shuffle: each task reads enough of them to
    fill one file per value. Any other table is rebalanced, which merges small partitions and splits
    large ones across tasks. A failed rewrite leaves the table unchanged.
    """
    table.settle()
    if task_count := _get_coalesce_task_count(table, partition_by):
        # One concurrent writer per partition value also avoids a sort within each task.
        with setting(table.spark, OPEN_FILES_SETTING, SMALL_PARTITION_COUNT + 1):
            table.replace(table.read().coalesce(task_count), partition_by)
    else:
        table.replace(table.read().hint("rebalance", partition_by), partition_by)


def _get_coalesce_task_count(table: Table, partition_by: str) -> int | None:
    """Return the task count for compacting without a shuffle, or None if that is not possible."""
    if table.partition_column() or table.corrections.key():
        return None
    df, spark = table.read(), table.spark
    partition_count = df.select(quoted(partition_by)).distinct().count()
    if not 0 < partition_count <= SMALL_PARTITION_COUNT:
        return None
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    task_count = (
        table.path.usage().bytes
        // (partition_count * parse_bytes(spark.conf.get(FILE_SIZE_SETTING)))
        + 1
    )
    return task_count if task_count * partition_count < len(df.inputFiles()) else None


def compact_all_corrections(lake: Lake) -> None:
    """Compact load and stream corrections into silver and gold tables, leaving rows unchanged."""
    tables = [
        layer.table(name)
        for layer in (lake.silver, lake.gold)
        for name in layer.tables()
    ]
    map_concurrently(lake.spark, lambda table: table.fold_corrections(), tables)


def compact_sales_fact(fact_table: Table) -> DataFrame:
    """Compact the sales fact into order year partitions and report their totals and file counts."""
    compact(fact_table, "order_year")
    lines = fact_table.read().withColumn("file", input_file_name())
    return lines.groupBy("order_year").agg(
        count("*").alias("line_count"),
        F.sum("order_qty").alias("units_sold"),
        total_money("net_sales_amount").alias("net_sales"),
        count_distinct("file").alias("file_count"),
    )
