"""Streaming counts of data quality rule failures in incoming order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.money import safe_divide
from tallyhouse.operators.rules import any_fails
from tallyhouse.plans.specs import get_table_spec
from tallyhouse.session import setting
from tallyhouse.sources.catalog import ORDER_DETAIL
from tallyhouse.storage.lake import Lake
from tallyhouse.streaming.feeds import start_batches

LINE_QUALITY_TABLE = "order_line_quality"
STATE_STORE_PARTITIONS = 8

# Maps each metric to the columns whose rule failures it counts.
FAILURE_METRIC_COLUMNS = {
    "null_id_rows": ("SalesOrderID", "SalesOrderDetailID", "ProductID"),
    "bad_quantity_rows": ("OrderQty",),
    "bad_price_rows": ("UnitPrice",),
    "bad_discount_rows": ("UnitPriceDiscount",),
}


def count_daily_failures(lines_df: DataFrame) -> DataFrame:
    """Count rule failures by modification date for a batch or stream of raw order lines."""
    spec = get_table_spec(ORDER_DETAIL.table)
    counts_df = lines_df.groupBy(
        to_calendar_date("ModifiedDate").alias("modified_day")
    ).agg(
        count("*").alias("row_count"),
        *(
            count_if(any_fails(spec.narrowed_to(columns).rules)).alias(metric)
            for metric, columns in FAILURE_METRIC_COLUMNS.items()
        ),
        count_if(any_fails(spec.rules)).alias("failed_rows"),
    )
    return counts_df.withColumn(
        "failure_rate", safe_divide(col("failed_rows"), col("row_count"))
    )


def start_line_quality_stream(
    lines_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Write daily failure counts after each micro-batch. The state holds one row per day."""

    def write_counts(counts_df: DataFrame, _batch_id: int) -> None:
        lake.gold_table(LINE_QUALITY_TABLE).replace(counts_df)

    # Spark keeps one state store per shuffle partition, and fixes the count when the stream starts.
    with setting(
        lines_df.sparkSession, "spark.sql.shuffle.partitions", STATE_STORE_PARTITIONS
    ):
        return start_batches(
            count_daily_failures(lines_df),
            write_counts,
            lake.state(LINE_QUALITY_TABLE),
            interval,
            output_mode="complete",
        )
