"""Append-only ingestion streams: CSV files into bronze and log events into silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.branch_orders import BRANCH_ORDER, ORDER_FILE_LAYOUT
from tallyhouse.operators.compare import ROW_HASH, build_row_hash_sql, find_new_rows
from tallyhouse.plans.cleaning import standardize
from tallyhouse.plans.specs import TableSpec
from tallyhouse.sources.catalog import EVENT_LOG
from tallyhouse.sources.csv_files import read_lines
from tallyhouse.storage.lake import Lake
from tallyhouse.storage.paths import StoragePath
from tallyhouse.storage.table import with_layout_column
from tallyhouse.streaming.feeds import start_batches

# UpdatedBy holds a login name, although the column's name contains "date".
EVENT_SPEC = TableSpec(not_dates=("UpdatedBy",))


def start_order_file_stream(
    source_dir: str, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Ingest each branch order file into bronze exactly once, quarantining malformed lines.

    Each micro-batch overwrites its own partition of both tables, so retries are idempotent.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        for layer, df in (
            (lake.bronze, ORDER_FILE_LAYOUT.well_formed(batch_df)),
            (lake.quarantine, ORDER_FILE_LAYOUT.malformed(batch_df)),
        ):
            output_df = with_layout_column(df, "batch", str(batch_id))
            layer.table(BRANCH_ORDER).replace_partitions(output_df, "batch", [batch_id])

    lines_df = read_lines(StoragePath(lake.spark, source_dir), streaming=True)
    return start_batches(lines_df, ingest_batch, lake.state("order_files"), interval)


def build_landing_report(lake: Lake) -> DataFrame:
    """Count the landed and quarantined records for each branch order file."""
    landed_df = lake.bronze.read(BRANCH_ORDER).selectExpr(
        "source_file", "TRUE AS landed"
    )
    quarantined_df = lake.quarantine.read(BRANCH_ORDER).selectExpr(
        "source_file", "FALSE AS landed"
    )
    return (
        landed_df.union(quarantined_df)
        .groupBy("source_file")
        .agg(
            expr("count_if(landed) AS landed_rows"),
            expr("count_if(NOT landed) AS quarantined_rows"),
        )
    )


def start_event_log_stream(
    events_df: DataFrame,
    lake: Lake,
    interval: str | None = None,
    days_per_partition: int = 1,
) -> StreamingQuery:
    """Append deduplicated log events to silver, regardless of how late duplicates arrive.

    Duplicates share an event time, so each micro-batch reads only the partitions for its event
    dates and compares full rows only when a stored hash matches. The stream preserves login names
    that a refresh parses as dates, so it cannot continue a log table written by a refresh.
    """
    log_table = lake.silver.table(EVENT_LOG)
    partition_col = f"event_days_{days_per_partition}"
    partition_expr = (
        f"int(coalesce(unix_date(date(EventDate)), 0) div {days_per_partition})"
    )

    def append_new_events(batch_df: DataFrame, _batch_id: int) -> None:
        new_df = batch_df.distinct()
        log_table.settle()
        if log_table.exists():
            partitions = [
                value
                for (value,) in batch_df.selectExpr(partition_expr).distinct().collect()
            ]
            new_df = find_new_rows(
                batch_df,
                log_table.latest_versions(
                    {partition_col: partitions}, reveal=[ROW_HASH]
                ),
            )
        hashed_df = with_layout_column(
            new_df, ROW_HASH, build_row_hash_sql(batch_df.columns)
        )
        log_table.append(
            with_layout_column(hashed_df, partition_col, partition_expr).hint(
                "rebalance", partition_col
            ),
            partition_col,
        )

    cleaned_df = standardize(events_df, EVENT_SPEC)
    return start_batches(
        cleaned_df, append_new_events, lake.state("event_log"), interval
    )
