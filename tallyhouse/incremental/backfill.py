"""Backfill selected months of the sales fact."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tallyhouse.functions.money import total_money
from tallyhouse.operators.combine import lookup_join
from tallyhouse.plans.cleaning import clean_columns
from tallyhouse.plans.facts import (
    HEADER_COLUMNS,
    LINE_COLUMNS,
    join_order_lines,
    sales_fact,
)
from tallyhouse.plans.model import RawModel, with_gold_timestamp
from tallyhouse.plans.specs import get_table_spec
from tallyhouse.plans.summaries import MONTH_KEY
from tallyhouse.sources.catalog import ORDER_DETAIL, Source
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Table, with_layout_column

PERIOD = "order_period"
PERIOD_SQL = "year(order_date) * 100 + month(order_date)"


class MonthlyFact:
    """The sales fact table partitioned by order month. A period is a month in yyyyMM format."""

    def __init__(self, table: Table):
        self.table = table

    def build(self, source: Source) -> None:
        """Rebuild the entire fact table from the raw tables."""
        self.table.replace(_rebalance_by_period(RawModel(source).fact_sales), PERIOD)

    def reprocess(self, source: Source, periods: Collection[int]) -> None:
        """Recompute the given months from the raw tables and overwrite only those partitions.

        If a correction moves an order out of these months, it appears in its new month only after
        that month is also reprocessed. Pending corrections from earlier loads are merged first.
        """
        self.table.fold_corrections()
        model = RawModel(source)
        headers_df = materialize(
            model.headers(*HEADER_COLUMNS).where(_period_column().isin(list(periods)))
        )
        raw_lines_df = _get_order_lines(headers_df, source.read(ORDER_DETAIL))
        lines_df = clean_columns(
            raw_lines_df, get_table_spec(ORDER_DETAIL.table), *LINE_COLUMNS
        )
        fact_df = with_gold_timestamp(
            sales_fact(join_order_lines(lines_df, headers_df)), model.run_time
        )
        self.table.replace_partitions(_rebalance_by_period(fact_df), PERIOD, periods)

    def month_report(self, reprocessed_periods: Collection[int]) -> DataFrame:
        """Summarize lines, orders, units and net sales by month, flagging reprocessed months."""
        is_reprocessed = (
            _period_column().isin(list(reprocessed_periods)).alias("reprocessed")
        )
        return (
            self.table.read()
            .groupBy(*MONTH_KEY, is_reprocessed)
            .agg(
                count("*").alias("line_count"),
                count_distinct("sales_order_id").alias("order_count"),
                F.sum("order_qty").alias("units_sold"),
                total_money("net_sales_amount").alias("net_sales"),
            )
        )


def _get_order_lines(headers_df: DataFrame, raw_lines_df: DataFrame) -> DataFrame:
    """Return the raw lines for the given orders.

    Order IDs increase over time, so filtering on their range enables file skipping.
    """
    order_ids_df = headers_df.selectExpr("sales_order_id AS SalesOrderID")
    min_id, max_id = order_ids_df.agg(
        F.min("SalesOrderID"), F.max("SalesOrderID")
    ).first()
    in_range_df = raw_lines_df.where(col("SalesOrderID").between(min_id, max_id))
    return lookup_join(in_range_df, order_ids_df, "SalesOrderID", how="semi")


def _period_column() -> Column:
    return expr(PERIOD_SQL)


def _rebalance_by_period(fact_df: DataFrame) -> DataFrame:
    return with_layout_column(fact_df, PERIOD, PERIOD_SQL).hint("rebalance", PERIOD)
