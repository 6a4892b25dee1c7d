"""Incremental customer summary that recomputes only the customers affected by a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.incremental.order_book import OrderBook
from tallyhouse.incremental.upsert import (
    note_affected,
    numbered_table,
    with_load_number,
)
from tallyhouse.plans.summaries import CUSTOMER_METRIC_COLUMNS, customer_totals
from tallyhouse.storage.keyed import DEFAULT_RANGES, IdRanges, KeyedTable, Scope
from tallyhouse.storage.lake import Lake
from tallyhouse.storage.table import Table

ORDER_KEY = ("customer_id", "sales_order_id")
ORDER_TOTAL_COLUMNS = (
    *ORDER_KEY,
    "order_date",
    "line_count",
    "units",
    "net_sales_amount",
)


class IncrementalCustomerSummary:
    """Customer metrics, with the numbers of the loads that inserted and last updated each row.

    The latest order date cannot be maintained with deltas, so affected customers are fully
    re-aggregated. A table of order totals, partitioned by customer ID range, avoids scanning order
    lines or unaffected partitions in that step. The first load must contain the full history.
    """

    def __init__(self, lake: Lake, ranges: IdRanges = DEFAULT_RANGES):
        self._state = lake.state("customer_summary")
        self._book = OrderBook(lake, ranges)
        self._orders = KeyedTable(Table(self._state / "orders"), ORDER_KEY, ranges)
        self._summary = numbered_table(
            lake.gold_table("customer_totals"), ORDER_KEY[:1], ranges
        )

    def apply(
        self, raw_headers: DataFrame, raw_lines: DataFrame, load_number: int
    ) -> None:
        """Merge a load into the summary, deleting customers with no remaining order lines."""
        orders = self._book.validate(raw_headers, raw_lines)
        affected_customers = note_affected(
            self._state, load_number, self._book.owners(orders)
        )
        customer_scope = self._orders.scope_of(affected_customers)
        merged_orders = self._book.merge(orders).order_sales.select(
            *ORDER_TOTAL_COLUMNS
        )
        unchanged_orders = orders.scope.outside(
            self._orders.read(customer_scope, like=merged_orders), "sales_order_id"
        )
        self._orders.update(unchanged_orders.unionByName(merged_orders), customer_scope)
        self._recompute(customer_scope, load_number)

    def changes(self, load_number: int) -> DataFrame:
        """Return the summary with each row's ``change_type`` for the latest ``load_number``."""
        change_type = (
            when(col("first_load") == load_number, "inserted")
            .when(col("last_load") == load_number, "updated")
            .otherwise("unchanged")
        )
        return self._summary.table.read().select(
            "customer_id", *CUSTOMER_METRIC_COLUMNS, change_type.alias("change_type")
        )

    def _recompute(self, customer_scope: Scope, load_number: int) -> None:
        totals = customer_totals(self._orders.read(customer_scope))
        self._summary.update(with_load_number(totals, load_number), customer_scope)
