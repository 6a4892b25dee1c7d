"""Build star schema fact tables from silver tables with snake_case column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.functions.dates import date_key, date_parts
from tallyhouse.functions.money import zero_if_null, round_money, sales_measures
from tallyhouse.operators.combine import lookup_join

LINE_KEY = ("sales_order_id", "sales_order_detail_id")
LINE_ID_COLUMNS = (*LINE_KEY, "product_id")
LINE_MEASURE_COLUMNS = ("order_qty", "unit_price", "unit_price_discount")
LINE_COLUMNS = (*LINE_ID_COLUMNS, *LINE_MEASURE_COLUMNS)
ORDER_LIFECYCLE_COLUMNS = ("order_date", "due_date", "ship_date", "status")
BILLED_AMOUNT_COLUMNS = ("sub_total", "tax_amt", "freight", "total_due")
ORDER_FIELDS = ("customer_id", *ORDER_LIFECYCLE_COLUMNS, *BILLED_AMOUNT_COLUMNS)
HEADER_COLUMNS = ("sales_order_id", *ORDER_FIELDS)
SALES_FACT_COLUMNS = (
    "sales_order_detail_id",
    "sales_order_id",
    "customer_id",
    "product_id",
    *ORDER_LIFECYCLE_COLUMNS,
    *LINE_MEASURE_COLUMNS,
    *BILLED_AMOUNT_COLUMNS,
    "gross_sales_amount",
    "discount_amount",
    "net_sales_amount",
    "order_year",
    "order_month",
    "order_quarter",
    "order_date_key",
)


def with_sales_measures(lines: DataFrame) -> DataFrame:
    """Add the exact gross, discount and net amounts to each order line."""
    return lines.withColumns(sales_measures(*map(col, LINE_MEASURE_COLUMNS)))


def with_order_periods(orders: DataFrame) -> DataFrame:
    """Add the year, quarter, month and date key derived from ``order_date``."""
    return orders.withColumns(
        {
            **date_parts("order_date", prefix="order_"),
            "order_date_key": date_key("order_date"),
        }
    )


def with_sales_fields(sales: DataFrame) -> DataFrame:
    """Add sales measures and date parts to order lines already joined to their headers."""
    return with_order_periods(with_sales_measures(sales))


def join_order_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner join order lines to their headers, dropping orphaned lines."""
    return lookup_join(lines, headers, "sales_order_id", how="inner")


def sales_fact(sales: DataFrame) -> DataFrame:
    """Build the sales fact table from order lines already joined to their headers.

    Billed amounts repeat on each line of an order. To avoid double counting, sum them from
    :func:`build_order_fact` instead.
    """
    return with_sales_fields(sales).select(*SALES_FACT_COLUMNS)


def line_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate lines by key into ``line_count``, ``units`` and unrounded ``net_sales_amount``."""
    return lines.groupBy(*keys).agg(
        count("*").alias("line_count"),
        F.sum("order_qty").alias("units"),
        F.sum("net_sales_amount").alias("net_sales_amount"),
    )


def aggregate_by_order(sales: DataFrame) -> DataFrame:
    """Compute :func:`line_totals` per order from fact rows, with the customer and date parts."""
    return with_order_periods(
        line_totals(sales, "sales_order_id", "customer_id", "order_date")
    )


def with_order_totals(headers: DataFrame, order_totals: DataFrame) -> DataFrame:
    """Add each order's :func:`line_totals`, defaulting to zero for orders without lines."""
    return headers.join(order_totals, "sales_order_id", "left").withColumns(
        {
            name: zero_if_null(name)
            for name in ("line_count", "units", "net_sales_amount")
        }
    )


def build_order_fact(orders: DataFrame) -> DataFrame:
    """Build the order fact table, one row per order, from :func:`with_order_totals` output."""
    return orders.select(
        "sales_order_id",
        "customer_id",
        "seller_id",
        *ORDER_LIFECYCLE_COLUMNS,
        *BILLED_AMOUNT_COLUMNS,
        date_key("order_date").alias("order_date_key"),
        "line_count",
        "units",
        round_money("net_sales_amount").alias("net_sales"),
    )
