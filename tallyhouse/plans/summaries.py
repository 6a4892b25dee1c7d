"""Sales aggregates by customer, product and month.

Each order has one customer and one date, so customer and monthly metrics use ``order_sales``.
It has one row per order with lines, so a row count equals the distinct order count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from tallyhouse.functions.money import (
    exact_difference,
    mean_money,
    round_money,
    total_money,
)
from tallyhouse.operators.combine import union_all

MONTH_KEY = ("order_year", "order_month")
CUSTOMER_LABEL_COLUMNS = (
    "first_name",
    "last_name",
    "company_name",
    "city",
    "country_region",
)
CUSTOMER_METRIC_COLUMNS = (
    "total_orders",
    "total_units_purchased",
    "total_sales",
    "average_line_value",
    "last_order_date",
)
PRODUCT_LABEL_COLUMNS = ("product_name", "product_category")
PRODUCT_METRIC_COLUMNS = (
    "units_sold",
    "order_count",
    "gross_sales",
    "discount_amount",
    "net_sales",
)


def customer_totals(order_sales: DataFrame) -> DataFrame:
    """Aggregate sales metrics by customer. Orders with a null customer ID form one group."""
    return order_sales.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        F.sum("units").alias("total_units_purchased"),
        total_money("net_sales_amount").alias("total_sales"),
        mean_money(F.sum("net_sales_amount"), F.sum("line_count")).alias(
            "average_line_value"
        ),
        F.max("order_date").alias("last_order_date"),
    )


def customer_summary(order_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Enrich :func:`customer_totals` with names and locations, null for unmatched customers."""
    enriched_df = customer_totals(order_sales).join(dim_customer, "customer_id", "left")
    return enriched_df.select(
        "customer_id", *CUSTOMER_LABEL_COLUMNS, *CUSTOMER_METRIC_COLUMNS
    )


def aggregate_by_product(sales_lines: DataFrame, stored: bool = False) -> DataFrame:
    """Aggregate sales metrics by product, rounding each amount independently.

    With ``stored=True``, the persisted lines are scanned twice so that only ID columns are
    shuffled by order. A product's order count is then its line count minus the lines that
    repeat the product within an order.
    """
    order_count = count_distinct("sales_order_id")
    if stored:
        repeat_counts = sales_lines.groupBy("product_id", "sales_order_id").agg(
            (count("sales_order_id") - 1).alias("repeats")
        )
        sales_lines = union_all(
            [sales_lines, repeat_counts.where("repeats > 0").drop("sales_order_id")]
        )
        order_count = count("sales_order_id") - coalesce(F.sum("repeats"), lit(0))
    gross = F.sum("gross_sales_amount")
    discount = F.sum("discount_amount")
    return sales_lines.groupBy("product_id").agg(
        F.sum("order_qty").alias("units_sold"),
        order_count.alias("order_count"),
        round_money(gross).alias("gross_sales"),
        round_money(discount).alias("discount_amount"),
        round_money(exact_difference(gross, discount)).alias("net_sales"),
    )


def product_summary(
    sales_lines: DataFrame, products: DataFrame, stored: bool = False
) -> DataFrame:
    """Enrich :func:`aggregate_by_product` with names, joining after aggregation to avoid skew."""
    enriched_df = aggregate_by_product(sales_lines, stored).join(
        products, "product_id", "left"
    )
    return enriched_df.select(
        "product_id", *PRODUCT_LABEL_COLUMNS, *PRODUCT_METRIC_COLUMNS
    )


def build_monthly_summary(order_sales: DataFrame) -> DataFrame:
    """Aggregate sales metrics by month. Months without sales are omitted."""
    return order_sales.groupBy(*MONTH_KEY).agg(
        count("*").alias("total_orders"),
        count_distinct("customer_id").alias("unique_customers"),
        F.sum("units").alias("units_sold"),
        total_money("net_sales_amount").alias("net_sales"),
    )


def sort_by_period(rows: DataFrame) -> DataFrame:
    """Sort by year and month ascending. Call after reading, as stored tables are unordered."""
    return rows.orderBy(*MONTH_KEY)
