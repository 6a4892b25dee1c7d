"""Reconciliation checks across the tables of the sales model."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, month, year

from tallyhouse.audits.keys import get_key_acceptance
from tallyhouse.functions.money import total_money
from tallyhouse.operators.combine import union_all
from tallyhouse.operators.compare import snapshot_diff
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.plans.cleaning import valid_rows
from tallyhouse.plans.model import open_model
from tallyhouse.plans.specs import get_table_spec
from tallyhouse.sources.catalog import CUSTOMER, ORDER_HEADER, PRODUCT

TOLERANCE = Decimal("0.01")


def order_total_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """List orders that have no lines or whose billed amounts don't reconcile.

    The subtotal is compared with the net sales of the lines, and the total due with the sum of
    subtotal, tax and freight.
    """
    comparisons_df = open_model(spark, data_dir).fact_orders.selectExpr(
        "sales_order_id",
        """stack(2,
            IF(line_count = 0, 'no_lines', 'sub_total'),
            sub_total, CAST(net_sales AS decimal(38,4)),
            'total_due',
            total_due, CAST(sub_total + tax_amt + freight AS decimal(38,4))
        ) AS (issue, billed, expected)""",
    )
    return comparisons_df.withColumn(
        "difference", col("billed") - col("expected")
    ).where((col("issue") == "no_lines") | (F.abs("difference") > tolerance))


def unknown_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers and products referenced by sales but absent from the dimensions.

    ``cause`` is ``rejected`` if the member exists in the source and ``missing`` otherwise.
    """
    model = open_model(spark, data_dir)
    member_sales_df = (
        model.sales_lines.selectExpr(
            "stack(2, 'customer', customer_id, 'product', product_id) AS (dimension, member_id)",
            "order_date",
            "net_sales_amount",
        )
        .where("member_id IS NOT NULL")
        .groupBy("dimension", "member_id")
        .agg(
            count("*").alias("line_count"),
            F.min("order_date").alias("first_order_date"),
            total_money("net_sales_amount").alias("net_sales"),
        )
    )
    members_df = union_all(
        get_key_acceptance(model.raw, name)
        .toDF("member_id", "accepted")
        .withColumn("dimension", label)
        for name, label in ((CUSTOMER, lit("customer")), (PRODUCT, lit("product")))
    )
    return (
        member_sales_df.join(members_df, ["dimension", "member_id"], "left")
        .where("accepted IS NOT TRUE")
        .withColumn("cause", expr("IF(accepted IS NULL, 'missing', 'rejected')"))
        .select(
            "dimension",
            "member_id",
            "cause",
            "line_count",
            "first_order_date",
            "net_sales",
        )
    )


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how corrections have changed each month's original order count and billed total.

    An order's original version is its valid row with the earliest modification time, nulls first.
    Months with a nonzero ``restatement`` or with moved orders need a backfill.
    """
    model = open_model(spark, data_dir)
    spec = get_table_spec(ORDER_HEADER.table)
    versions_df = valid_rows(model.raw.read(ORDER_HEADER), spec)
    sort_columns = [spec.version, "OrderDate", "TotalDue"]
    original_df = first_per_key(versions_df, spec.key, sort_columns).selectExpr(
        "SalesOrderID AS sales_order_id",
        "trunc(date(OrderDate), 'month') AS first_month",
        "TotalDue AS first_total",
    )
    current_df = model.headers("sales_order_id", "order_date", "total_due").selectExpr(
        "*", "trunc(date(order_date), 'month') AS current_month"
    )
    unpivoted_df = current_df.join(original_df, "sales_order_id").selectExpr(
        "first_month <> current_month AS moved",
        """stack(2, FALSE, first_month, first_total, TRUE, current_month, total_due)
            AS (is_current, month, amount)""",
    )
    return unpivoted_df.groupBy(
        year("month").alias("order_year"), month("month").alias("order_month")
    ).agg(
        expr("count_if(NOT is_current) AS first_orders"),
        expr("count_if(moved AND is_current) AS orders_moved_in"),
        expr("count_if(moved AND NOT is_current) AS orders_moved_out"),
        expr("count_if(is_current) AS current_orders"),
        total_money(expr("IF(is_current, 0, amount)")).alias("first_total"),
        total_money(expr("IF(is_current, amount, 0)")).alias("current_total"),
        total_money(expr("IF(is_current, amount, -amount)")).alias("restatement"),
    )


def diff_product_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the products inserted, updated or deleted between two silver table snapshots."""
    changes_df = snapshot_diff(
        old_df, new_df, ["ProductID"], ignore=("ModifiedDate", "_processed_at")
    )
    return changes_df.selectExpr(
        "ProductID AS product_id",
        "change_type",
        "changed_columns",
        "old.ListPrice AS old_list_price",
        "new.ListPrice AS new_list_price",
    )
