"""Tax and freight allocated to the order line grain.

The sales fact repeats an order's billed amounts on each of its lines, so they cannot be summed
by product or category. The allocated amounts stored here are additive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.functions.money import prorate
from tallyhouse.operators.series import Series
from tallyhouse.plans.facts import LINE_KEY, with_sales_fields
from tallyhouse.plans.model import SalesModel, open_model
from tallyhouse.storage.lake import Lake

# Maps each order-level charge column to its line-level allocation column.
CHARGE_COLUMNS = {"tax_amt": "line_tax", "freight": "line_freight"}


def allocate_line_charges(model: SalesModel) -> DataFrame:
    """Prorate each order's tax and freight across its lines, preserving the exact order totals.

    Lines are weighted by gross amount, or by quantity if all lines in the order are free.
    """
    line_columns = ("product_id", "order_date_key", "order_qty", "gross_sales_amount")
    sales = model.sales("order_date", *CHARGE_COLUMNS).transform(
        lambda df: with_sales_fields(df).select(
            *LINE_KEY, *line_columns, *CHARGE_COLUMNS
        )
    )
    lines = (
        Series.per_key(sales, ["sales_order_detail_id"], "sales_order_id")
        .with_running_sum("gross_so_far", "gross_sales_amount")
        .with_total("order_gross", "gross_sales_amount")
        .with_running_sum("units_so_far", "order_qty")
        .with_total("order_units", "order_qty")
        .rows()
    )
    weights = [
        expr(f"IF(order_gross > 0, {amount_column}, {units_column})")
        for amount_column, units_column in (
            ("gross_sales_amount", "order_qty"),
            ("gross_so_far", "units_so_far"),
            ("order_gross", "order_units"),
        )
    ]
    allocations = (
        prorate(col(charge), *weights).alias(name)
        for charge, name in CHARGE_COLUMNS.items()
    )
    return lines.select(*LINE_KEY, *line_columns, *allocations)


def fact_line_charges(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the tax and freight allocated to each sales line."""
    charges = allocate_line_charges(open_model(spark, data_dir))
    return Lake(spark, root).gold_table("fact_line_charges").store(charges)
