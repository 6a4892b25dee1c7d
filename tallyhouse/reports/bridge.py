"""Price-volume analysis of year-over-year sales changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.functions.money import mean_money, zero_if_null, total_money
from tallyhouse.plans.model import open_model


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's YoY sales change into volume, price and products gained or lost.

    For products sold in both years, the volume effect is the change in units times the prior
    year's average price, and the price effect is the residual. The components reconcile exactly.
    """
    model = open_model(spark, data_dir)
    yearly_sales = model.sales_lines.groupBy("product_id", "order_year").agg(
        F.sum("order_qty").alias("units"),
        total_money("net_sales_amount").alias("sales"),
    )
    yoy_sales = (
        yearly_sales.selectExpr("*", "explode(array(0, 1)) AS years_ago")
        .groupBy("product_id", expr("order_year + years_ago AS order_year"))
        .agg(
            *(
                expr(
                    f"max(IF(years_ago = {year_offset}, {metric}, NULL)) AS {period}_{metric}"
                )
                for year_offset, period in enumerate(("current", "prior"))
                for metric in ("units", "sales")
            )
        )
    )
    volume_effect_numerator = expr("prior_sales * (current_units - prior_units)")
    components = {
        "prior_sales": col("prior_sales"),
        "gained_sales": expr("IF(prior_units IS NULL, current_sales, NULL)"),
        "lost_sales": expr("IF(current_units IS NULL, prior_sales, NULL)"),
        "volume_effect": mean_money(volume_effect_numerator, col("prior_units")),
        "current_sales": col("current_sales"),
    }
    # The unpartitioned window is safe because its input has only one row per category and year.
    year = col("order_year")
    global_window = Window.partitionBy()
    has_both_years = (year > F.min(year).over(global_window)) & (
        year < F.max(year).over(global_window)
    )
    return (
        model.with_category_label(yoy_sales)
        .groupBy("product_category", "order_year")
        .agg(
            *(
                total_money(zero_if_null(component)).alias(name)
                for name, component in components.items()
            )
        )
        .withColumn("has_both", has_both_years)
        .where("has_both")
        .selectExpr(
            *(
                "product_category",
                "order_year",
                "prior_sales",
                "gained_sales",
                "lost_sales",
            ),
            "volume_effect",
            """current_sales - prior_sales - gained_sales + lost_sales - volume_effect
                AS price_effect""",
            "current_sales",
        )
    )
