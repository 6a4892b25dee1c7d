"""Sales trend reports. Windows use daily or monthly totals, so the date range bounds their size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, expr

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.money import (
    zero_if_null,
    safe_divide,
    round_money,
    total_money,
)
from tallyhouse.plans.model import open_model
from tallyhouse.plans.summaries import MONTH_KEY


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for every calendar day, with rolling 7-day and year-to-date totals."""
    model = open_model(spark, data_dir)
    daily_sales = model.order_sales.groupBy(
        to_calendar_date("order_date").alias("sales_day")
    ).agg(
        count("*").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("net_sales_amount").alias("net"),
    )
    rolling_sales = (
        daily_sales.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .groupBy(date_add("sales_day", "days_later").alias("full_date"))
        .agg(
            *(
                expr(f"sum({name}) FILTER (WHERE days_later = 0) AS {name}")
                for name in ("orders", "units", "net")
            ),
            F.sum("net").alias("net_7d"),
        )
    )
    ytd_window = Window.partitionBy("year").orderBy("full_date")
    return model.dim_date.join(rolling_sales, "full_date", "left").select(
        "full_date",
        "is_weekend",
        zero_if_null("orders").alias("order_count"),
        zero_if_null("units").alias("units_sold"),
        round_money(zero_if_null("net")).alias("net_sales"),
        round_money(zero_if_null("net_7d")).alias("net_sales_7d"),
        round_money(zero_if_null(F.sum("net").over(ytd_window))).alias("net_sales_ytd"),
    )


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net sales per category with month-over-month and year-over-year growth."""
    model = open_model(spark, data_dir)
    monthly_sales = (
        model.with_category_label(model.sales_lines)
        .groupBy("product_category", *MONTH_KEY)
        .agg(total_money("net_sales_amount").alias("net_sales"))
    )
    month_window = Window.partitionBy("product_category").orderBy(
        expr("order_year * 12 + order_month")
    )

    def get_prior_sales(lag_months: int) -> Column:
        return F.max("net_sales").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )

    def compute_growth(baseline_column: str) -> Column:
        return safe_divide(
            col("net_sales") - col(baseline_column), col(baseline_column)
        )

    with_prior_sales = monthly_sales.withColumns(
        {
            "prior_month_sales": get_prior_sales(1),
            "prior_year_sales": get_prior_sales(12),
        }
    )
    return with_prior_sales.withColumns(
        {
            "month_growth": compute_growth("prior_month_sales"),
            "year_growth": compute_growth("prior_year_sales"),
        }
    )
