"""Forecast next year's monthly demand per product category."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    make_date,
    median,
    try_element_at,
    when,
)

from tallyhouse.functions.money import zero_if_null, safe_divide
from tallyhouse.operators.combine import lookup_join
from tallyhouse.plans.model import open_model
from tallyhouse.plans.summaries import MONTH_KEY
from tallyhouse.storage.scratch import materialize

FORECAST_KEY = ("product_category", "order_month")


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    training_years: int = 3,
    season_prior_units: int = 10_000,
) -> DataFrame:
    """Forecast each category's units for every month of ``year`` from the preceding years.

    The model multiplies a yearly level with a linear trend by a baseline per category and calendar
    month. Both are estimated with medians of the actual monthly totals, counting months without
    sales as zero. This minimizes absolute error, so bulk orders are included but do not dominate.

    Each category's seasonality is shrunk toward the overall seasonality. The two have equal weight
    when the category's annual baseline equals ``season_prior_units``.
    """
    years = range(year - training_years, year)
    monthly_df = materialize(_aggregate_monthly_units(spark, data_dir, years))
    levels = _compute_yearly_levels(monthly_df, years)
    slope, intercept = (
        np.polyfit(range(len(years)), levels, 1) if len(years) > 1 else (0, 1)
    )
    forecast_level = max(float(intercept + slope * len(years)), 0.0)

    level = try_element_at(lit(levels), col("order_year") - years.start + 1)
    baseline_df = monthly_df.groupBy(*FORECAST_KEY).agg(
        zero_if_null(median(safe_divide(col("units"), level))).alias("usual"),
        F.sum(when(col("order_year") == year, col("units"))).alias("actual_units"),
    )
    month_totals = dict(baseline_df.groupBy("order_month").sum("usual").collect())
    month_shares = [
        month_totals.get(month, 0.0) / (sum(month_totals.values()) or 1)
        for month in range(1, 13)
    ]
    annual_baseline = F.sum("usual").over(Window.partitionBy("product_category"))
    prior = season_prior_units * element_at(lit(month_shares), col("order_month"))
    seasonal_share = zero_if_null(
        safe_divide(col("usual") + prior, annual_baseline + season_prior_units)
    )
    return baseline_df.select(
        "product_category",
        make_date(lit(year), "order_month", lit(1)).alias("forecast_month"),
        "actual_units",
        (annual_baseline * forecast_level * seasonal_share).alias("forecast_units"),
    )


def _aggregate_monthly_units(
    spark: SparkSession, data_dir: str, years: range
) -> DataFrame:
    """Return zero-filled monthly units per category for ``years`` and the following year.

    Only categories with sales in ``years`` are included.
    """
    model = open_model(spark, data_dir)
    categorized_df = model.product_labels.where("product_category IS NOT NULL")
    monthly_sales_df = materialize(
        lookup_join(model.sales_lines, categorized_df, "product_id", how="inner")
        .where(col("order_year").between(years.start, years.stop))
        .groupBy("product_category", *MONTH_KEY)
        .agg(F.sum("order_qty").alias("units"))
    )
    return (
        monthly_sales_df.where(col("order_year") < years.stop)
        .select("product_category")
        .distinct()
        .selectExpr(
            "*", f"explode(sequence({years.start}, {years.stop})) AS order_year"
        )
        .selectExpr("*", "explode(sequence(1, 12)) AS order_month")
        .join(monthly_sales_df, ["product_category", *MONTH_KEY], "left")
        .fillna({"units": 0})
    )


def _compute_yearly_levels(monthly_df: DataFrame, years: range) -> list[float]:
    """Return each year's demand level across all categories.

    The level is the median ratio of a month's total to that calendar month's mean over ``years``.
    """
    totals = np.zeros((len(years) + 1, 12))
    for order_year, order_month, units in (
        monthly_df.groupBy(*MONTH_KEY).sum("units").collect()
    ):
        totals[order_year - years.start, order_month - 1] = units
    history = totals[:-1, totals[:-1].any(axis=0)]
    levels = (
        np.median(history / history.mean(axis=0), axis=1)
        if history.size
        else np.zeros(len(years))
    )
    return levels.tolist() if levels.any() else [1.0] * len(years)
