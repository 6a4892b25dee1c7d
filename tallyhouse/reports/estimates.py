"""Approximate aggregations for drill-down, which shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    year,
)

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.operators.sketches import distinct_sketch, estimate_rolling_distinct
from tallyhouse.plans.model import open_model
from tallyhouse.plans.summaries import MONTH_KEY

ACTIVITY_WINDOW_DAYS = {"active_30d": 30, "active_365d": 365}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct buyers of each category by month, by year and overall.

    Monthly HyperLogLog sketches are built from the sales lines, then merged for coarser grains.
    """
    model = open_model(spark, data_dir)
    group_keys = ("product_category", *MONTH_KEY)
    monthly_sketches = (
        model.with_category_label(
            model.ordered_products.where("customer_id IS NOT NULL")
        )
        .groupBy(*group_keys)
        .agg(count("*").alias("lines"), distinct_sketch("customer_id").alias("sketch"))
    )
    estimates = monthly_sketches.groupingSets(
        [group_keys, group_keys[:2], group_keys[:1]], *group_keys
    ).agg(
        F.sum("lines").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
    )
    return estimates.selectExpr(
        "product_category",
        """CASE WHEN order_month IS NOT NULL THEN 'month'
                WHEN order_year IS NOT NULL THEN 'year'
                ELSE 'all' END AS grain""",
        *MONTH_KEY,
        "line_count",
        "approx_customers",
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over trailing 30-day and 365-day windows for each date."""
    model = open_model(spark, data_dir)
    daily_sketches = (
        model.ordered_products.where("customer_id IS NOT NULL")
        .select("sales_order_id", "customer_id", "order_date")
        .distinct()
        .groupBy(to_calendar_date("order_date").alias("full_date"))
        .agg(distinct_sketch("customer_id").alias("sketch"))
    )
    return estimate_rolling_distinct(
        model.dim_date, daily_sketches, ACTIVITY_WINDOW_DAYS
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per year and sales channel."""
    headers = open_model(spark, data_dir).headers(
        "order_date", "online_order_flag", "total_due"
    )
    quantiles = percentile_approx(
        "total_due", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return headers.groupBy(
        year("order_date").alias("order_year"),
        col("online_order_flag").alias("is_online"),
    ).agg(
        count("*").alias("order_count"),
        F.min("total_due").alias("min_total"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("total_due").alias("max_total"),
    )
