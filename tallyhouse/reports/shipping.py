"""Shipping performance reports. All comparisons use calendar dates, not timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, datediff, expr

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.functions.money import zero_if_null, round_money
from tallyhouse.operators.combine import union_all
from tallyhouse.operators.series import Series
from tallyhouse.plans.cleaning import get_version_history
from tallyhouse.plans.dimensions import get_date_bounds, build_date_spine
from tallyhouse.plans.facts import ORDER_LIFECYCLE_COLUMNS, with_order_periods
from tallyhouse.plans.model import open_model
from tallyhouse.plans.summaries import MONTH_KEY
from tallyhouse.sources.catalog import ORDER_HEADER
from tallyhouse.sources.extracts import open_source
from tallyhouse.storage.scratch import materialize

REJECTED, CANCELLED = 4, 6


def is_shipped_late() -> Column:
    """Return whether an order shipped after its due date, or null if either date is null."""
    return to_calendar_date("ship_date") > to_calendar_date("due_date")


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days to ship and late shipments by shipping method and order month.

    Orders with a ship date before their order date are excluded. The quantiles are exact, and are
    computed from a histogram of days to ship.
    """
    headers = open_model(spark, data_dir).headers(
        *ORDER_LIFECYCLE_COLUMNS, "ship_method"
    )
    group_keys = ("ship_method", *MONTH_KEY)
    histogram = (
        with_order_periods(headers)
        .withColumn(
            "days",
            datediff(to_calendar_date("ship_date"), to_calendar_date("order_date")),
        )
        .where("days >= 0")
        .groupBy(*group_keys, "days")
        .agg(count("*").alias("orders"), count_if(is_shipped_late()).alias("late"))
    )
    group_window = Window.partitionBy(*group_keys)
    return (
        histogram.withColumn(
            "within", F.sum("orders").over(group_window.orderBy("days"))
        )
        .withColumn("shipped", F.sum("orders").over(group_window))
        .groupBy(*group_keys)
        .agg(
            expr("sum(orders) AS shipped_orders"),
            expr("sum(late) AS late_orders"),
            expr("sum(days * orders) / sum(orders) AS mean_days"),
            expr(
                "min(days) FILTER (WHERE within * 100 >= shipped * 50) AS median_days"
            ),
            expr("min(days) FILTER (WHERE within * 100 >= shipped * 90) AS p90_days"),
        )
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of unshipped orders at the end of each calendar day.

    Rejected and cancelled orders are excluded. An order changes the backlog on at most three days:
    when it is placed, when it becomes overdue and when it ships. The backlog is the running sum of
    those deltas, which avoids exploding each order into one row per open day.
    """
    status_filter = (
        f"FILTER (WHERE status IS NULL OR status NOT IN ({REJECTED}, {CANCELLED}))"
    )
    lifecycle_totals = materialize(
        open_model(spark, data_dir)
        .headers(*ORDER_LIFECYCLE_COLUMNS, "total_due")
        .groupBy(
            to_calendar_date("order_date").alias("placed"),
            to_calendar_date("due_date").alias("due"),
            to_calendar_date("ship_date").alias("shipped"),
        )
        .agg(
            expr(f"count(*) {status_filter} AS orders"),
            expr(f"sum(total_due) {status_filter} AS value"),
        )
    )
    date_spine = build_date_spine(
        get_date_bounds(lifecycle_totals.selectExpr("placed AS order_date"))
    )
    open_intervals = (
        lifecycle_totals.where("shipped IS NULL OR shipped > placed")
        .withColumn("overdue_from", expr("IF(due < placed, placed, date_add(due, 1))"))
        .withColumn(
            "late", expr("IF(due IS NULL OR shipped <= overdue_from, 0, orders)")
        )
    )
    deltas = open_intervals.selectExpr("""stack(3,
            placed, orders, NULL, value,
            overdue_from, NULL, late, NULL,
            shipped, -orders, -late, -value
        ) AS (full_date, orders, late, value)""")
    daily_deltas = (
        union_all([deltas, date_spine.selectExpr("full_date", "TRUE AS in_calendar")])
        .groupBy("full_date")
        .agg(
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("orders", "late", "value")
            ),
            bool_or("in_calendar").alias("in_calendar"),
        )
        .where("in_calendar")
    )
    return (
        Series.arrange(daily_deltas, ["full_date"])
        .with_running_sum("open_orders", "orders")
        .with_running_sum("overdue_orders", "late")
        .with_running_sum("open_value", "value")
        .rows()
        .withColumn("open_value", round_money("open_value"))
        .select("full_date", "open_orders", "overdue_orders", "open_value")
    )


def order_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions and summarize the days spent in the previous status.

    Uses the raw versions of each order that have a modified date and a status. Time in a status
    runs from the date of its first version to the date of the first version with the next status.
    """
    transitions = (
        get_version_history(open_source(spark, data_dir), ORDER_HEADER, "status")
        .where(col("status").isNotNull())
        .with_previous("from_status", col("status"))
        .where(expr("status IS DISTINCT FROM from_status"))
        .with_previous("since", to_calendar_date("modified_date"))
        .rows()
        .where("from_status IS NOT NULL")
        .withColumn("days", datediff(to_calendar_date("modified_date"), "since"))
    )
    return transitions.groupBy("from_status", col("status").alias("to_status")).agg(
        count("*").alias("changes"),
        avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
    )
