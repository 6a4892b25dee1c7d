"""Predict churn: the probability that a customer places no orders in the coming months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    when,
)

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.learning.odds import with_probability
from tallyhouse.plans.model import open_model
from tallyhouse.storage.scratch import materialize

HOLDOUT_START_DATE = date(2024, 7, 1)

# Purchase behavior features as of a cutoff date, bucketed on a log scale.
PREDICTORS = {
    "recency_class": "floor(2 * log2(days_since_last / 30 + 1))",
    "tenure_class": "floor(2 * log2(days_since_first / 90 + 1))",
    "orders_class": "floor(2 * log2(least(past_orders, 64)))",
    "recent_class": "floor(2 * log2(least(orders_last_year, 24) + 1))",
    "missed_orders_class": "floor(2 * log2(days_since_last * past_orders / days_since_first + 1))",
}


def customer_churn_model(
    spark: SparkSession,
    data_dir: str,
    first_unseen_day: date = HOLDOUT_START_DATE,
    months: int = 6,
) -> DataFrame:
    """Predict each customer's probability of placing no orders in the next ``months`` months.

    A logistic regression is trained on customer snapshots taken one and two such periods before
    ``first_unseen_day``, for which the churn label is already known.
    """
    order_date = to_calendar_date("order_date")
    cutoff = add_months(lit(first_unseen_day), -months * col("back"))
    order_age_days = when(order_date < cutoff, datediff(cutoff, order_date))
    snapshots_df = materialize(
        open_model(spark, data_dir)
        .order_sales.where("customer_id IS NOT NULL")
        .withColumn("back", explode(lit([0, 1, 2])))
        .groupBy("customer_id", "back")
        .agg(
            count(order_age_days).alias("past_orders"),
            count_if(order_age_days <= 365).alias("orders_last_year"),
            F.min(order_age_days).alias("days_since_last"),
            F.max(order_age_days).alias("days_since_first"),
            bool_and(
                (order_date < cutoff) | (order_date >= add_months(cutoff, months))
            ).alias("churned"),
        )
        .where("past_orders > 0")
        .withColumns(
            {name: F.expr(f"string({expr})") for name, expr in PREDICTORS.items()}
        )
    )
    holdout_df = snapshots_df.where("back = 0")
    train_df = snapshots_df.where("back > 0")
    scored_df = with_probability(
        holdout_df, "churn_probability", train_df, "churned", PREDICTORS
    )
    return scored_df.select(
        "customer_id", "past_orders", "churned", "churn_probability"
    )
