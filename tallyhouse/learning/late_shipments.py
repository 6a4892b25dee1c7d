"""Predict the probability that an order ships after its due date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.learning.odds import with_probability
from tallyhouse.plans.model import open_model
from tallyhouse.reports.shipping import is_shipped_late
from tallyhouse.storage.scratch import materialize

SCORING_START_DATE = date(2024, 1, 1)

# Use only features known at order time. Numeric features are bucketed on a log2 scale.
PREDICTORS = {
    "method": "upper(ship_method)",
    "channel": "online_order_flag",
    "season": "month(order_date)",
    "days_allowed": "floor(log2(greatest(datediff(due_date, order_date), 0) + 1))",
    "lines_class": "floor(log2(line_count + 1))",
    "units_class": "floor(log2(units + 1))",
}


def late_shipment_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the late-shipment probability of orders placed on or after ``first_scored_day``.

    The model is a logistic regression trained on earlier orders. All features are categorical, so
    orders are counted once per feature combination, and the solver iterates over those counts.
    """
    columns = (
        "order_date",
        "due_date",
        "ship_date",
        "online_order_flag",
        "ship_method",
    )
    orders_df = materialize(
        open_model(spark, data_dir)
        .orders(*columns)
        .select(
            "sales_order_id",
            is_shipped_late().alias("is_late"),
            (to_calendar_date("order_date") >= first_scored_day).alias("scored"),
            *(F.expr(f"string({expr}) AS {name}") for name, expr in PREDICTORS.items()),
        )
    )
    holdout_df = orders_df.where("scored")
    train_df = orders_df.where("NOT scored")
    scored_df = with_probability(
        holdout_df, "late_probability", train_df, "is_late", PREDICTORS
    )
    return scored_df.select("sales_order_id", "is_late", "late_probability")
