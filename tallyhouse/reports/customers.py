"""Customer reports: addresses, RFM scores and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, trunc, unix_date, when

from tallyhouse.functions.dates import to_calendar_date, month_index
from tallyhouse.functions.money import safe_divide, total_money
from tallyhouse.operators.combine import lookup_join, union_all
from tallyhouse.operators.series import Series
from tallyhouse.plans.dimensions import PLACE_COLUMNS, get_primary_addresses
from tallyhouse.plans.model import SalesModel, open_model
from tallyhouse.plans.summaries import customer_totals
from tallyhouse.storage.scratch import materialize

# Ranking expression for each score. Recency is negated so that higher is always better.
RFM_SCORE_EXPRESSIONS = {
    "recency_score": "-recency_days",
    "frequency_score": "total_orders",
    "monetary_score": "total_sales",
}
MAX_RFM_SCORE = 5


def customer_address_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer-address link, or a null-address row for customers with none.

    ``in_dimension`` flags the primary address used in the customer dimension.
    """
    model = open_model(spark, data_dir)
    address_links = model.address_links("address_type")
    customers = model.customers("first_name", "last_name")
    primary_addresses = get_primary_addresses(
        address_links, model.addresses
    ).selectExpr("customer_id", "address_id AS main_id")
    # Use inner and anti joins: a left join from customers could not split a skewed customer's links.
    matched_df = lookup_join(
        address_links,
        customers.join(primary_addresses, "customer_id", "left"),
        "customer_id",
        how="inner",
    )
    unmatched_df = customers.join(
        address_links.select("customer_id").distinct(), "customer_id", "anti"
    )
    return union_all(
        [lookup_join(matched_df, model.addresses, "address_id"), unmatched_df]
    ).selectExpr(
        *customers.columns,
        "address_id",
        "address_type",
        "address_line_1",
        *PLACE_COLUMNS,
        "postal_code",
        "(address_id = main_id) IS TRUE AS in_dimension",
    )


def compute_rfm_metrics(model: SalesModel) -> DataFrame:
    """Compute ``recency_days``, ``total_orders`` and ``total_sales`` per customer with purchases.

    Recency is measured relative to the latest order date across these customers.
    """
    customer_metrics = materialize(
        customer_totals(model.order_sales.where("customer_id IS NOT NULL")).select(
            "customer_id",
            unix_date(to_calendar_date("last_order_date")).alias("last_day"),
            "total_orders",
            "total_sales",
        )
    )
    reference_day = customer_metrics.agg(F.max("last_day")).first()[0] or 0
    recency = (reference_day - col("last_day")).alias("recency_days")
    return customer_metrics.select(
        "customer_id", recency, "total_orders", "total_sales"
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer with purchases from 1 to 5 on recency, frequency and monetary value.

    Scores are quintile-based: a score increases by one for each full 20% of customers ranked
    strictly lower, so ties receive the same score.
    """
    rfm_metrics = compute_rfm_metrics(open_model(spark, data_dir))
    ranking_values = rfm_metrics.selectExpr(
        *(
            f"{expression} AS {name}"
            for name, expression in RFM_SCORE_EXPRESSIONS.items()
        )
    )
    histogram = (
        ranking_values.unpivot([], None, "name", "value")
        .groupBy("name", "value")
        .count()
    )
    # Collect the minimum value for each score level, which is at most five rows per score.
    thresholds = (
        Series.arrange(histogram, ["value"], keys=["name"])
        .with_running_sum("at_or_below", "count")
        .with_total("customers", "count")
        .rows()
        .groupBy(
            "name", expr(f"1 + {MAX_RFM_SCORE} * (at_or_below - count) div customers")
        )
        .agg(F.min("value"))
        .collect()
    )
    scores = dict.fromkeys(RFM_SCORE_EXPRESSIONS, lit(1))
    for name, level, min_value in sorted(thresholds):
        scores[name] = when(
            expr(RFM_SCORE_EXPRESSIONS[name]) >= min_value, level
        ).otherwise(scores[name])
    return rfm_metrics.withColumns(scores)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    orders = open_model(spark, data_dir).order_sales.where("customer_id IS NOT NULL")
    # Both windows have one row per month in each partition, so order volume cannot cause skew.
    customer_months = (
        orders.groupBy(
            "customer_id", trunc(to_calendar_date("order_date"), "month").alias("month")
        )
        .agg(F.sum("net_sales_amount").alias("net_sales_amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_months = customer_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"),
        total_money("net_sales_amount").alias("net_sales"),
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_months.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        safe_divide(col("active_customers"), cohort_size).alias("retention"),
        "net_sales",
    )
