"""Jobs that use historical row versions, which bronze retains and silver discards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tallyhouse.operators.as_of import as_of_join
from tallyhouse.plans.cleaning import get_version_history
from tallyhouse.plans.facts import LINE_KEY
from tallyhouse.plans.model import open_model
from tallyhouse.sources.catalog import CUSTOMER, PRODUCT
from tallyhouse.sources.extracts import open_source
from tallyhouse.storage.lake import Lake

TRACKED_COLUMNS = (
    "title",
    "first_name",
    "last_name",
    "company_name",
    "email_address",
    "phone",
)
PRICE_COLUMNS = ("list_price", "standard_cost")


def dim_customer_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension: every version with its validity period.

    A row starts a new version if any tracked column differs from the previous row. ``valid_to`` is
    exclusive, and null for the current version.
    """
    tracked_values = struct(*TRACKED_COLUMNS)
    history_df = (
        get_version_history(open_source(spark, data_dir), CUSTOMER, *TRACKED_COLUMNS)
        .with_previous("before", tracked_values)
        .where(~tracked_values.eqNullSafe(col("before")))
        .with_position("position")
        .with_next("valid_to", col("modified_date"))
        .rows()
        .selectExpr(
            "customer_id",
            "CAST(position AS int) AS version_number",
            *TRACKED_COLUMNS,
            "modified_date AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )
    return Lake(spark, root).gold_table("dim_customer_history").store(history_df)


def sales_at_historic_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line with the list price and cost as of its order date."""
    model = open_model(spark, data_dir)
    price_history = get_version_history(model.raw, PRODUCT, *PRICE_COLUMNS)
    sales_df = model.sales_lines.select(
        *LINE_KEY, "product_id", "order_date", "unit_price"
    )
    return (
        as_of_join(sales_df, price_history, "order_date")
        .withColumnRenamed("modified_date", "price_since")
        .withColumn("markdown", col("list_price") - col("unit_price"))
    )
