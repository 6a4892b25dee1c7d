"""Consolidation of database and branch file orders into one gold table for all sales channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.dates import date_key
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.jobs.branch_orders import (
    BRANCH_ORDER,
    clean_branch_orders,
    land_order_files,
)
from tallyhouse.jobs.bronze import copy_table
from tallyhouse.jobs.silver import clean_table
from tallyhouse.operators.combine import lookup_join, union_all
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.plans.facts import BILLED_AMOUNT_COLUMNS
from tallyhouse.plans.model import SilverModel
from tallyhouse.plans.specs import get_table_spec
from tallyhouse.session import map_concurrently
from tallyhouse.sources import catalog
from tallyhouse.sources.catalog import Source, TableName
from tallyhouse.storage.lake import Lake

DATABASE_TABLES = (
    catalog.ORDER_HEADER,
    catalog.CUSTOMER,
    catalog.CUSTOMER_ADDRESS,
    catalog.ADDRESS,
)
SHARED_COLUMNS = (
    "sales_order_id",
    "customer_id",
    "order_date",
    "status",
    *BILLED_AMOUNT_COLUMNS,
)


def consolidate_orders(source: Source, order_files_dir: str, lake: Lake) -> DataFrame:
    """Load both sources into bronze and silver, then overwrite the gold table and return it."""
    model = SilverModel(lake)

    def load_table(name: TableName) -> None:
        if name == BRANCH_ORDER:
            land_order_files(order_files_dir, lake)
            clean_branch_orders(lake)
        else:
            copy_table(source, lake.bronze, name)
            raw_df = lake.bronze.read(name)
            clean_table(
                raw_df, lake.silver, name, get_table_spec(name.table), model.run_time
            )

    map_concurrently(lake.spark, load_table, (BRANCH_ORDER, *DATABASE_TABLES))
    return lake.gold_table("consolidated_orders").store(merge_channel_orders(model))


def merge_channel_orders(model: SilverModel) -> DataFrame:
    """Return deduplicated orders with their ``channel`` and the customer's first order channel.

    If an order exists in both the database and a branch file, the database row takes precedence.
    """
    is_online = col("online_order_flag")
    database_orders = model.headers(*SHARED_COLUMNS, "online_order_flag").withColumn(
        "channel",
        when(is_online, "online").when(~is_online, "seller").otherwise(UNKNOWN),
    )
    branch_orders = model.silver(BRANCH_ORDER, *SHARED_COLUMNS, "source_file")
    all_orders = union_all(
        [database_orders, branch_orders.withColumn("channel", lit("branch"))]
    )
    orders = first_per_key(all_orders, ["sales_order_id"], [col("channel") == "branch"])

    first_orders = first_per_key(
        orders, ["customer_id"], ["order_date", "sales_order_id"]
    )
    countries = model.dim_customer.select("customer_id", "country_region")
    customers = first_orders.selectExpr("customer_id", "channel AS first_channel")
    return lookup_join(
        orders, customers.join(countries, "customer_id", "left"), "customer_id"
    ).select(
        *("sales_order_id", "channel", "source_file"),
        *("customer_id", "country_region", "first_channel"),
        *("order_date", date_key("order_date").alias("order_date_key"), "status"),
        *BILLED_AMOUNT_COLUMNS,
    )
