"""Silver to gold: the star schema, its summaries and the denormalized dashboard extract."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection
from datetime import datetime
from decimal import Decimal
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit, year

from tallyhouse.functions.dates import calendar_names, to_calendar_date, is_weekend
from tallyhouse.functions.money import MONEY_TYPE, total_money
from tallyhouse.jobs.run_report import report_frame
from tallyhouse.jobs.silver import load_silver
from tallyhouse.operators.combine import lookup_join
from tallyhouse.plans.facts import LINE_KEY
from tallyhouse.plans.model import (
    GoldModel,
    RawModel,
    SalesModel,
    SilverModel,
    open_model,
)
from tallyhouse.plans.summaries import sort_by_period
from tallyhouse.session import map_concurrently
from tallyhouse.sources.catalog import SALES_SCHEMA
from tallyhouse.sources.extracts import open_source
from tallyhouse.storage.lake import Lake
from tallyhouse.storage.paths import StoragePath
from tallyhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

# Each gold table is built from the SalesModel property of the same name.
STAR_TABLES = ("dim_customer", "dim_product", "dim_date", "fact_sales")
SUMMARY_TABLES = (
    "customer_sales_summary",
    "product_sales_summary",
    "monthly_sales_summary",
)
GOLD_TABLES = STAR_TABLES + SUMMARY_TABLES
OPTIONAL_TABLES = ("dim_seller", "fact_orders")

# The gold tables that each summary depends on.
SUMMARY_INPUTS = {
    "customer_sales_summary": ("fact_sales", "dim_customer"),
    "product_sales_summary": ("fact_sales", "dim_product"),
    "monthly_sales_summary": ("fact_sales",),
}

# These summaries share one order-level aggregation of the sales fact.
ORDER_SUMMARIES = ("customer_sales_summary", "monthly_sales_summary")

NET_SALES_COLUMNS = {
    "fact_sales": "net_sales_amount",
    "customer_sales_summary": "total_sales",
    "product_sales_summary": "net_sales",
    "monthly_sales_summary": "net_sales",
}


class GoldTableStats(NamedTuple):
    """Statistics for a gold table. ``net_total`` may differ between tables only due to rounding."""

    table_name: str
    rows_written: int
    column_count: int
    net_total: Decimal | None


def load_gold(
    lake: Lake,
    tables: Collection[str] = GOLD_TABLES,
    run_time: datetime | None = None,
    checkpoint_dir: StoragePath | None = None,
) -> list[GoldTableStats]:
    """Rebuild the given gold tables from silver, including the dependencies of any summaries.

    Summaries run last and read the stored fact and dimensions, so lines are joined to headers only
    once. Completed tables are recorded in the run's ``checkpoint_dir`` and skipped on a retry.
    """
    summaries = [name for name in tables if name in SUMMARY_TABLES]
    dependencies = [
        dependency for name in summaries for dependency in SUMMARY_INPUTS[name]
    ]
    star_tables = [
        name
        for name in dict.fromkeys([*tables, *dependencies])
        if name not in summaries
    ]
    star_stats = _overwrite_tables(
        lake, SilverModel(lake, run_time), star_tables, checkpoint_dir
    )

    def write_summaries(names: list[str]) -> list[GoldTableStats]:
        model = GoldModel(lake, run_time)
        if len(names) > 1:
            model.order_sales = materialize(model.order_sales)
        return _overwrite_tables(lake, model, names, checkpoint_dir)

    order_summaries = [name for name in summaries if name in ORDER_SUMMARIES]
    groups = [
        order_summaries,
        *([name] for name in summaries if name not in order_summaries),
    ]
    return list(
        chain(star_stats, *map_concurrently(lake.spark, write_summaries, groups))
    )


def net_total(table_name: str) -> Column:
    """Return an aggregate of a gold table's net sales, or null if it has no net sales column."""
    column = NET_SALES_COLUMNS.get(table_name)
    return (total_money(column) if column else lit(None).cast(MONEY_TYPE)).alias(
        "net_total"
    )


def _overwrite_tables(
    lake: Lake, model: SalesModel, names: list[str], checkpoint_dir: StoragePath | None
) -> list[GoldTableStats]:
    # Build all query plans first so a missing table or column fails before anything is overwritten.
    plans = dict(
        zip(names, map_concurrently(lake.spark, partial(getattr, model), names))
    )

    def overwrite(name: str) -> GoldTableStats:
        observation = Observation()
        rows_written = lake.gold_table(name).replace(
            plans[name].observe(observation, net_total(name))
        )
        log.info("gold %s: %d rows", name, rows_written)
        return GoldTableStats(
            name, rows_written, len(plans[name].columns), observation.get["net_total"]
        )

    def overwrite_with_checkpoint(name: str) -> GoldTableStats:
        checkpoint = checkpoint_dir / name
        if checkpoint.exists():
            *fields, total = json.loads(checkpoint.read_text())
            return GoldTableStats(*fields, total and Decimal(total))
        stats = overwrite(name)
        checkpoint.publish_text(json.dumps(stats, default=str))
        return stats

    return map_concurrently(
        lake.spark, overwrite_with_checkpoint if checkpoint_dir else overwrite, names
    )


def silver_to_gold(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the sales tables into silver, build gold from them, and report each table's totals."""
    lake = Lake(spark, root)
    load_silver(open_source(spark, data_dir), lake.silver, [SALES_SCHEMA])
    schema = f"table_name string, rows_written long, column_count int, net_total {MONEY_TYPE}"
    return report_frame(spark, load_gold(lake), schema)


def _write_gold_table(
    spark: SparkSession, data_dir: str, root: str | None, name: str
) -> DataFrame:
    model = RawModel(open_source(spark, data_dir))
    return Lake(spark, root).gold_table(name).store(getattr(model, name))


def dim_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each cleaned customer with their address, choosing the lowest address ID."""
    return _write_gold_table(spark, data_dir, root, "dim_customer")


def dim_product(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each cleaned product with its category and model names."""
    return _write_gold_table(spark, data_dir, root, "dim_product")


def dim_date(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write a date dimension covering every day from the first order date to the last."""
    return _write_gold_table(spark, data_dir, root, "dim_date")


def dim_seller(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each seller with their name and office location."""
    return _write_gold_table(spark, data_dir, root, "dim_seller")


def fact_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each cleaned order line with its header fields, amounts and date keys."""
    return _write_gold_table(spark, data_dir, root, "fact_sales")


def fact_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write one row per order with its billed amounts and line totals."""
    return _write_gold_table(spark, data_dir, root, "fact_orders")


def customer_sales_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write order count, units, sales, average line value and last order date per customer."""
    return _write_gold_table(spark, data_dir, root, "customer_sales_summary")


def product_sales_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write units, order count, gross sales, discounts and net sales per product."""
    return _write_gold_table(spark, data_dir, root, "product_sales_summary")


def monthly_sales_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write monthly order, customer, unit and net sales totals, and return them sorted by month."""
    return sort_by_period(
        _write_gold_table(spark, data_dir, root, "monthly_sales_summary")
    )


def sales_report_extract(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a denormalized table of sales lines with customer, product and calendar attributes."""
    model = open_model(spark, data_dir)
    product_columns = (
        "product_id",
        "product_name",
        "product_category",
        "product_model",
    )
    customer_columns = ("customer_id", "title", "gender", "city", "country_region")
    customers = model.customer_profiles.select(*customer_columns)
    lines = lookup_join(model.sales_lines, customers, "customer_id")
    lines = lookup_join(lines, model.dim_product.select(*product_columns), "product_id")
    # Derive calendar attributes from the order date to avoid joining the date dimension.
    order_date = to_calendar_date("order_date")
    extract = lines.select(
        *LINE_KEY,
        order_date.alias("full_date"),
        year(order_date).alias("year"),
        calendar_names(order_date)["month_name"].alias("month_name"),
        is_weekend(order_date).alias("is_weekend"),
        *customer_columns,
        *product_columns,
        "order_qty",
        "net_sales_amount",
    )
    return Lake(spark, root).gold_table("sales_report_extract").store(extract)
