"""Erasure of customers' personal data (PII) from a refreshed lake, preserving their sales."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, expr, lit, when

from tallyhouse.functions.text import quoted
from tallyhouse.jobs.refresh import refresh
from tallyhouse.jobs.silver import clean_table
from tallyhouse.operators.combine import lookup_join, union_all, get_unique_column_name
from tallyhouse.plans.model import GoldModel, SilverModel, current_time
from tallyhouse.plans.specs import TABLE_SPECS, TableSpec, get_table_spec
from tallyhouse.session import map_concurrently
from tallyhouse.sources import catalog
from tallyhouse.sources.catalog import TableName
from tallyhouse.sources.extracts import open_source
from tallyhouse.storage.lake import Lake, Layer
from tallyhouse.storage.paths import StoragePath
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Table
from tallyhouse.storage.views import republish_views

log = logging.getLogger(__name__)

ERASED = "ERASED"
NAME_COLUMNS = ("FirstName", "LastName")

# Addresses are looked up through the link table, so they must be rewritten before it.
SOURCE_TABLES = (catalog.ADDRESS, catalog.CUSTOMER_ADDRESS, catalog.CUSTOMER)
GOLD_MODELS = {"dim_customer": SilverModel, "customer_sales_summary": GoldModel}


def find_dormant_customers(lake: Lake, cutoff: date) -> DataFrame:
    """Return each ``CustomerID`` with no account update or valid order since ``cutoff``."""
    account_updates = lake.bronze.read(catalog.CUSTOMER).selectExpr(
        "CustomerID", "ModifiedDate AS seen"
    )
    orders = lake.silver.read(catalog.ORDER_HEADER).selectExpr(
        "CustomerID", "OrderDate AS seen"
    )
    is_recent = col("seen") >= lit(cutoff)
    return (
        account_updates.union(orders.where(is_recent))
        .groupBy("CustomerID")
        .agg(count_if(is_recent).alias("activities"))
        .where("CustomerID IS NOT NULL AND activities = 0")
        .select("CustomerID")
    )


def erase_customers(
    lake: Lake,
    customers: DataFrame,
    specs: Mapping[str, TableSpec] = TABLE_SPECS,
    run_time: datetime | None = None,
) -> list[StoragePath]:
    """Erase the PII of each ``CustomerID`` and return the old version directories left to delete.

    Names are replaced with ``ERASED`` and other string columns are set to null. The customers'
    address links are deleted, along with their addresses unless another link or a seller references
    them. The changes propagate to silver, the customer dimension and the customer summary. Tables
    written only by other jobs, such as the history, require rerunning those jobs.

    Bronze is updated last so an interrupted run can be retried. Rerunning after success is a no-op.
    """
    customer_ids = materialize(customers.select("CustomerID").distinct())
    if _has_personal_data(lake.bronze, customer_ids):
        run_time, erased_tables = run_time or current_time(), _build_erased_tables(
            lake.bronze, customer_ids
        )

        def rebuild_silver_table(name: TableName) -> None:
            clean_table(
                erased_tables[name],
                lake.silver,
                name,
                get_table_spec(name.table, specs),
                run_time,
            )

        map_concurrently(lake.spark, rebuild_silver_table, SOURCE_TABLES)
        for name, model_class in GOLD_MODELS.items():
            if (table := lake.gold_table(name)).exists():
                table.replace(getattr(model_class(lake, run_time), name))
                republish_views(table)
        for name in SOURCE_TABLES:
            lake.bronze.table(name).replace(erased_tables[name])
    return [path for _, table in _get_pii_tables(lake) for path in table.leftovers()]


def erase_dormant_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: str = "2023-01-01",
) -> DataFrame:
    """Load a lake, erase customers inactive since ``cutoff``, and report row counts per table.

    Without a ``root``, the run owns a scratch lake and deletes the old table versions. With a
    ``root``, nothing is deleted: the old versions are logged for the lake's owner to delete.
    """
    lake = Lake(spark, root)
    outputs = refresh(open_source(spark, data_dir), lake)
    counts_before = {
        (output.layer, output.table_name): output.row_count for output in outputs
    }
    for path in erase_customers(
        lake, find_dormant_customers(lake, date.fromisoformat(cutoff))
    ):
        if lake.is_scratch:
            lake.discard(path)
        else:
            log.warning("delete %s to complete the erasure", path)

    def compute_table_stats(layer: str, table: Table) -> DataFrame:
        df, name = table.read(), table.path.name
        last_name_sql = next(
            (c for c in ("LastName", "last_name") if c in df.columns), "NULL"
        )
        return df.agg(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            lit(counts_before[layer, name]).cast("long").alias("rows_before"),
            count("*").alias("rows_after"),
            expr(f"count_if({last_name_sql} = '{ERASED}') AS erased_rows"),
        )

    return union_all(compute_table_stats(*entry) for entry in _get_pii_tables(lake))


def _get_pii_tables(lake: Lake) -> list[tuple[str, Table]]:
    return [
        *(("bronze", lake.bronze.table(name)) for name in SOURCE_TABLES),
        *(("silver", lake.silver.table(name)) for name in SOURCE_TABLES),
        *(("gold", lake.gold_table(name)) for name in GOLD_MODELS),
    ]


def _build_erasure_values(accounts: DataFrame) -> dict[str, Column]:
    """Return the replacement expression for each string column of an erased account."""
    string_columns = (name for name, dtype in accounts.dtypes if dtype == "string")
    return {
        name: when(col(quoted(name)).isNotNull() & (name in NAME_COLUMNS), ERASED)
        for name in string_columns
    }


def _has_personal_data(bronze: Layer, customer_ids: DataFrame) -> bool:
    accounts = bronze.read(catalog.CUSTOMER)
    links = bronze.read(catalog.CUSTOMER_ADDRESS)
    erasure_values = _build_erasure_values(accounts)
    accounts_with_pii = accounts.where(
        array(*map(quoted, erasure_values)) != array(*erasure_values.values())
    )
    ids_with_pii = accounts_with_pii.select("CustomerID").union(
        links.select("CustomerID")
    )
    return not lookup_join(
        ids_with_pii, customer_ids, "CustomerID", how="semi"
    ).isEmpty()


def _build_erased_tables(
    bronze: Layer, customer_ids: DataFrame
) -> dict[TableName, DataFrame]:
    addresses, links, accounts = map(bronze.read, SOURCE_TABLES)
    deleted_links, retained_links = (
        lookup_join(links, customer_ids, "CustomerID", how=how)
        for how in ("semi", "anti")
    )
    referenced_ids = retained_links.select("AddressID")
    if bronze.table(catalog.SELLER).exists():
        referenced_ids = referenced_ids.union(
            bronze.read(catalog.SELLER).select("AddressID")
        )
    orphaned_ids = (
        deleted_links.select("AddressID")
        .distinct()
        .join(referenced_ids.distinct(), "AddressID", "anti")
    )

    flag_column = get_unique_column_name("chosen", accounts)
    redacted_columns = {
        name: when(col(flag_column), erasure_value).otherwise(col(quoted(name)))
        for name, erasure_value in _build_erasure_values(accounts).items()
    }
    flagged_accounts = lookup_join(
        accounts, customer_ids.withColumn(flag_column, lit(True)), "CustomerID"
    )
    return {
        catalog.ADDRESS: lookup_join(addresses, orphaned_ids, "AddressID", how="anti"),
        catalog.CUSTOMER_ADDRESS: retained_links,
        catalog.CUSTOMER: flagged_accounts.withColumns(redacted_columns).drop(
            flag_column
        ),
    }
