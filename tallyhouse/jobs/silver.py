"""Bronze to silver: standardize, validate and deduplicate each table, and add lineage columns."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.run_report import report_frame
from tallyhouse.operators.standardize import add_lineage, with_snake_case_names
from tallyhouse.plans.cleaning import clean
from tallyhouse.plans.model import current_time
from tallyhouse.plans.specs import (
    SILVER_SCHEMAS,
    TABLE_SPECS,
    TableSpec,
    get_table_spec,
)
from tallyhouse.session import map_concurrently
from tallyhouse.sources import catalog
from tallyhouse.sources.catalog import Source, TableName
from tallyhouse.sources.extracts import open_source
from tallyhouse.storage.lake import Lake, Layer

log = logging.getLogger(__name__)


class CleaningStats(NamedTuple):
    """Cleaning metrics for one table. ``removed_rows`` counts both duplicate and rejected rows."""

    schema_name: str
    table_name: str
    key_columns_used: int
    rules_applied: int
    source_rows: int
    silver_rows: int
    removed_rows: int


def clean_table(
    raw_df: DataFrame,
    silver: Layer,
    name: TableName,
    spec: TableSpec,
    run_time: datetime,
) -> CleaningStats:
    """Overwrite one silver table with the cleaned rows of ``raw_df``."""
    rows_written = silver.table(name).replace(
        add_lineage(clean(raw_df, spec), *name, run_time)
    )
    # Counting a Parquet table reads only its footers, and stays accurate when tasks are retried.
    rows_read = raw_df.count()
    log.info("silver %s: %d of %d rows kept", name, rows_written, rows_read)
    applied_spec = spec.narrowed_to(raw_df.columns)
    return CleaningStats(
        *name,
        len(applied_spec.key or ()),
        len(applied_spec.rules),
        rows_read,
        rows_written,
        rows_read - rows_written,
    )


def load_silver(
    bronze: Source,
    silver: Layer,
    schemas: Collection[str] = SILVER_SCHEMAS,
    specs: Mapping[str, TableSpec] = TABLE_SPECS,
    run_time: datetime | None = None,
) -> list[CleaningStats]:
    """Clean every table in ``schemas``. For tables without a spec, drop only exact duplicates."""
    run_time = run_time or current_time()

    def load_table(name: TableName) -> CleaningStats:
        return clean_table(
            bronze.read(name), silver, name, get_table_spec(name.table, specs), run_time
        )

    return map_concurrently(silver.spark, load_table, bronze.tables(schemas))


def bronze_to_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean the sales and back-office tables, and report rows read, written and removed."""
    return report_frame(
        spark,
        load_silver(open_source(spark, data_dir), Lake(spark, root).silver),
        "schema_name string, table_name string, "
        "source_rows long, silver_rows long, removed_rows long",
    )


def _write_silver_table(
    spark: SparkSession, data_dir: str, root: str | None, name: TableName
) -> DataFrame:
    clean_df = clean(
        open_source(spark, data_dir).read(name), get_table_spec(name.table)
    )
    return (
        Lake(spark, root)
        .silver.table(name)
        .store(add_lineage(clean_df, *name, current_time()))
    )


def silver_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the latest version of each customer that has an id, a first name and a last name."""
    return _write_silver_table(spark, data_dir, root, catalog.CUSTOMER)


def silver_address(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the latest version of each address that has an id and a city."""
    return _write_silver_table(spark, data_dir, root, catalog.ADDRESS)


def silver_customer_address(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the latest version of each customer-address link, including orphaned links."""
    return _write_silver_table(spark, data_dir, root, catalog.CUSTOMER_ADDRESS)


def silver_product(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the latest version of each product that has an id, a name and no negative price."""
    return _write_silver_table(spark, data_dir, root, catalog.PRODUCT)


def silver_product_category(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the latest version of each product category that has an id and a name."""
    return _write_silver_table(spark, data_dir, root, catalog.PRODUCT_CATEGORY)


def silver_product_model(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the latest version of each product model that has an id and a name."""
    return _write_silver_table(spark, data_dir, root, catalog.PRODUCT_MODEL)


def silver_order_header(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the latest version of each order that has an id, a parseable date and valid amounts."""
    return _write_silver_table(spark, data_dir, root, catalog.ORDER_HEADER)


def silver_order_detail(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the latest version of each order line that has ids and a valid quantity and price."""
    return _write_silver_table(spark, data_dir, root, catalog.ORDER_DETAIL)


def silver_event_log(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the distinct standardized log entries; the log has no key or validation rules."""
    return _write_silver_table(spark, data_dir, root, catalog.EVENT_LOG)


def snake_case_columns(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the silver products with the snake_case column names used by the gold layer."""
    return with_snake_case_names(silver_product(spark, data_dir, root))
