"""Ingestion of branch order CSV files: landed as strings, then parsed and validated."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim

from tallyhouse.functions.text import parse_decimal, parse_integer
from tallyhouse.plans.cleaning import clean
from tallyhouse.plans.specs import get_table_spec
from tallyhouse.sources.catalog import ORDER_HEADER, TableName
from tallyhouse.sources.csv_files import CsvLayout, read_lines
from tallyhouse.storage.lake import Lake
from tallyhouse.storage.paths import StoragePath

BRANCH_ORDER = TableName("Branch", "Order")

INTEGER_TYPES = {"SalesOrderID": "bigint", "CustomerID": "bigint", "Status": "int"}
AMOUNT_COLUMNS = ("SubTotal", "TaxAmt", "Freight", "TotalDue")
ORDER_FILE_LAYOUT = CsvLayout(
    ("SalesOrderID", "CustomerID", "OrderDate", "Status", *AMOUNT_COLUMNS, "OrderNote")
)

# The records have no modification time. File names sort chronologically, so use them as the version.
BRANCH_ORDER_SPEC = replace(get_table_spec(ORDER_HEADER.table), version="source_file")


def land_order_files(input_dir: str, lake: Lake) -> DataFrame:
    """Overwrite the bronze table with the well-formed CSV records and return it.

    Malformed records are quarantined with their source file name.
    """
    lines = read_lines(StoragePath(lake.spark, input_dir))
    lake.quarantine.table(BRANCH_ORDER).replace(ORDER_FILE_LAYOUT.malformed(lines))
    return lake.bronze.table(BRANCH_ORDER).store(ORDER_FILE_LAYOUT.well_formed(lines))


def clean_branch_orders(lake: Lake) -> DataFrame:
    """Overwrite the silver table with the latest valid version of each bronze order and return it.

    Numeric values that fail to parse become null, and the order header cleaning rules apply.
    """
    numeric_columns = {
        **{
            name: parse_integer(trim(name), dtype)
            for name, dtype in INTEGER_TYPES.items()
        },
        **{
            name: parse_decimal(trim(name), precision=19, scale=4)
            for name in AMOUNT_COLUMNS
        },
    }
    bronze_df = lake.bronze.read(BRANCH_ORDER).select(
        *ORDER_FILE_LAYOUT.columns, "source_file"
    )
    orders = clean(bronze_df.withColumns(numeric_columns), BRANCH_ORDER_SPEC)
    return lake.silver.table(BRANCH_ORDER).store(orders)
