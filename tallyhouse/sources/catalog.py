"""Table names in the sales database and the protocol that data sources implement."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame


class TableName(NamedTuple):
    """A schema-qualified table name, as it appears in the source."""

    schema: str
    table: str

    def __str__(self) -> str:
        return f"{self.schema}.{self.table}"

    @classmethod
    def parse(cls, qualified_name: str) -> TableName:
        """Parse a ``schema.table`` string."""
        return cls(*qualified_name.split(".", 1))


class Source(Protocol):
    """A data source that can list and read tables."""

    def tables(self, schemas: Collection[str] | None = None) -> list[TableName]:
        """List tables, optionally filtered by schema."""

    def read(self, name: TableName) -> DataFrame:
        """Read a full table."""


SALES_SCHEMA = "SalesLT"

CUSTOMER = TableName(SALES_SCHEMA, "Customer")
ADDRESS = TableName(SALES_SCHEMA, "Address")
CUSTOMER_ADDRESS = TableName(SALES_SCHEMA, "CustomerAddress")
PRODUCT = TableName(SALES_SCHEMA, "Product")
PRODUCT_CATEGORY = TableName(SALES_SCHEMA, "ProductCategory")
PRODUCT_MODEL = TableName(SALES_SCHEMA, "ProductModel")
ORDER_HEADER = TableName(SALES_SCHEMA, "SalesOrderHeader")
ORDER_DETAIL = TableName(SALES_SCHEMA, "SalesOrderDetail")
EVENT_LOG = TableName("dbo", "EventLog")
SELLER = TableName("Staff", "Seller")
