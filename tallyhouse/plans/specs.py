"""Deduplication keys and data quality rules for each source table."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from tallyhouse.operators.rules import (
    Rule,
    non_negative,
    not_null,
    null_or_non_negative,
    positive,
)


@dataclass(frozen=True)
class TableSpec:
    """Cleaning configuration for a source table.

    Attributes:
        key: Deduplication key columns. ``None`` removes only exact duplicate rows;
            an empty tuple disables deduplication.
        rules: Data quality rules a row must pass to be kept.
        version: The column whose highest value identifies the latest record for a key.
        as_text: Columns to cast to string regardless of their source type.
        not_dates: String columns to exclude from date parsing although their name contains "date".
        strict_dates: Whether unparseable date strings fail the job instead of becoming null.
    """

    key: tuple[str, ...] | None = None
    rules: tuple[Rule, ...] = ()
    version: str = "ModifiedDate"
    as_text: tuple[str, ...] = ()
    not_dates: tuple[str, ...] = ()
    strict_dates: bool = False

    def narrowed_to(self, columns: Collection[str]) -> TableSpec:
        """Return a copy with the key, rules and string casts restricted to the given columns."""
        return replace(
            self,
            key=self.key and tuple(name for name in self.key if name in columns),
            rules=tuple(rule for rule in self.rules if rule.column in columns),
            as_text=tuple(name for name in self.as_text if name in columns),
        )


# Source schemas to clean by default.
SILVER_SCHEMAS = ("SalesLT", "dbo")

# Keyed by unqualified table name. Unlisted tables use the default spec.
TABLE_SPECS = {
    "Customer": TableSpec(
        key=("CustomerID",),
        rules=(not_null("CustomerID"), not_null("FirstName"), not_null("LastName")),
    ),
    "Address": TableSpec(
        key=("AddressID",),
        rules=(not_null("AddressID"), not_null("City")),
        as_text=("PostalCode",),
    ),
    "CustomerAddress": TableSpec(key=("CustomerID", "AddressID")),
    "Product": TableSpec(
        key=("ProductID",),
        rules=(
            not_null("ProductID"),
            not_null("Name"),
            null_or_non_negative("ListPrice"),
            null_or_non_negative("StandardCost"),
        ),
    ),
    "ProductCategory": TableSpec(
        key=("ProductCategoryID",),
        rules=(not_null("ProductCategoryID"), not_null("Name")),
    ),
    "ProductModel": TableSpec(
        key=("ProductModelID",),
        rules=(not_null("ProductModelID"), not_null("Name")),
    ),
    "SalesOrderHeader": TableSpec(
        key=("SalesOrderID",),
        rules=(
            not_null("SalesOrderID"),
            not_null("OrderDate"),
            non_negative("SubTotal"),
            non_negative("TaxAmt"),
            non_negative("Freight"),
            non_negative("TotalDue"),
        ),
    ),
    "SalesOrderDetail": TableSpec(
        key=("SalesOrderID", "SalesOrderDetailID"),
        rules=(
            not_null("SalesOrderID"),
            not_null("SalesOrderDetailID"),
            not_null("ProductID"),
            positive("OrderQty"),
            non_negative("UnitPrice"),
            non_negative("UnitPriceDiscount"),
        ),
    ),
}

# The seller table is outside the schemas that a refresh cleans; only the seller dimension uses it.
SELLER_SPEC = TableSpec(key=("SellerID",), rules=(not_null("SellerID"),))


def get_table_spec(
    table_name: str, specs: Mapping[str, TableSpec] = TABLE_SPECS
) -> TableSpec:
    """Return the spec for an unqualified table name, or the default spec if it is not listed."""
    return specs.get(table_name, TableSpec())
