"""Incremental updates to the gold star schema after a load has been merged into silver."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.incremental.order_book import ORDER_ID, ScopedModel
from tallyhouse.operators.combine import lookup_join, union_all
from tallyhouse.plans import summaries
from tallyhouse.plans.facts import LINE_KEY, aggregate_by_order
from tallyhouse.plans.model import GOLD_TIMESTAMP_COLUMN, SilverModel
from tallyhouse.session import map_concurrently
from tallyhouse.sources import catalog
from tallyhouse.sources.catalog import TableName
from tallyhouse.storage.keyed import IdRanges, KeyedTable, Scope
from tallyhouse.storage.lake import Lake
from tallyhouse.storage.table import Table

GOLD_TABLE_KEYS = {
    "dim_customer": ("customer_id",),
    "dim_product": ("product_id",),
    "dim_date": ("date_key",),
    "dim_seller": ("seller_id",),
    "fact_sales": LINE_KEY,
    "fact_orders": ("sales_order_id",),
    "customer_sales_summary": ("customer_id",),
    "product_sales_summary": ("product_id",),
    "monthly_sales_summary": summaries.MONTH_KEY,
}

# The ID column that links each source table's rows to the star schema.
SOURCE_ID_COLUMNS = {
    catalog.ORDER_HEADER: ORDER_ID,
    catalog.ORDER_DETAIL: ORDER_ID,
    catalog.CUSTOMER: "CustomerID",
    catalog.CUSTOMER_ADDRESS: "CustomerID",
    catalog.ADDRESS: "AddressID",
    catalog.PRODUCT: "ProductID",
    catalog.PRODUCT_CATEGORY: "ProductCategoryID",
    catalog.PRODUCT_MODEL: "ProductModelID",
    catalog.SELLER: "SellerID",
}

# The sales fact columns that the summaries group by, and the group keys derived from them.
GROUPING_COLUMNS = ("customer_id", "product_id", *summaries.MONTH_KEY)
MONTH_INDEX_SQL = "order_year * 12L + order_month"
GROUP_KEYS_SQL = f"'buyer', bigint(customer_id), 'sold', bigint(product_id), 'month', {MONTH_INDEX_SQL}"


class StarSchemaUpdater:
    """Recomputes the orders, customers, products and months affected by incremental loads.

    Covers every gold table that exists in the lake. Affected keys are persisted as ``kind`` and
    ``id`` pairs before any data is written, and stay pending until the update completes. After a
    failure, the next update therefore finishes the work.
    """

    def __init__(self, lake: Lake, ranges: IdRanges, run_time: datetime):
        self._lake = lake
        self._ranges = ranges
        self._run_time = run_time
        self._notes = Table(lake.state("load") / "affected")
        self._stored = {name.table for name in lake.gold.tables([catalog.SALES_SCHEMA])}

    def expect(self, batches: Mapping[TableName, DataFrame]) -> None:
        """Record the IDs in raw batches as pending before the batches are merged into silver."""
        id_dfs = [
            df.selectExpr(
                f"'{SOURCE_ID_COLUMNS[name]}' AS kind",
                f"bigint({SOURCE_ID_COLUMNS[name]}) AS id",
            )
            for name, df in batches.items()
            if SOURCE_ID_COLUMNS.get(name) in df.columns
        ]
        if id_dfs:
            self._notes.append(union_all(id_dfs).distinct(), "kind")

    def run(self) -> None:
        """Update the fact tables, then update the dimensions and summaries concurrently."""
        if self._notes.exists():
            self._orders()
            sales = (
                self._keyed("fact_sales").read_all()
                if "fact_sales" in self._stored
                else None
            )
            summary_steps = self._customers, self._products, self._months
            steps = (
                *(partial(step, sales) for step in summary_steps),
                self._calendar_and_sellers,
            )
            map_concurrently(self._lake.spark, lambda step: step(), steps)
            self._notes.replace(self._notes.read().limit(0), "kind")

    def _orders(self) -> None:
        scope = self._scope(*self._noted(ORDER_ID))
        if scope and "fact_sales" in self._stored:
            fact = self._keyed("fact_sales", GROUPING_COLUMNS)
            changes = fact.differences(self._model(ORDER_ID, scope).fact_sales, scope)
            previous_lines = (
                changes.rows.where("old IS NOT NULL")
                .select("old.*")
                .select(*GROUPING_COLUMNS)
            )
            affected_lines = previous_lines.union(
                changes.rows.select(*GROUPING_COLUMNS)
            )
            group_keys = affected_lines.selectExpr(
                f"stack(3, {GROUP_KEYS_SQL}) AS (kind, id)"
            )
            self._notes.append(group_keys.distinct(), "kind")
            fact.write(changes)
        if scope and "fact_orders" in self._stored:
            self._keyed("fact_orders").update(
                self._model(ORDER_ID, scope).fact_orders, scope
            )

    def _customers(self, sales: DataFrame | None) -> None:
        changed_ids = self._noted("CustomerID") + self._referring(
            catalog.CUSTOMER_ADDRESS, "AddressID"
        )
        scope = self._scope(*changed_ids, *self._noted("buyer"))
        if scope and "dim_customer" in self._stored:
            dimension = self._keyed("dim_customer")
            if changed_ids:
                dimension.update(self._model("CustomerID", scope).dim_customer, scope)
            if "customer_sales_summary" in self._stored:
                orders = aggregate_by_order(scope.inside(sales, "customer_id"))
                totals = summaries.customer_summary(orders, dimension.read(scope))
                self._keyed("customer_sales_summary").update(totals, scope)

    def _products(self, sales: DataFrame | None) -> None:
        foreign_keys = ("ProductCategoryID", "ProductModelID")
        changed_ids = self._noted("ProductID") + self._referring(
            catalog.PRODUCT, *foreign_keys
        )
        scope = self._scope(*changed_ids, *self._noted("sold"))
        if scope and "dim_product" in self._stored:
            dimension = self._keyed("dim_product")
            if changed_ids:
                dimension.update(self._model("ProductID", scope).dim_product, scope)
            if "product_sales_summary" in self._stored:
                lines = scope.inside(sales, "product_id")
                totals = summaries.product_summary(
                    lines, dimension.read(scope), stored=True
                )
                self._keyed("product_sales_summary").update(totals, scope)

    def _months(self, sales: DataFrame | None) -> None:
        months = [month for ids in self._noted("month") for (month,) in ids.collect()]
        if months and "monthly_sales_summary" in self._stored:
            summary = self._keyed("monthly_sales_summary")
            is_affected = expr(MONTH_INDEX_SQL).isin(months)
            # Filter directly on the year column to allow predicate pushdown.
            year_filter = col("order_year").isin(
                sorted({(month - 1) // 12 for month in months})
            )
            orders = aggregate_by_order(sales.where(year_filter & is_affected))
            unchanged_months = summary.table.read().where(~is_affected)
            summary.update(
                summaries.build_monthly_summary(orders).unionByName(unchanged_months)
            )

    def _calendar_and_sellers(self) -> None:
        model = SilverModel(self._lake, self._run_time)
        if "dim_date" in self._stored and self._noted(ORDER_ID):
            self._keyed("dim_date").update(model.dim_date)
        if "dim_seller" in self._stored and (
            self._noted("SellerID") or self._noted("AddressID")
        ):
            self._keyed("dim_seller").update(model.dim_seller)

    def _noted(self, kind: str) -> list[DataFrame]:
        """Return the pending IDs of this kind as a one-DataFrame list, or ``[]`` if none exist."""
        ids = self._notes.read_partitions("kind", [kind]).select("id")
        return [ids] if ids.inputFiles() else []

    def _referring(self, name: TableName, *foreign_keys: str) -> list[DataFrame]:
        """Return the IDs of silver rows that reference a pending ID in any of ``foreign_keys``."""
        return [
            lookup_join(
                self._lake.silver.read(name), ids.toDF(column), column, how="semi"
            ).select(col(SOURCE_ID_COLUMNS[name]).alias("id"))
            for column in foreign_keys
            for ids in self._noted(column)
        ]

    def _scope(self, *id_dfs: DataFrame) -> Scope | None:
        return self._ranges.scope_of(union_all(id_dfs), "id") if id_dfs else None

    def _model(self, id_column: str, scope: Scope) -> ScopedModel:
        return ScopedModel(self._lake, self._ranges, id_column, scope, self._run_time)

    def _keyed(self, name: str, preimage_columns: tuple[str, ...] = ()) -> KeyedTable:
        table = self._lake.gold_table(name)
        return KeyedTable(
            table,
            GOLD_TABLE_KEYS[name],
            self._ranges,
            [GOLD_TIMESTAMP_COLUMN],
            remembered=preimage_columns,
        )
