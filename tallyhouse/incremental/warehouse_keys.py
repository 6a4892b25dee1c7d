"""A star schema with surrogate keys, where every sale has a matching customer and product row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.incremental.order_book import OrderBook
from tallyhouse.incremental.upsert import SilverTable
from tallyhouse.operators.combine import lookup_join, union_all
from tallyhouse.operators.series import Series
from tallyhouse.plans.cleaning import valid_rows
from tallyhouse.plans.facts import LINE_KEY
from tallyhouse.session import map_concurrently
from tallyhouse.sources import catalog
from tallyhouse.sources.catalog import Source, TableName
from tallyhouse.storage.keyed import DEFAULT_RANGES, IdRanges, KeyedTable
from tallyhouse.storage.lake import Lake
from tallyhouse.storage.scratch import materialize

# Each dimension's attributes, mapped to their source columns in silver.
CUSTOMER_ATTRIBUTES = {
    "first_name": "FirstName",
    "last_name": "LastName",
    "gender": "Gender",
}
PRODUCT_ATTRIBUTES = {
    "product_name": "Name",
    "color": "Color",
    "list_price": "ListPrice",
}
MEASURES = ("order_date_key", "order_qty", "net_sales_amount")


class SurrogateKeyDimension:
    """A dimension with stable surrogate keys and placeholders for members not yet in silver.

    Keys are sequential from 1, assigned to each load's new members in ID order. A null ID gets 0.
    """

    def __init__(
        self,
        lake: Lake,
        name: TableName,
        attributes: Mapping[str, str],
        ranges: IdRanges,
    ):
        entity = name.table.lower()
        self.id = f"{entity}_id"
        self.key = f"{entity}_key"
        self.table = lake.gold_table(f"keyed_{entity}")
        self._flag = f"{entity}_is_placeholder"
        self._attributes = attributes
        self._silver = SilverTable(lake, name, ranges)
        self._members = KeyedTable(self.table, [self.id], ranges)

    def admit(self, source: Source, sales: DataFrame) -> DataFrame:
        """Upsert the members in ``source`` or referenced by ``sales``, and return their keys."""
        silver, (source_id,) = self._silver, self._silver.spec.key
        valid_df = valid_rows(source.read(silver.name), silver.spec)
        ids = materialize(
            sales.select(self.id).union(valid_df.select(source_id)).distinct()
        )
        scope = self._members.scope_of(ids)
        silver.merge(valid_df, scope)

        incoming_df = ids.withColumn(
            self.key, when(col(self.id).isNull(), lit(0).cast("long"))
        )
        existing_df = self._members.read(scope, like=incoming_df).select(
            self.id, self.key
        )
        members = (
            existing_df.union(incoming_df)
            .groupBy(self.id)
            .agg(F.max(self.key).alias(self.key))
        )
        attributes_df = silver.rows.read(scope).select(
            col(source_id).alias(self.id),
            *(col(column).alias(name) for name, column in self._attributes.items()),
            lit(False).alias(self._flag),
        )
        dimension_df = self._with_new_keys(members).join(attributes_df, self.id, "left")
        self._members.update(dimension_df.fillna({self._flag: True}), scope)
        return self._members.read(scope).select(self.id, self.key)

    def _with_new_keys(self, members: DataFrame) -> DataFrame:
        max_key = (
            self.table.read().agg(F.max(self.key)).first()[0]
            if self.table.exists()
            else None
        )
        new_df = members.where(col(self.key).isNull()).drop(self.key)
        numbered_df = Series.arrange(new_df, [self.id]).with_position(self.key).rows()
        keyed_df = members.where(col(self.key).isNotNull())
        return union_all(
            [keyed_df, numbered_df.withColumn(self.key, col(self.key) + (max_key or 0))]
        )


class SurrogateKeyStarSchema:
    """Customer and product dimensions, and a sales fact that references them by surrogate key."""

    def __init__(self, lake: Lake, ranges: IdRanges = DEFAULT_RANGES):
        self._book = OrderBook(lake, ranges)
        self._fact = KeyedTable(lake.gold_table("keyed_sales"), LINE_KEY, ranges)
        self._dimensions = (
            SurrogateKeyDimension(lake, catalog.CUSTOMER, CUSTOMER_ATTRIBUTES, ranges),
            SurrogateKeyDimension(lake, catalog.PRODUCT, PRODUCT_ATTRIBUTES, ranges),
        )

    def apply(self, source: Source) -> None:
        """Merge a load of raw order headers, order lines, customers and products."""
        orders = self._book.validate(
            *map(source.read, (catalog.ORDER_HEADER, catalog.ORDER_DETAIL))
        )
        columns = (*LINE_KEY, "customer_id", "product_id", *MEASURES)
        sales = materialize(
            self._book.merge(orders).fact_sales.select(*columns), compressed=True
        )
        key_lookups = map_concurrently(
            sales.sparkSession,
            lambda dimension: dimension.admit(source, sales),
            self._dimensions,
        )
        fact_df = sales
        for dimension, key_lookup in zip(self._dimensions, key_lookups):
            fact_df = lookup_join(
                fact_df, key_lookup, dimension.id, match_nulls=True
            ).drop(dimension.id)
        self._fact.update(fact_df, orders.scope)

    def sales(self) -> DataFrame:
        """Return the sales fact joined to its dimensions on their surrogate keys."""
        sales = self._fact.read_all()
        for dimension in self._dimensions:
            sales = lookup_join(sales, dimension.table.read(), dimension.key)
        return sales
