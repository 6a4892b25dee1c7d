"""The sales model: a single interface to all silver and gold tables, each planned lazily.

Three implementations expose the same tables from different source layers:

* :class:`RawModel` cleans raw rows as part of each query and needs no persisted tables.
* :class:`SilverModel` reads a lake's silver layer.
* :class:`GoldModel` also reads the lake's persisted dimensions and sales fact table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.functions.text import or_unknown
from tallyhouse.operators.combine import lookup_join
from tallyhouse.operators.skew import SkewSplit
from tallyhouse.operators.standardize import with_snake_case_names
from tallyhouse.plans import dimensions, facts, summaries
from tallyhouse.plans.cleaning import clean_columns
from tallyhouse.plans.specs import SELLER_SPEC, get_table_spec
from tallyhouse.session import configure_task_sizes
from tallyhouse.sources import catalog
from tallyhouse.sources.catalog import Source, TableName
from tallyhouse.sources.extracts import open_source
from tallyhouse.storage.lake import Lake

GOLD_TIMESTAMP_COLUMN = "gold_processed_at"


def current_time() -> datetime:
    """Return the current UTC time, the default processing timestamp for a run."""
    return datetime.now(timezone.utc)


def with_gold_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run timestamp as ``gold_processed_at``."""
    return df.withColumn(GOLD_TIMESTAMP_COLUMN, lit(run_time))


class SalesModel(ABC):
    """The star schema and its intermediate tables, all with snake_case column names."""

    def __init__(self, raw: Source, run_time: datetime | None = None):
        self.raw = raw
        self.run_time = run_time or current_time()

    @abstractmethod
    def silver(self, table_name: TableName, *columns: str) -> DataFrame:
        """Select columns from a silver table, raising if the table or a column is missing."""

    def headers(self, *columns: str) -> DataFrame:
        """Select the given columns from the cleaned order headers."""
        return self.silver(catalog.ORDER_HEADER, *columns)

    def customers(self, *columns: str) -> DataFrame:
        """Select the ID and the given columns from the cleaned customers."""
        return self.silver(catalog.CUSTOMER, "customer_id", *columns)

    def products(self, *columns: str) -> DataFrame:
        """Select the ID, ``product_name`` and the given columns from the cleaned products."""
        products = self.silver(catalog.PRODUCT, "product_id", "name", *columns)
        return products.withColumnRenamed("name", "product_name")

    def lines(self, terms: Sequence[str] = facts.LINE_MEASURE_COLUMNS) -> SkewSplit:
        """Return IDs and ``terms`` of cleaned lines, including orphans, skew-split by order ID."""
        lines = self.silver(catalog.ORDER_DETAIL, *facts.LINE_ID_COLUMNS, *terms)
        return SkewSplit.by_key(lines, "sales_order_id")

    def sales(
        self, *header_columns: str, terms: Sequence[str] = facts.LINE_MEASURE_COLUMNS
    ) -> SkewSplit:
        """Join the given header columns onto ``lines``, dropping orphaned lines."""
        headers = self.headers("sales_order_id", *header_columns)
        return self.lines(terms).join(headers, "sales_order_id")

    @cached_property
    def addresses(self) -> DataFrame:
        """The cleaned addresses."""
        column_renames = {
            "address_line1": "address_line_1",
            "address_line2": "address_line_2",
        }
        columns = (
            "address_id",
            *column_renames,
            *dimensions.PLACE_COLUMNS,
            "postal_code",
        )
        return self.silver(catalog.ADDRESS, *columns).withColumnsRenamed(column_renames)

    def address_links(self, *columns: str) -> DataFrame:
        """Select both IDs and the given columns from the customer-address bridge table."""
        return self.silver(
            catalog.CUSTOMER_ADDRESS, "customer_id", "address_id", *columns
        )

    def categories(self, *columns: str) -> DataFrame:
        """Select the ID, name and the given columns from the cleaned product categories."""
        return self.silver(
            catalog.PRODUCT_CATEGORY, "product_category_id", "name", *columns
        )

    @cached_property
    def dim_customer(self) -> DataFrame:
        """The customer dimension, with at most one address per customer."""
        customers = self.silver(catalog.CUSTOMER, *dimensions.CUSTOMER_COLUMNS)
        dimension = dimensions.build_customer_dimension(
            customers, self.address_links(), self.addresses
        )
        return with_gold_timestamp(dimension, self.run_time)

    @cached_property
    def customer_profiles(self) -> DataFrame:
        """Each customer's title, gender and primary address. ``dim_customer`` omits gender."""
        addresses = dimensions.get_primary_addresses(
            self.address_links(), self.addresses
        )
        return self.customers("title", "gender").join(addresses, "customer_id", "left")

    @cached_property
    def dim_product(self) -> DataFrame:
        """The product dimension, including each product's category and model."""
        products = self.products(
            *dimensions.PRODUCT_ATTRIBUTES, "product_category_id", "product_model_id"
        )
        models = self.silver(catalog.PRODUCT_MODEL, "product_model_id", "name")
        dimension = dimensions.build_product_dimension(
            products, self.categories(), models
        )
        return with_gold_timestamp(dimension, self.run_time)

    @cached_property
    def product_labels(self) -> DataFrame:
        """Product names and categories, the subset of ``dim_product`` that most reports need."""
        return dimensions.with_category(
            self.products("product_category_id"), self.categories()
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        """The date dimension spanning the full order date range, including orders without lines."""
        bounds = dimensions.get_date_bounds(self.headers("order_date"))
        return dimensions.build_date_dimension(dimensions.build_date_spine(bounds))

    @cached_property
    def dim_seller(self) -> DataFrame:
        """The seller dimension with locations. Sellers have no silver table and are cleaned here."""
        raw_sellers = self.raw.read(catalog.SELLER)
        sellers = clean_columns(
            raw_sellers, SELLER_SPEC, "seller_id", "name", "address_id"
        )
        return dimensions.build_seller_dimension(sellers, self.addresses)

    @cached_property
    def fact_sales(self) -> DataFrame:
        """The sales fact table, with one row per order line that has a matching header."""
        return with_gold_timestamp(
            facts.sales_fact(self.sales(*facts.ORDER_FIELDS).rows()), self.run_time
        )

    @cached_property
    def sales_lines(self) -> DataFrame:
        """The rows of ``fact_sales``, with header columns limited to customer and order date."""
        return facts.with_sales_fields(self.sales("customer_id", "order_date").rows())

    @cached_property
    def ordered_products(self) -> DataFrame:
        """A projection of ``sales_lines`` for queries that need no quantities or amounts."""
        return facts.with_order_periods(
            self.sales("customer_id", "order_date", terms=()).rows()
        )

    @cached_property
    def order_totals(self) -> DataFrame:
        """Line totals per order ID. IDs without a header are not guaranteed to be included."""
        lines = self.lines().transform(facts.with_sales_measures)
        return lines.transform(facts.line_totals, "sales_order_id").rows()

    @cached_property
    def order_sales(self) -> DataFrame:
        """``sales_lines`` at order grain. Pre-aggregating makes the header join one-to-one."""
        headers = self.headers("sales_order_id", "customer_id", "order_date")
        return facts.with_order_periods(
            self.order_totals.join(headers, "sales_order_id")
        )

    def orders(self, *columns: str) -> DataFrame:
        """Return the ID, the given header columns and the line totals for every order."""
        return facts.with_order_totals(
            self.headers("sales_order_id", *columns), self.order_totals
        )

    @cached_property
    def fact_orders(self) -> DataFrame:
        """The order fact table: one row per order with its billed amounts and line totals."""
        columns = (
            "customer_id",
            "seller_id",
            *facts.ORDER_LIFECYCLE_COLUMNS,
            *facts.BILLED_AMOUNT_COLUMNS,
        )
        return facts.build_order_fact(self.orders(*columns))

    @cached_property
    def customer_sales_summary(self) -> DataFrame:
        """Orders, units, sales and last order date per customer with purchases."""
        return summaries.customer_summary(self.order_sales, self.dim_customer)

    @cached_property
    def product_sales_summary(self) -> DataFrame:
        """Units, orders, gross sales, discounts and net sales per product sold."""
        return summaries.product_summary(self.sales_lines, self.product_labels)

    @cached_property
    def monthly_sales_summary(self) -> DataFrame:
        """Orders, customers, units and net sales per month with sales."""
        return summaries.build_monthly_summary(self.order_sales)

    def with_category_label(self, df: DataFrame) -> DataFrame:
        """Add ``product_category`` by product ID, defaulting to ``Unknown``."""
        category_lookup = self.product_labels.select("product_id", "product_category")
        enriched_df = lookup_join(df, category_lookup, "product_id")
        return enriched_df.withColumn(
            "product_category", or_unknown("product_category")
        )


class RawModel(SalesModel):
    """Sales model that derives all tables from the raw source."""

    def silver(self, table_name: TableName, *columns: str) -> DataFrame:
        return clean_columns(
            self.raw.read(table_name), get_table_spec(table_name.table), *columns
        )

    def lines(self, terms: Sequence[str] = facts.LINE_MEASURE_COLUMNS) -> SkewSplit:
        # Split before cleaning so that deduplication and the header join share one shuffle.
        table_name = catalog.ORDER_DETAIL
        raw_lines = SkewSplit.by_key(self.raw.read(table_name), "SalesOrderID")
        return raw_lines.transform(
            clean_columns,
            get_table_spec(table_name.table),
            *facts.LINE_ID_COLUMNS,
            *terms,
        )


class SilverModel(SalesModel):
    """Sales model that derives its tables from a lake's silver layer."""

    def __init__(self, lake: Lake, run_time: datetime | None = None):
        super().__init__(lake.bronze, run_time)
        self.lake = lake

    def silver(self, table_name: TableName, *columns: str) -> DataFrame:
        return with_snake_case_names(self.lake.silver.read(table_name)).select(*columns)

    # Silver lines are already deduplicated, so both properties below skip hot key detection:
    # AQE handles skew in the join, and partial aggregation reduces hot keys before the shuffle.

    @cached_property
    def fact_sales(self) -> DataFrame:
        lines = self.silver(catalog.ORDER_DETAIL, *facts.LINE_COLUMNS)
        sales = facts.join_order_lines(lines, self.headers(*facts.HEADER_COLUMNS))
        return with_gold_timestamp(facts.sales_fact(sales), self.run_time)

    @cached_property
    def order_totals(self) -> DataFrame:
        lines = self.silver(catalog.ORDER_DETAIL, *facts.LINE_COLUMNS)
        return facts.line_totals(facts.with_sales_measures(lines), "sales_order_id")


class GoldModel(SilverModel):
    """Sales model that reads the persisted star schema so reports don't recompute its joins."""

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.lake.gold_table("dim_customer").read()

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.lake.gold_table("dim_product").read()

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.lake.gold_table("dim_date").read()

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.lake.gold_table("fact_sales").read()

    @cached_property
    def product_labels(self) -> DataFrame:
        return self.dim_product.select(
            "product_id", "product_name", "product_category_id", "product_category"
        )

    @cached_property
    def sales_lines(self) -> DataFrame:
        return self.fact_sales

    @cached_property
    def ordered_products(self) -> DataFrame:
        return self.fact_sales

    @cached_property
    def order_totals(self) -> DataFrame:
        return facts.line_totals(self.fact_sales, "sales_order_id")

    @cached_property
    def order_sales(self) -> DataFrame:
        return facts.aggregate_by_order(self.fact_sales)

    @cached_property
    def product_sales_summary(self) -> DataFrame:
        return summaries.product_summary(
            self.fact_sales, self.product_labels, stored=True
        )


def open_model(spark: SparkSession, data_dir: str) -> SalesModel:
    """Return the model for ``data_dir``, a directory of extracts or a refreshed lake's root."""
    lake = Lake(spark, data_dir)
    if not lake.gold.path.exists():
        return RawModel(open_source(spark, data_dir))
    configure_task_sizes(spark, lake.gold.size())
    return GoldModel(lake)
