"""Build star schema dimensions from silver tables with snake_case column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence

from tallyhouse.functions import dates
from tallyhouse.operators.combine import lookup_join
from tallyhouse.operators.dedup import first_per_key

CUSTOMER_COLUMNS = (
    "customer_id",
    "title",
    "first_name",
    "middle_name",
    "last_name",
    "company_name",
    "email_address",
    "phone",
)
PLACE_COLUMNS = ("city", "state_province", "country_region")
ADDRESS_COLUMNS = ("address_line_1", "address_line_2", *PLACE_COLUMNS, "postal_code")
PRODUCT_ATTRIBUTES = (
    "product_number",
    "color",
    "standard_cost",
    "list_price",
    "size",
    "weight",
)
CALENDAR_COLUMNS = (
    "full_date",
    "date_key",
    "year",
    "quarter",
    "month",
    "month_name",
    "week_of_year",
    "day_of_month",
    "day_name",
    "is_weekend",
)


def get_primary_addresses(address_links: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the address with the lowest ID for each customer, ignoring orphaned links."""
    customer_addresses = lookup_join(
        address_links.select("customer_id", "address_id"),
        addresses,
        "address_id",
        how="inner",
    )
    return first_per_key(customer_addresses, ["customer_id"], ["address_id"])


def build_customer_dimension(
    customers: DataFrame, address_links: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Build the customer dimension by left joining customers to their primary address."""
    return customers.join(
        get_primary_addresses(address_links, addresses), "customer_id", "left"
    ).select(*CUSTOMER_COLUMNS, *ADDRESS_COLUMNS)


def with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``product_category``. If no category matches, both the name and the ID are null."""
    return _resolve_foreign_key(
        products, categories, "product_category_id", "product_category"
    )


def build_product_dimension(
    products: DataFrame, categories: DataFrame, models: DataFrame
) -> DataFrame:
    """Build the product dimension with category and model IDs and names, null if unmatched."""
    categorized = with_category(products, categories)
    return _resolve_foreign_key(
        categorized, models, "product_model_id", "product_model"
    ).select(
        "product_id",
        "product_name",
        *PRODUCT_ATTRIBUTES,
        "product_category_id",
        "product_category",
        "product_model_id",
        "product_model",
    )


def _resolve_foreign_key(
    products: DataFrame, lookup_df: DataFrame, join_key: str, name_column: str
) -> DataFrame:
    lookup_df = lookup_df.selectExpr(
        join_key, f"{join_key} AS found_id", f"name AS {name_column}"
    )
    return (
        lookup_join(products, lookup_df, join_key)
        .drop(join_key)
        .withColumnRenamed("found_id", join_key)
    )


def build_seller_dimension(sellers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Build the seller dimension, including each seller's office location where available."""
    return lookup_join(sellers, addresses, "address_id").selectExpr(
        "seller_id", "name AS seller_name", *PLACE_COLUMNS
    )


def get_date_bounds(headers: DataFrame) -> DataFrame:
    """Return one row with the min and max order dates, both null if there are no orders."""
    return headers.agg(
        F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date")
    )


def build_date_spine(bounds: DataFrame) -> DataFrame:
    """Generate one ``full_date`` row per day from ``min_date`` to ``max_date``, inclusive."""
    date_sequence = sequence(
        dates.to_calendar_date("min_date"), dates.to_calendar_date("max_date")
    )
    return bounds.select(explode(date_sequence).alias("full_date"))


def build_date_dimension(date_spine: DataFrame) -> DataFrame:
    """Build the date dimension by deriving calendar attributes from ``full_date``."""
    attributes = {
        "date_key": dates.date_key("full_date"),
        **dates.date_parts("full_date"),
        **dates.calendar_names("full_date"),
        **dates.calendar_positions("full_date"),
        "is_weekend": dates.is_weekend("full_date"),
    }
    return date_spine.withColumns(attributes).select(*CALENDAR_COLUMNS)
