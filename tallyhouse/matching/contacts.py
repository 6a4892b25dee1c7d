"""Match customer accounts that share an email address or phone number."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, translate, when

from tallyhouse.operators.components import find_connected_components
from tallyhouse.plans.model import open_model


def build_contact_keys() -> dict[str, Column]:
    """Build normalized email and phone match keys; null for empty values and all-zero phones."""
    email = translate("email_address", ascii_uppercase, ascii_lowercase)
    digits = regexp_replace("phone", "[^0-9]", "")
    return {
        "email": when(col("email_address") != "", email),
        "phone": when(col("phone").rlike("[1-9]"), digits),
    }


def unpivot_match_keys(customers: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Return one row of ``customer_id``, ``kind`` and ``value`` per non-null match key."""
    keys_df = customers.select(
        "customer_id", *(key.alias(kind) for kind, key in keys.items())
    )
    return keys_df.unpivot("customer_id", None, "kind", "value").where(
        "value IS NOT NULL"
    )


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by shared email addresses or phone numbers.

    ``group_id`` is the lowest customer id in the group. Unmatched accounts form singleton groups.
    """
    customers = open_model(spark, data_dir).customers("email_address", "phone")
    match_keys = unpivot_match_keys(customers, build_contact_keys())
    groups = find_connected_components(match_keys, "customer_id", ["kind", "value"])
    return customers.join(groups, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
