"""User-defined schemas, types, keys and validation rules, given as plain data such as JSON.

Every section is optional. Keys override a table's default key, and rules extend its default rules.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from tallyhouse.operators import rules
from tallyhouse.plans.specs import SILVER_SCHEMAS, TABLE_SPECS, get_table_spec
from tallyhouse.sources.catalog import TableName

SETTINGS_SECTIONS = ("silver_schemas", "target_types", "keys", "rules")
RULE_FACTORIES = {
    "not_null": rules.not_null,
    "non_negative": rules.non_negative,
    "null_or_non_negative": rules.null_or_non_negative,
    "positive": rules.positive,
    "at_most": rules.at_most,
}

# Example covering all four sections. Rounds unit prices to cents, truncates event timestamps to
# dates, cleans the seller table, keeps one address per customer and address type, and rejects
# orders without a customer and order lines with a discount above 100%.
STRICT_SETTINGS = {
    "silver_schemas": ["SalesLT", "dbo", "Staff"],
    "target_types": {
        "SalesLT.SalesOrderDetail": {"UnitPrice": "decimal(18,2)"},
        "dbo.EventLog": {"EventDate": "varchar(10)"},
    },
    "keys": {"Seller": ["SellerID"], "CustomerAddress": ["CustomerID", "AddressType"]},
    "rules": {
        "Seller": [["not_null", "SellerID"], ["not_null", "Name"]],
        "SalesOrderHeader": [["not_null", "CustomerID"]],
        "SalesOrderDetail": [["at_most", "UnitPriceDiscount", 1]],
    },
}


def load_settings(settings: Mapping[str, Any]) -> dict[str, Any]:
    """Convert ``settings`` to keyword arguments for a refresh or load."""
    if unknown_sections := set(settings) - set(SETTINGS_SECTIONS):
        raise ValueError(
            f"There are no settings {sorted(unknown_sections)}; they are {SETTINGS_SECTIONS}."
        )
    specs = dict(TABLE_SPECS)
    for table, key_columns in settings.get("keys", {}).items():
        specs[table] = replace(get_table_spec(table, specs), key=tuple(key_columns))
    for table, rule_configs in settings.get("rules", {}).items():
        spec = get_table_spec(table, specs)
        extra_rules = (RULE_FACTORIES[name](*args) for name, *args in rule_configs)
        specs[table] = replace(spec, rules=(*spec.rules, *extra_rules))
    target_types = settings.get("target_types", {})
    return {
        "silver_schemas": settings.get("silver_schemas", SILVER_SCHEMAS),
        "target_types": {
            TableName.parse(name): columns for name, columns in target_types.items()
        },
        "specs": specs,
    }
