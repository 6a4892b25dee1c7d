"""Fuzzy matching of customer accounts that likely belong to the same person.

Two accounts match if their names are similar and they share a contact detail.

* Names are similar if they are equal after deleting at most one character from each, ignoring
  case, spacing and punctuation. This covers one deletion, insertion, substitution or transposition.
* A contact detail is an email address, phone or street address from any version of the account,
  so accounts still match after the customer updates their details.

Both conditions are equalities on derived keys, so matches are found by grouping. No pairwise
comparison is needed, regardless of how many accounts share a name or an address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_set,
    concat,
    concat_ws,
    lower,
    regexp_replace,
    sort_array,
    when,
)

from tallyhouse.matching.contacts import unpivot_match_keys, build_contact_keys
from tallyhouse.operators.combine import lookup_join
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.standardize import with_snake_case_names
from tallyhouse.plans.cleaning import valid_rows
from tallyhouse.plans.model import SalesModel, open_model
from tallyhouse.plans.specs import get_table_spec
from tallyhouse.sources.catalog import CUSTOMER
from tallyhouse.storage.scratch import materialize

CONTACT_KEY = ("kind", "value")
MATCH_KEY = (*CONTACT_KEY, "spelling")


def customer_fuzzy_match(
    spark: SparkSession, data_dir: str, shortest_fuzzy_name: int = 6
) -> DataFrame:
    """Find likely duplicate accounts, allowing for misspelled names and changed contact details.

    Returns one row per matched account. ``person_id`` is the lowest ID among the person's
    ``accounts``, ``matched_on`` lists the contact types that link this account to the others, and
    ``name_similarity`` compares its name with that of the ``person_id`` account.

    No deletion variants are generated for full names shorter than ``shortest_fuzzy_name``, where
    a single edit changes too much of the name. Set it to 0 to fuzzy match all names.
    """
    model = open_model(spark, data_dir)
    accounts = materialize(
        model.customers("first_name", "last_name").withColumn(
            "name", _normalize_text(concat("first_name", "last_name"))
        )
    )
    contacts = _filter_shared_keys(_get_contact_history(model), CONTACT_KEY)
    named_contacts = lookup_join(
        contacts, accounts.where("name <> ''"), "customer_id", how="inner"
    )
    name_variants = materialize(
        _explode_name_variants(named_contacts, shortest_fuzzy_name)
    )
    matches = materialize(_filter_shared_keys(name_variants, MATCH_KEY))

    match_reasons = matches.groupBy("customer_id").agg(
        array_join(sort_array(collect_set("kind")), ",").alias("matched_on")
    )
    members = find_connected_components(matches, "customer_id", MATCH_KEY)
    members = members.join(match_reasons, "customer_id").join(accounts, "customer_id")
    canonical_accounts = accounts.selectExpr("customer_id AS group_id", "name AS other")
    return lookup_join(members, canonical_accounts, "group_id").selectExpr(
        "customer_id",
        "group_id AS person_id",
        "group_size AS accounts",
        "first_name",
        "last_name",
        "matched_on",
        "1 - levenshtein(name, other) / greatest(length(name), length(other)) AS name_similarity",
    )


def _normalize_text(text: Column | str) -> Column:
    return regexp_replace(lower(text), r"[^\p{L}\p{N}]", "")


def _get_contact_history(model: SalesModel) -> DataFrame:
    """Return each account's current and past email addresses, phones and street addresses."""
    versions = with_snake_case_names(
        valid_rows(model.raw.read(CUSTOMER), get_table_spec(CUSTOMER.table))
    )
    addresses = lookup_join(
        model.address_links(), model.addresses, "address_id", how="inner"
    )
    street = _normalize_text("address_line_1")
    address_key = when(street != "", concat_ws(" ", street, _normalize_text("city")))
    contacts = unpivot_match_keys(versions, build_contact_keys()).union(
        unpivot_match_keys(addresses, {"address": address_key})
    )
    return materialize(contacts.distinct())


def _filter_shared_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Keep the rows whose key is shared by more than one account."""
    is_shared = F.min("customer_id") < F.max("customer_id")
    shared_keys = df.groupBy(*keys).agg(is_shared.alias("several")).where("several")
    return lookup_join(df, shared_keys, *keys, how="semi")


def _explode_name_variants(contacts: DataFrame, shortest_fuzzy_name: int) -> DataFrame:
    """Explode each contact into rows for the name and its single-character deletion variants."""
    max_position_sql = f"IF(length(name) < {shortest_fuzzy_name:d}, 0, length(name))"
    return contacts.selectExpr(
        "*", f"explode(sequence(0, {max_position_sql})) AS gap"
    ).selectExpr(
        "customer_id",
        *CONTACT_KEY,
        "xxhash64(IF(gap = 0, name, overlay(name, '', gap, 1))) AS spelling",
    )
