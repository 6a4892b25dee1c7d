"""Tests for customer entity resolution. All names and contact details are fictional."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import combinations

from tallyhouse.matching.persons import customer_fuzzy_match
from tests.comparison import assert_rows
from tests.extracts import write_extracts


def make_account(
    customer_id: int,
    name: str,
    email: str | None = None,
    phone: str | None = None,
    year=2024,
):
    first_name, _, last_name = name.partition(" ")
    return {
        "CustomerID": customer_id,
        "FirstName": first_name,
        "LastName": last_name,
        "EmailAddress": email,
        "Phone": phone,
        "ModifiedDate": datetime(year, 1, 1),
    }


def test_accounts_match_on_similar_name_and_any_shared_contact(spark, tmp_path):
    customers = [
        make_account(1, "Marit Holloway", "mh@shop.example", "555-0101"),
        make_account(2, "Marit Holowway", "MH@shop.example"),
        make_account(3, "MARTI Holloway", phone="(555) 0101"),
        # No match: same name with no shared contact, or a shared contact with a different name.
        make_account(4, "Marit Holloway", "other@shop.example"),
        make_account(5, "Tobias Holloway", "mh@shop.example"),
        # Match on a historical email address that account 6 has since replaced.
        make_account(6, "Ines Okafor", "old@shop.example", year=2021),
        make_account(6, "Ines Okafor", "new@shop.example"),
        make_account(7, "Ines O'Kafor", "old@shop.example"),
        make_account(8, "Pavel Lindqvist"),
        make_account(9, "Pavel Lindquist"),
        # No match: names too short for fuzzy matching, a placeholder phone, and blank names.
        make_account(10, "Al Li", phone="555-0110"),
        make_account(11, "Al Lu", phone="555-0110"),
        make_account(12, "Noor Haddad", " ", "000-000-0000"),
        make_account(13, "Noor Haddad", "", "000-000-0000"),
        make_account(14, " ", "none@shop.example"),
        make_account(15, " ", "none@shop.example"),
    ]
    folder = write_extracts(
        tmp_path,
        raw_customer=customers,
        raw_customer_address=[
            {"CustomerID": 8, "AddressID": 1},
            {"CustomerID": 9, "AddressID": 2},
        ],
        raw_address=[
            {"AddressID": 1, "AddressLine1": "4 Elm St.", "City": "Birchford"},
            {"AddressID": 2, "AddressLine1": "4 elm st", "City": "BIRCHFORD"},
        ],
    )
    assert_rows(
        customer_fuzzy_match(spark, folder).selectExpr(
            "customer_id",
            "person_id",
            "accounts",
            "matched_on",
            "round(name_similarity, 2)",
        ),
        [
            (1, 1, 3, "email,phone", 1),
            (2, 1, 3, "email", 0.85),
            (3, 1, 3, "phone", 0.85),
            (6, 6, 2, "email", 1),
            (7, 6, 2, "email", 1),
            (8, 8, 2, "address", 1),
            (9, 8, 2, "address", 0.93),
        ],
    )


def get_name_variants(row: dict) -> set[str]:
    name = "".join(filter(str.isalnum, row["FirstName"] + row["LastName"])).lower()
    deletion_indices = range(len(name)) if len(name) >= 6 else ()
    return {name, *(name[:i] + name[i + 1 :] for i in deletion_indices)} - {""}


def test_fuzzy_match_agrees_with_brute_force_pairwise_comparison(spark, tmp_path):
    rng, customers = random.Random(5), []
    for customer_id in range(-20, 130):
        name = rng.choice(["Marit Holloway", "Inés Okafor", "Al Li", "Bo Fern", " "])
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(name) + 1)
            name = (
                name[:position]
                + rng.choice(["", "a", "\t", "É"])
                + name[position + 1 :]
            )
        email = rng.choice([None, *(f"{n}@shop.example" for n in range(12))])
        phone = rng.choice([None, *(f"555-01{n}" for n in range(25))])
        customers.append(make_account(customer_id, name, email, phone))

    clusters = {row["CustomerID"]: {row["CustomerID"]} for row in customers}
    for left, right in combinations(customers, 2):
        shares_contact = any(
            left[field] and left[field] == right[field]
            for field in ("EmailAddress", "Phone")
        )
        if shares_contact and get_name_variants(left) & get_name_variants(right):
            merged = clusters[left["CustomerID"]] | clusters[right["CustomerID"]]
            clusters.update(dict.fromkeys(merged, merged))
    expected = [
        (customer_id, min(ids), len(ids))
        for customer_id, ids in clusters.items()
        if len(ids) > 1
    ]
    assert 20 < len(expected) < 130
    matches_df = customer_fuzzy_match(
        spark, write_extracts(tmp_path, raw_customer=customers * 2)
    )
    assert_rows(matches_df.select("customer_id", "person_id", "accounts"), expected)
