"""Tests for reports on small datasets with hand-calculated results."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.audits.reconciliation import (
    monthly_restatements,
    diff_product_snapshots,
)
from tallyhouse.matching.persons import customer_fuzzy_match
from tallyhouse.reports import dashboard
from tallyhouse.reports.shipping import order_status_flow
from tests.comparison import assert_rows, create_df
from tests.extracts import (
    make_customer,
    make_order_header,
    make_order_line,
    write_extracts,
)

CATALOG = {
    "raw_product": [
        {"ProductID": n, "Name": "Dome", "ProductCategoryID": 1} for n in (1, 2, 3)
    ],
    "raw_product_category": [{"ProductCategoryID": 1, "Name": "Tents"}],
}


def january(day: int) -> datetime:
    return datetime(2024, 1, day)


@pytest.fixture
def shop(tmp_path) -> str:
    """Write extracts for two women (with two orders and one order) and two men (with no orders)."""
    return write_extracts(
        tmp_path,
        raw_customer=[
            make_customer(n, Gender=gender) for n, gender in enumerate("FFMM", 1)
        ],
        raw_order_header=[
            make_order_header(n, "2024-01-01", customer_id)
            for n, customer_id in enumerate((1, 1, 2), 1)
        ],
        raw_order_detail=[
            make_order_line(1, 1),
            make_order_line(1, 2, 2),
            make_order_line(2, 1),
            make_order_line(3, 1, 1, 5),
            make_order_line(3, 2, 9),
        ],
        **CATALOG,
    )


def test_category_affinity_includes_genders_without_purchases(spark, shop):
    rows = {
        row[:2]: row[2:]
        for row in dashboard.category_gender_affinity(spark, shop).collect()
    }
    assert rows["Tents", "F"] == (2, 2, 1, None, 2)
    assert rows["Tents", "M"] == (0, 2, 0, 0, -2)
    assert rows["Unknown", "M"][:3] == (0, 2, 0) and len(rows) == 4


def test_dashboard_counts_distinct_orders_products_and_customers(spark, shop):
    expected_by_category = [("Tents", 2, 3, 8, 80), ("Unknown", 1, 1, 1, 10)]
    assert_rows(dashboard.sales_by_category(spark, shop), expected_by_category)
    assert_rows(
        dashboard.sales_slice(spark, shop, {}, ["gender"]), [("F", 3, 2, 9, 90)]
    )


def test_restatement_moves_corrected_order_between_months(spark, tmp_path):
    headers = [
        make_order_header(
            1, "2024-01-31", TotalDue=Decimal(100), ModifiedDate=january(1)
        ),
        make_order_header(
            1, "2024-02-01", TotalDue=Decimal(90), ModifiedDate=january(2)
        ),
        make_order_header(2, "2024-01-10", TotalDue=Decimal(5)),
        make_order_header(
            2, "2024-01-10", TotalDue=Decimal(7), ModifiedDate=january(3)
        ),
        make_order_header(
            2, "2024-03-10", TotalDue=Decimal(-1), ModifiedDate=january(4)
        ),
    ]
    assert_rows(
        monthly_restatements(spark, write_extracts(tmp_path, raw_order_header=headers)),
        [(2024, 1, 2, 0, 1, 1, 105, 7, -98), (2024, 2, 0, 1, 0, 1, 0, 90, 90)],
    )


def test_status_duration_starts_at_first_version_with_that_status(spark, tmp_path):
    versions = [
        (1, 1, 1),
        (1, 2, 1),
        (1, 3, None),
        (1, 5, 2),
        (1, 6, 5),
        (2, 1, 1),
        (2, 2, 2),
    ]
    headers = [
        make_order_header(
            order_id, "2024-01-01", Status=status, ModifiedDate=january(day)
        )
        for order_id, day, status in versions
    ]
    transitions_df = order_status_flow(
        spark, write_extracts(tmp_path, raw_order_header=headers)
    )
    assert_rows(transitions_df, [(1, 2, 2, 2.5, 4), (2, 5, 1, 1, 1)])


def test_product_diff_ignores_timestamp_only_changes(spark):
    schema = "ProductID long, Name string, ListPrice int, ModifiedDate timestamp_ntz"
    old_rows = [
        (1, "same", None, january(1)),
        (2, "dear", 5, january(1)),
        (3, "gone", 7, None),
    ]
    new_rows = [
        (1, "same", None, january(2)),
        (2, None, 6, january(1)),
        (4, "new", 8, None),
    ]
    assert_rows(
        diff_product_snapshots(
            create_df(spark, schema, old_rows), create_df(spark, schema, new_rows)
        ),
        [
            (2, "updated", "Name,ListPrice", 5, 6),
            (3, "deleted", None, 7, None),
            (4, "inserted", None, None, 8),
        ],
    )


def test_fuzzy_match_minimum_name_length_is_configurable(spark, tmp_path):
    # The names and email address are fictional.
    customers = [
        make_customer(n, FirstName="Al", LastName=name, EmailAddress="al@shop.example")
        for n, name in enumerate(("Wu", "Vu"), 1)
    ]
    extracts_dir = write_extracts(tmp_path, raw_customer=customers)
    assert customer_fuzzy_match(spark, extracts_dir).isEmpty()
    matched_df = customer_fuzzy_match(spark, extracts_dir, shortest_fuzzy_name=0)
    assert_rows(matched_df.select("customer_id", "person_id"), [(1, 1), (2, 1)])
