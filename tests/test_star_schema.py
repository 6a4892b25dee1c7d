"""Tests for the gold tables against hand-calculated results. All names are fictional."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tallyhouse.jobs.charges import allocate_line_charges
from tallyhouse.jobs.gold import monthly_sales_summary
from tallyhouse.plans.model import open_model
from tallyhouse.reports.dashboard import sales_slice
from tests.comparison import assert_rows
from tests.extracts import make_order_header, make_order_line, write_extracts


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("shop"),
        raw_order_header=[
            make_order_header(1, "2020-12-31", Freight=D("1"), TaxAmt=D("0.0001")),
            make_order_header(2, "2021-01-02"),
            make_order_header(3, "2021-01-03", customer=None),
            make_order_header(4, "2021-01-04", customer=2),
        ],
        raw_order_detail=[
            make_order_line(1, 1, product=10, quantity=2),
            make_order_line(1, 2, product=11, price="5.005"),
            make_order_line(2, 3, product=10, quantity=3, discount="0.1"),
            make_order_line(3, 4, product=99, price="0.01", discount="0.5"),
            make_order_line(9, 5, product=10),
        ],
        raw_customer=[
            {"CustomerID": 1, "Title": "Dr.", "FirstName": "Ada", "LastName": "Moss"},
            {"CustomerID": 2, "FirstName": "Bo", "LastName": "Fern"},
        ],
        raw_customer_address=[
            {"CustomerID": 1, "AddressID": address_id} for address_id in (9, 3, 7)
        ],
        raw_address=[
            {"AddressID": 7, "City": "Seven"},
            {"AddressID": 9, "City": "Nine"},
        ],
        raw_product=[
            {"ProductID": 10, "Name": "Dome", "ProductCategoryID": 1},
            {"ProductID": 11, "Name": "Peg", "ProductCategoryID": 999},
        ],
        raw_product_category=[{"ProductCategoryID": 1, "Name": "Tents"}],
    )


@pytest.fixture
def model(spark, shop):
    return open_model(spark, shop)


def test_fact_sales_excludes_orphan_lines_and_keeps_amounts_unrounded(model):
    assert_rows(
        model.fact_sales.select(
            "sales_order_detail_id", "net_sales_amount", "order_date_key"
        ),
        [
            (1, 20, 20201231),
            (2, D("5.005"), 20201231),
            (3, 27, 20210102),
            (4, D("0.005"), 20210103),
        ],
    )


def test_monthly_summary_rounds_after_aggregation_and_sorts_by_month(spark, shop):
    assert [tuple(row) for row in monthly_sales_summary(spark, shop).collect()] == [
        (2020, 12, 1, 1, 3, D("25.01")),
        (2021, 1, 2, 1, 4, D("27.01")),
    ]


def test_customer_summary_averages_per_line_and_groups_null_customers(model):
    assert_rows(
        model.customer_sales_summary.drop(
            "last_name", "company_name", "country_region"
        ),
        [
            (1, "Ada", "Seven", 2, 6, D("52.01"), D("17.34"), datetime(2021, 1, 2)),
            (None, None, None, 1, 1, D("0.01"), D("0.01"), datetime(2021, 1, 3)),
        ],
    )


def test_product_summary_rounds_amounts_separately_and_keeps_unknown_products(model):
    assert_rows(
        model.product_sales_summary,
        [
            (10, "Dome", "Tents", 5, 2, 50, 3, 47),
            (11, "Peg", None, 1, 1, D("5.01"), 0, D("5.01")),
            (99, None, None, 1, 1, D("0.01"), D("0.01"), D("0.01")),
        ],
    )


def test_dim_date_covers_orders_without_lines_and_uses_iso_weeks(model):
    assert_rows(
        model.dim_date.select(
            "full_date", "year", "week_of_year", "day_name", "is_weekend"
        ),
        [
            (date(2020, 12, 31), 2020, 53, "Thursday", False),
            (date(2021, 1, 1), 2021, 53, "Friday", False),
            (date(2021, 1, 2), 2021, 53, "Saturday", True),
            (date(2021, 1, 3), 2021, 53, "Sunday", True),
            (date(2021, 1, 4), 2021, 1, "Monday", False),
        ],
    )


def test_dim_customer_uses_lowest_existing_address_id(model):
    assert_rows(
        model.dim_customer.select("customer_id", "city"), [(1, "Seven"), (2, None)]
    )


def test_dim_product_sets_unmatched_category_id_to_null(model):
    categories_df = model.dim_product.select("product_id", "product_category_id")
    assert_rows(categories_df, [(10, 1), (11, None)])


def test_fact_orders_counts_billed_amounts_once_and_keeps_orders_without_lines(model):
    assert_rows(
        model.fact_orders.select(
            "sales_order_id", "freight", "line_count", "net_sales"
        ),
        [(1, 1, 2, D("25.01")), (2, 0, 1, 27), (3, 0, 1, D("0.01")), (4, 0, 0, 0)],
    )


def test_charges_are_allocated_by_gross_amount(model):
    charges_df = allocate_line_charges(model).where("sales_order_id = 1")
    assert_rows(
        charges_df.select("sales_order_detail_id", "line_tax", "line_freight"),
        [(1, 0, D("0.7998")), (2, D("0.0001"), D("0.2002"))],
    )


def test_sales_slice_supports_filtering_on_unknown_values(spark, shop):
    unknown_category_df = sales_slice(
        spark, shop, {"product_category": ["Unknown"]}, by=["title"]
    )
    assert_rows(
        unknown_category_df,
        [("Dr.", 1, 1, 1, D("5.01")), ("Unknown", 1, 0, 1, D("0.01"))],
    )
    with pytest.raises(ValueError, match="colour"):
        sales_slice(spark, shop, {"colour": ["Red"]})
