"""Tests for raw-to-silver cleaning, using handwritten cases."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.audits.quality import count_cleaning_outcomes
from tallyhouse.operators.convert import convert_columns
from tallyhouse.operators.standardize import (
    add_lineage,
    trim_strings,
    with_snake_case_names,
)
from tallyhouse.plans.cleaning import clean, clean_columns
from tallyhouse.plans.specs import TABLE_SPECS, TableSpec, get_table_spec
from tallyhouse.sources.catalog import ORDER_HEADER
from tallyhouse.sources.extracts import ExtractFolder
from tests.comparison import assert_rows, assert_same_rows, create_df

PRODUCT_SCHEMA = (
    "ProductID long, Name string, ListPrice int, ModifiedDate timestamp_ntz"
)
EARLY = datetime(2023, 1, 1)
LATE = datetime(2024, 1, 1)


def test_table_specs_define_twenty_five_rules():
    assert sum(len(spec.rules) for spec in TABLE_SPECS.values()) == 25


def test_trimming_removes_only_spaces(spark):
    df = create_df(spark, "`a.b` string", [("  a b ",), ("\ta ",), ("  ",), (None,)])
    assert_rows(trim_strings(df), [("a b",), ("\ta ",), ("",), (None,)])


def test_newer_invalid_record_does_not_replace_valid_record(spark):
    raw_df = create_df(
        spark,
        PRODUCT_SCHEMA,
        [(1, "a", 5, EARLY), (1, "a", -1, LATE), (2, None, 5, LATE)],
    )
    assert_rows(clean(raw_df, get_table_spec("Product")), [(1, "a", 5, EARLY)])


def test_keeps_latest_record_and_breaks_ties_by_smallest_values(spark):
    raw_df = create_df(
        spark,
        PRODUCT_SCHEMA,
        [
            (1, "a", 1, None),
            (1, "b", 1, EARLY),
            (1, "c", None, LATE),
            (1, " c", 9, LATE),
            (1, "d", 1, LATE),
        ],
    )
    assert_rows(clean(raw_df, get_table_spec("Product")), [(1, "c", 9, LATE)])


def test_accepts_null_list_price_but_rejects_null_unit_price(spark):
    products_df = create_df(spark, PRODUCT_SCHEMA, [(1, "a", None, None)])
    assert clean(products_df, get_table_spec("Product")).count() == 1
    order_lines_df = create_df(
        spark,
        "SalesOrderID long, SalesOrderDetailID long, OrderQty int, UnitPrice int",
        [(1, 1, 1, None), (1, 2, 1, 0), (1, 3, 0, 5)],
    )
    assert_rows(
        clean(order_lines_df, get_table_spec("SalesOrderDetail")), [(1, 2, 1, 0)]
    )


def test_table_without_key_drops_exact_duplicates_after_trimming(spark):
    raw_df = create_df(
        spark, "Message string", [("a",), (" a ",), ("A",), (None,), (None,)]
    )
    assert_rows(clean(raw_df, TableSpec()), [("a",), ("A",), (None,)])


def test_deduplicates_on_partial_key_with_warning(spark, caplog):
    order_lines_df = create_df(
        spark, "SalesOrderID long, OrderQty int", [(1, 2), (1, 1), (2, 0)]
    )
    assert_rows(clean(order_lines_df, get_table_spec("SalesOrderDetail")), [(1, 1)])
    assert "only the columns" in caplog.text
    assert_rows(
        count_cleaning_outcomes(order_lines_df, get_table_spec("SalesOrderDetail")),
        [(3, 1, 1, 1)],
    )


def test_skips_deduplication_when_all_key_columns_are_missing(spark):
    customers_df = create_df(spark, "FirstName string", [("a",), ("a",), (None,)])
    assert_rows(clean(customers_df, get_table_spec("Customer")), [("a",), ("a",)])
    assert_rows(
        count_cleaning_outcomes(customers_df, get_table_spec("Customer")),
        [(3, 1, 0, 2)],
    )


def test_casts_numeric_postal_code_to_string(spark):
    raw_df = create_df(
        spark, "AddressID long, City string, PostalCode int", [(1, "", 123)]
    )
    assert_rows(clean(raw_df, get_table_spec("Address")), [(1, "", "123")])


def test_parses_string_columns_with_date_in_name_unless_excluded(spark):
    raw_df = create_df(spark, "UpdatedBy string, DateCount int", [("etl", 3)])
    spec = TableSpec()
    assert_rows(clean(raw_df, spec), [(None, 3)])
    assert_rows(clean(raw_df, replace(spec, not_dates=("UpdatedBy",))), [("etl", 3)])
    with pytest.raises(SparkRuntimeException, match="Not a date"):
        clean(raw_df, replace(spec, strict_dates=True)).collect()


def test_cleaning_is_idempotent_and_independent_of_partitioning(spread_out, awkward):
    raw_df = ExtractFolder(spread_out, awkward).read(ORDER_HEADER)
    spec = get_table_spec(ORDER_HEADER.table)
    cleaned_df = clean(raw_df, spec)
    assert_same_rows(clean(raw_df.union(raw_df).repartition(7), spec), cleaned_df)
    assert_same_rows(clean(cleaned_df, spec), cleaned_df)


@pytest.mark.parametrize("column", ["customer_id", "ship_date", "total_due"])
def test_column_pruning_does_not_change_cleaned_values(spark, awkward, column):
    raw_df = ExtractFolder(spark, awkward).read(ORDER_HEADER)
    spec = get_table_spec(ORDER_HEADER.table)
    expected_df = with_snake_case_names(clean(raw_df, spec)).select(
        "sales_order_id", column
    )
    assert_same_rows(clean_columns(raw_df, spec, "sales_order_id", column), expected_df)


def test_lineage_records_run_time_and_bronze_source_table(spark):
    run_time = datetime(2025, 1, 2, tzinfo=timezone.utc)
    df = add_lineage(create_df(spark, "id int", [(1,)]), "dbo", "Log", run_time)
    assert df.toArrow().to_pylist() == [
        {
            "id": 1,
            "_processed_at": run_time,
            "_source_schema": "dbo",
            "_source_table": "Log",
            "_source_layer": "bronze",
        }
    ]


def test_snake_case_name_collision_raises(spark):
    with pytest.raises(ValueError, match="customer_id"):
        with_snake_case_names(create_df(spark, "CustomerID int, customer_id int", []))


def test_conversion_truncates_instead_of_failing_and_keeps_booleans(spark):
    df = create_df(
        spark,
        "note string, price decimal(9,4), big long, flag boolean, moment timestamp_ntz",
        [("😀😀😀 ", Decimal("-1.005"), 2**40, True, datetime(2024, 1, 2, 23, 59))],
    )
    target_types = {
        "note": "varchar(2)",
        "price": "decimal(5,2)",
        "big": "int",
        "flag": "int",
        "moment": "date",
    }
    converted_df = convert_columns(df, target_types)
    assert dict(converted_df.dtypes)["flag"] == "boolean"
    assert_rows(
        converted_df, [("😀😀", Decimal("-1.01"), None, True, date(2024, 1, 2))]
    )
