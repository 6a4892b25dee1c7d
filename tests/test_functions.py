"""Tests for the name, date, number and money column helpers."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tallyhouse.functions import dates, money
from tallyhouse.functions.text import (
    or_unknown,
    parse_decimal,
    parse_integer,
    snake_case,
)
from tests.comparison import create_df
from tests.extracts import BAD_DATES


def evaluate(spark, column_type: str, values, expression) -> list:
    df = create_df(spark, f"value {column_type}", [(value,) for value in values])
    return [result for (result,) in df.select(expression(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("SalesOrderDetailID", "sales_order_detail_id"),
        ("AddressLine1", "address_line1"),
        ("Line1Total", "line1_total"),
        ("ThumbNailPhoto", "thumb_nail_photo"),
        ("HTMLPage", "htmlpage"),
        ("Order_Date", "order__date"),
        ("Order Date", "order _date"),
        ("_processed_at", "processed_at"),
    ],
)
def test_snake_case(name, expected):
    assert snake_case(name) == expected


@given(st.text("abAB1_ "))
def test_snake_case_only_changes_case_and_underscores_and_is_idempotent(name):
    renamed = snake_case(name)
    assert renamed.replace("_", "") == name.lower().replace("_", "")
    assert snake_case(renamed) == renamed


def test_parses_iso_dates_with_microsecond_precision(spark):
    texts = ["2024-02-29", "2024-03-10 02:30:00", "0001-01-01T23:59:59.000001"]
    expected = [datetime.fromisoformat(text) for text in texts]
    assert evaluate(spark, "string", texts[:2], dates.parse_timestamp) == expected[:2]
    timestamp_strings = evaluate(
        spark, "string", texts, lambda col: dates.parse_timestamp(col).cast("string")
    )
    assert [datetime.fromisoformat(text) for text in timestamp_strings] == expected


def test_invalid_date_strings_parse_to_null(spark):
    assert set(
        evaluate(spark, "string", [*BAD_DATES, None], dates.parse_timestamp)
    ) == {None}


def test_strict_parsing_raises_on_invalid_string_but_allows_null(spark):
    def parse_strict(col):
        return dates.parse_timestamp(col, strict=True)

    assert evaluate(spark, "string", [None, "2024-01-02"], parse_strict) == [
        None,
        datetime(2024, 1, 2),
    ]
    with pytest.raises(SparkRuntimeException, match="Not a date: n/a"):
        evaluate(spark, "string", ["n/a"], parse_strict)


def test_calendar_attributes_match_standard_library(spark):
    days = [date.fromordinal(date(2020, 12, 20).toordinal() + n) for n in range(800)]

    def build_calendar_attributes(date_col):
        date_parts = dates.calendar_positions(date_col)
        return struct(
            dates.date_key(date_col),
            date_parts["week_of_year"],
            dates.is_weekend(date_col),
        )

    assert [
        tuple(row) for row in evaluate(spark, "date", days, build_calendar_attributes)
    ] == [
        (int(f"{day:%Y%m%d}"), day.isocalendar().week, day.weekday() > 4)
        for day in days
    ]


def test_parses_only_plain_numbers_that_fit_target_type(spark):
    texts = ["7", "-007", "+7", "7.0", "1e3", " 7", "7\n", "٧", "2147483648", "", None]
    assert evaluate(spark, "string", texts, lambda col: parse_integer(col, "int")) == [
        7,
        -7,
        *[None] * 9,
    ]
    texts = ["1.2345", "-3", "1.23456", "1.", ".5", "1,5", "1" + "0" * 15]
    assert evaluate(spark, "string", texts, lambda col: parse_decimal(col, 19, 4)) == [
        Decimal("1.2345"),
        Decimal(-3),
        *[None] * 5,
    ]


def test_only_null_and_empty_labels_default_to_unknown(spark):
    labels = evaluate(spark, "string", [None, "", " ", "a"], or_unknown)
    assert labels == ["Unknown", "Unknown", " ", "a"]


def test_money_rounds_half_away_from_zero(spark):
    amounts = map(Decimal, ["1.005", "-1.005", "2.675", "0.00499999"])
    rounded = evaluate(spark, "decimal(37,8)", amounts, money.round_money)
    assert rounded == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.68"), 0]


def test_mean_avoids_double_rounding_just_below_half_cent(spark):
    cases = [
        ("0.01499999", 3),
        ("-0.01499999", 3),
        ("0.015", 3),
        ("49999.99999999", 10_000_000),
    ]
    cases = [(Decimal(total), count) for total, count in cases]
    df = create_df(spark, "total decimal(38,8), count long", cases)
    means = df.select(money.mean_money(F.col("total"), F.col("count"))).collect()
    assert [mean for (mean,) in means] == [
        (total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for total, count in cases
    ]


def test_prorated_allocations_are_proportional_and_sum_to_amount(spark):
    weights = [
        Decimal(weight) for weight in ("1", "0", "1", "0.0001", "1", "12345.6789")
    ]
    amount = Decimal("100.0001")
    total_weight = sum(weights)
    df = create_df(
        spark,
        "weight decimal(30,4), so_far decimal(38,4)",
        [(weight, sum(weights[: n + 1])) for n, weight in enumerate(weights)],
    )
    allocation_col = money.prorate(
        lit(amount), F.col("weight"), F.col("so_far"), lit(total_weight)
    )
    allocations = [value for (value,) in df.select(allocation_col).collect()]
    assert sum(allocations) == amount
    for value, weight in zip(allocations, weights):
        assert (
            abs(Fraction(value) - Fraction(amount * weight) / Fraction(total_weight))
            < 0.0001
        )
