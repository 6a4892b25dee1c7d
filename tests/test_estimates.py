"""Tests that approximate aggregates stay within their error bounds of the exact values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse.audits.keys import SKEW_PRONE_COLUMNS, approx_hot_keys
from tallyhouse.audits.profile import column_profile
from tallyhouse.reports import estimates
from tallyhouse.sources.extracts import EXTRACT_FILES
from tests.background import started
from tests.comparison import run_reference_query

JOBS = (
    estimates.approx_unique_customers,
    estimates.approx_active_customers,
    estimates.approx_order_value_quantiles,
    approx_hot_keys,
    column_profile,
)


@pytest.fixture(params=["awkward", "large_sample"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, awkward, large_sample):
    cases = [(job, input_dir) for job in JOBS for input_dir in (awkward, large_sample)]
    with started(
        lambda job, input_dir: job(spark, input_dir).collect(), cases
    ) as get_result:
        yield get_result


def is_close(estimate: int, truth: int) -> bool:
    return (
        estimate == 0 if truth == 0 else abs(estimate - truth) <= max(0.05 * truth, 2)
    )


def test_unique_customers_per_month_year_and_overall(results, data_dir):
    exact_rows = run_reference_query(
        """SELECT product_category, order_year, order_month, count(*), count(DISTINCT customer_id)
           FROM labelled_sales WHERE customer_id IS NOT NULL
           GROUP BY product_category, ROLLUP (order_year, order_month)""",
        data_dir,
    )
    customer_counts = {row[:4]: row[4] for row in exact_rows}
    result = results(estimates.approx_unique_customers, data_dir)
    assert len(result) == len(exact_rows)
    for category, grain, year, month, line_count, estimate in result:
        assert grain == ("month" if month else "year" if year else "all")
        assert is_close(estimate, customer_counts[category, year, month, line_count])


def test_rolling_active_customers_per_day(results, data_dir):
    exact_rows = run_reference_query(
        """SELECT full_date, count(DISTINCT customer_id) FILTER (day > full_date - 30),
                  count(DISTINCT customer_id)
           FROM dim_date
           LEFT JOIN (SELECT DISTINCT order_date::date AS day, customer_id FROM fact_sales)
               ON day BETWEEN full_date - 364 AND full_date
           GROUP BY full_date""",
        data_dir,
    )
    result = results(estimates.approx_active_customers, data_dir)
    for actual, expected in zip(sorted(result), sorted(exact_rows), strict=True):
        assert actual[0] == expected[0] and all(map(is_close, actual[1:], expected[1:]))


def test_order_value_quantiles_are_within_rank_error(results, data_dir):
    groups = run_reference_query(
        """SELECT year(OrderDate), OnlineOrderFlag, list(TotalDue ORDER BY TotalDue)
           FROM silver_order_header GROUP BY ALL""",
        data_dir,
    )
    totals = {group[:2]: group[2] for group in groups}
    result = results(estimates.approx_order_value_quantiles, data_dir)
    assert len(result) == len(totals)
    for row in result:
        values = totals[row.order_year, row.is_online]
        assert row.order_count == len(values)
        assert (row.min_total, row.max_total) == (values[0], values[-1])
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    results, data_dir
):
    result = results(approx_hot_keys, data_dir)
    for table_name, column in SKEW_PRONE_COLUMNS:
        values = pq.read_table(f"{data_dir}/{EXTRACT_FILES[table_name]}")[
            column
        ].drop_null()
        counts = {
            entry["values"]: entry["counts"]
            for entry in values.value_counts().to_pylist()
        }
        hot_keys = {
            row.key_value: row
            for row in result
            if row[:2] == (table_name.table, column)
        }
        assert hot_keys.keys() >= {
            key for key, row_count in counts.items() if row_count >= 0.01 * len(values)
        }
        for key, row in hot_keys.items():
            assert row.total_rows == len(values) and counts[key] >= 0.005 * len(values)
            assert abs(row.approx_rows - counts[key]) <= 0.005 * len(values)


def test_column_profile_is_exact_except_for_distinct_counts(results, data_dir):
    profiles = {row[:2]: row for row in results(column_profile, data_dir)}
    for table_name, file in EXTRACT_FILES.items():
        table = pq.read_table(f"{data_dir}/{file}")
        for column, values in zip(table.column_names, table.columns):
            string_stats = (None, None, None)
            if values.type == pa.string():
                texts = values.drop_null().to_pylist()
                non_blank = [text for text in texts if text.strip(" ")]
                padded_count = sum(text != text.strip(" ") for text in non_blank)
                max_length = max(map(len, texts), default=None)
                string_stats = (len(texts) - len(non_blank), padded_count, max_length)
            row = profiles.pop((table_name.table, column))
            assert row[2:7] == (len(values), values.null_count, *string_stats)
            assert is_close(row.approx_distinct, pc.count_distinct(values).as_py())
    assert not profiles
