"""Tests that the models beat simple baselines on held-out data and handle small or unusual input."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import islice
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tallyhouse.learning.churn import customer_churn_model
from tallyhouse.learning.demand import category_demand_forecast
from tallyhouse.learning.late_shipments import late_shipment_model
from tallyhouse.learning.recommendations import product_recommendations
from tallyhouse.learning.segments import customer_segments
from tests.background import started
from tests.comparison import assert_rows, run_reference_query
from tests.extracts import make_order_header, make_order_line, write_extracts

MODELS = (
    customer_segments,
    customer_churn_model,
    late_shipment_model,
    category_demand_forecast,
    product_recommendations,
)


@pytest.fixture(scope="module")
def learned(spark, large_sample):
    jobs = [(job,) for job in MODELS]
    with started(lambda job: job(spark, large_sample).collect(), jobs) as get_result:
        yield get_result


@pytest.mark.parametrize("customers", [1, 3])
def test_customers_with_identical_features_share_a_segment(spark, tmp_path, customers):
    folder = write_extracts(
        tmp_path,
        raw_order_header=[
            make_order_header(n, "2024-01-01", customer=n) for n in range(customers)
        ],
        raw_order_detail=[
            make_order_line(n, 1, discount="1.5") for n in range(customers)
        ],
    )
    assert_rows(customer_segments(spark, folder).select("segment"), [(0,)] * customers)


def test_churn_model_beats_base_rate(learned, large_sample):
    customers = run_reference_query(
        """SELECT customer_id,
                  count(DISTINCT sales_order_id) FILTER (order_date < '2024-07-01') AS past_orders,
                  NOT bool_or(order_year = 2024 AND order_month >= 7)
           FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY ALL HAVING past_orders > 0""",
        large_sample,
    )
    result = learned(customer_churn_model)
    assert sorted(row[:3] for row in result) == sorted(customers)
    churned, predicted = np.array([row[2:] for row in result]).T
    assert ((predicted - churned) ** 2).mean() <= 0.86 * churned.var()


def test_holdout_orders_change_churn_labels_but_not_probabilities(spark, tmp_path):
    past_orders = [
        (customer, day)
        for customer in range(8)
        for day in ("2023-03-01", "2023-09-01")[: 1 + customer % 2]
    ]

    def predict_churn(name: str, orders: list[tuple[int, str]]) -> list:
        folder = write_extracts(
            tmp_path / name,
            raw_order_header=[
                make_order_header(n, day, customer)
                for n, (customer, day) in enumerate(orders)
            ],
            raw_order_detail=[make_order_line(n, 1) for n in range(len(orders))],
        )
        return sorted(customer_churn_model(spark, folder).collect())

    without_holdout = predict_churn("quiet", past_orders)
    with_holdout = predict_churn(
        "busy", [*past_orders, (0, "2024-07-01"), (9, "2024-08-01")]
    )
    assert [row.churned for row in with_holdout] == [False] + [True] * 7
    assert [row[3] for row in with_holdout] == pytest.approx(
        [row[3] for row in without_holdout]
    )


def test_late_shipment_model_beats_historical_base_rate(learned, large_sample):
    orders = run_reference_query(
        """SELECT SalesOrderID, OrderDate >= '2024-01-01', ShipDate::date > DueDate::date
           FROM silver_order_header""",
        large_sample,
    )
    base_rate = np.mean(
        [late for _, is_holdout, late in orders if not is_holdout and late is not None]
    )
    result = learned(late_shipment_model)
    assert sorted(row[:2] for row in result) == sorted(
        (n, late) for n, is_holdout, late in orders if is_holdout
    )
    assert all(0 <= row.late_probability <= 1 for row in result)
    late, predicted = np.array([row[1:] for row in result if row.is_late is not None]).T
    assert ((predicted - late) ** 2).mean() <= 0.9 * ((base_rate - late) ** 2).mean()


@pytest.mark.parametrize(
    ("past_ship_date", "probability"), [(None, 0.5), ("2023-01-09", 1.0)]
)
def test_late_shipment_model_handles_fewer_than_two_training_classes(
    spark, tmp_path, past_ship_date, probability
):
    headers = [
        make_order_header(
            1, "2023-01-01", DueDate="2023-01-08 23:00:00", ShipDate=past_ship_date
        ),
        make_order_header(
            2, "2024-01-01", DueDate="2024-01-08", ShipDate="2024-01-08 23:00:00"
        ),
        make_order_header(3, "2024-01-01"),
    ]
    result = late_shipment_model(
        spark, write_extracts(tmp_path, raw_order_header=headers)
    )
    assert_rows(result, [(2, False, probability), (3, None, probability)])


def test_demand_forecast_beats_category_mean(learned, large_sample):
    monthly_sales = run_reference_query(
        """SELECT product_category, make_date(order_year, order_month, 1), sum(order_qty)::bigint
           FROM fact_sales JOIN dim_product USING (product_id)
           WHERE product_category IS NOT NULL GROUP BY ALL""",
        large_sample,
    )
    units = {row[:2]: row[2] for row in monthly_sales}
    training_totals = Counter()
    for category, month, units_sold in monthly_sales:
        if 2021 <= month.year <= 2023:
            training_totals[category] += units_sold
    result = learned(category_demand_forecast)
    category_months = [
        (category, date(2024, month, 1))
        for category in training_totals
        for month in range(1, 13)
    ]
    actuals = [(*key, units.get(key, 0)) for key in category_months]
    assert sorted(row[:3] for row in result) == sorted(actuals)
    error = sum(abs(row.forecast_units - row.actual_units) for row in result)
    assert error <= 0.8 * sum(
        abs(training_totals[row[0]] / 36 - row.actual_units) for row in result
    )


def forecast_tent_sales(
    spark, folder: Path, units: dict[tuple[int, int], int]
) -> list[float]:
    """Return twelve monthly forecasts for one category, given units sold by (year, month)."""
    months = list(enumerate(units))
    extracts = write_extracts(
        folder,
        raw_order_header=[
            make_order_header(n, str(date(*month, 1))) for n, month in months
        ],
        raw_order_detail=[
            make_order_line(n, 1, quantity=units[month]) for n, month in months
        ],
        raw_product=[{"ProductID": 1, "Name": "Dome", "ProductCategoryID": 1}],
        raw_product_category=[{"ProductCategoryID": 1, "Name": "Tents"}],
    )
    forecast_df = category_demand_forecast(spark, extracts)
    return [row.forecast_units for row in sorted(forecast_df.collect())]


def test_demand_forecast_has_no_leakage_from_forecast_year(spark, tmp_path):
    history = {(2021, 6): 1, (2023, 6): 9}
    baseline = forecast_tent_sales(spark, tmp_path / "quiet", {**history, (2024, 2): 1})
    assert baseline == forecast_tent_sales(
        spark, tmp_path / "busy", {**history, (2024, 2): 5_000}
    )


def test_demand_forecast_captures_seasonality_and_ignores_outliers(spark, tmp_path):
    seasonal_units = [10] * 6 + [200] + [10] * 5
    history = {
        (year, n + 1): units
        for year in (2021, 2022, 2023)
        for n, units in enumerate(seasonal_units)
    }
    assert forecast_tent_sales(
        spark, tmp_path, {**history, (2022, 3): 9_000}
    ) == pytest.approx(seasonal_units)


def test_demand_forecast_zero_fills_missing_months_and_does_not_clip_peaks(
    spark, tmp_path
):
    sparse_sales = {(2021, 7): 10, (2022, 7): 1_000, (2023, 7): 1_990, (2022, 1): 5}
    steady_sales = {
        (year, month): 1 for year in (2021, 2022, 2023) for month in (2, 3, 4)
    }
    forecast = forecast_tent_sales(spark, tmp_path, {**sparse_sales, **steady_sales})
    assert forecast == pytest.approx([0, 1, 1, 1, 0, 0, 1_000, 0, 0, 0, 0, 0])


def test_recommendations_get_more_hits_than_best_sellers(learned, large_sample):
    purchases = run_reference_query(
        """SELECT DISTINCT customer_id, product_id, order_date < '2024-07-01'
           FROM fact_sales
           JOIN silver_customer ON CustomerID = customer_id
           JOIN silver_product ON ProductID = product_id""",
        large_sample,
    )
    purchased = defaultdict(set)
    holdout_purchases = {row[:2] for row in purchases if not row[2]}
    for customer, product, is_training in purchases:
        if is_training:
            purchased[customer].add(product)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    for row in sorted(learned(product_recommendations)):
        recommendations[row.customer_id].append(row)
    assert recommendations.keys() == purchased.keys()
    hits = baseline_hits = 0
    for customer, rows in recommendations.items():
        candidates = (
            product for product in ranking if product not in purchased[customer]
        )
        best_sellers, recommended = list(islice(candidates, 5)), {
            row.product_id for row in rows
        }
        assert [row.offer_rank for row in rows] == list(range(1, len(best_sellers) + 1))
        assert len(recommended) == len(rows) and recommended.isdisjoint(
            purchased[customer]
        )
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        hits += sum((customer, product) in holdout_purchases for product in recommended)
        baseline_hits += sum(
            (customer, product) in holdout_purchases for product in best_sellers
        )
    assert hits > 1.5 * baseline_hits


def get_recommendations(spark, folder: Path, orders: list[tuple[int, list[int]]]):
    """Return up to two recommendations per customer, given (customer ID, product IDs) orders."""
    customers = dict(orders)
    products = {item for _, items in orders for item in items}
    extracts = write_extracts(
        folder,
        raw_customer=[
            {"CustomerID": customer, "FirstName": "A", "LastName": "B"}
            for customer in customers
        ],
        raw_product=[{"ProductID": item, "Name": "Dome"} for item in products],
        raw_order_header=[
            make_order_header(n, "2024-01-01", customer)
            for n, (customer, _) in enumerate(orders)
        ],
        raw_order_detail=[
            make_order_line(n, *line)
            for n, (_, items) in enumerate(orders)
            for line in enumerate(items)
        ],
    )
    return product_recommendations(spark, extracts, offers=2)


def test_recommendations_fill_top_k_unless_candidates_are_exhausted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.learning.recommendations.PLACES_PER_PAGE", 2)
    recommendations_df = get_recommendations(
        spark, tmp_path, [(1, [10, 11, 12]), (2, [10]), (3, [13])]
    )
    assert_rows(
        recommendations_df.drop("score"),
        [(1, 1, 13), (2, 1, 11), (2, 2, 12), (3, 1, 10), (3, 2, 11)],
    )


def test_frequently_co_purchased_product_outranks_best_seller(spark, tmp_path):
    orders = (
        [(1, [10, 11])] * 3 + [(2, [10])] + [(customer, [12]) for customer in (3, 4, 5)]
    )
    recommendations_df = get_recommendations(spark, tmp_path, orders).where(
        "customer_id = 2"
    )
    assert_rows(recommendations_df, [(2, 1, 11, 0.75), (2, 2, 12, -1)])


def test_large_overlapping_orders_are_not_truncated(spark, tmp_path):
    orders = [(customer, list(range(20_000))) for customer in (1, 2, 3)] + [
        (4, [19_999])
    ]
    assert_rows(
        get_recommendations(spark, tmp_path, orders), [(4, 1, 0, 0.75), (4, 2, 1, 0.75)]
    )


def test_co_occurrence_ignores_distance_between_order_lines(spark, tmp_path):
    orders = [(1, [10, 11, *range(20, 26), 12]), (2, [12, *range(30, 36), 11, 10])]
    orders += [(3, [10, 11]), (4, [10, 11])]
    recommendations_df = get_recommendations(spark, tmp_path, orders).where(
        "customer_id = 3 AND offer_rank = 1"
    )
    assert_rows(recommendations_df, [(3, 1, 12, 1.0)])


def test_recommendations_match_brute_force_scoring(spark, lopsided):
    lines = run_reference_query(
        """SELECT sales_order_id, customer_id, product_id FROM fact_sales
           JOIN silver_customer ON CustomerID = customer_id
           JOIN silver_product ON ProductID = product_id
           WHERE order_date < '2024-07-01'
           GROUP BY ALL ORDER BY sales_order_id, min(sales_order_detail_id)""",
        lopsided,
    )
    line_positions = defaultdict(dict)
    buyers = defaultdict(set)
    for position, (order, customer, product) in enumerate(lines):
        line_positions[product][order] = position
        buyers[product].add(customer)
    ranking = sorted(buyers, key=lambda product: (-len(buyers[product]), product))

    def compute_confidence(antecedent: int, consequent: int) -> Decimal:
        pair_count = len(
            line_positions[antecedent].keys() & line_positions[consequent].keys()
        )
        confidence = pair_count / len(line_positions[antecedent])
        return Decimal(
            f"{confidence:.6f}" if pair_count >= 3 and confidence >= 0.05 else 0
        )

    expected = []
    for customer in {customer for _, customer, _ in lines}:
        purchased = [product for product in ranking if customer in buyers[product]]
        scores = {
            product: sum(
                compute_confidence(antecedent, product) for antecedent in purchased
            )
            or -position
            for position, product in enumerate(ranking, 1)
            if product not in purchased
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :5
        ]
        expected += [
            (customer, n, item, float(scores[item]))
            for n, item in enumerate(top_products, 1)
        ]
    assert {score > 0 for *_, score in expected} == {True, False}
    assert_rows(product_recommendations(spark, lopsided, min_shared_orders=3), expected)
