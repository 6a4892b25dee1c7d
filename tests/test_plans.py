"""Tests for the query plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallyhouse.audits.keys import validate_keys
from tallyhouse.jobs.gold import load_gold
from tallyhouse.jobs.history import PRICE_COLUMNS, sales_at_historic_price
from tallyhouse.jobs.silver import load_silver
from tallyhouse.operators.combine import lookup_join
from tallyhouse.operators.dedup import dedup_by_key
from tallyhouse.plans.cleaning import get_version_history
from tallyhouse.plans.facts import LINE_COLUMNS
from tallyhouse.plans.model import open_model
from tallyhouse.reports import dashboard, products, shipping, trends
from tallyhouse.sources.catalog import ORDER_DETAIL, PRODUCT
from tallyhouse.sources.extracts import ExtractFolder
from tallyhouse.storage.lake import Lake
from tallyhouse.storage.table import Table


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample, plan_of):
    plan = plan_of(open_model(spark, sample).monthly_sales_summary, "formatted")
    assert re.search(r"PushedFilters: .*GreaterThan\(OrderQty,0\)", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(TotalDue,0", plan)
    assert "OrderNote" not in plan and "ShipDate" not in plan


def test_history_queries_prune_large_columns(spark, sample, plan_of):
    assert "OrderNote" not in plan_of(
        shipping.order_status_flow(spark, sample), "formatted"
    )
    prices_df = get_version_history(
        ExtractFolder(spark, sample), PRODUCT, *PRICE_COLUMNS
    ).rows()
    assert "ThumbNailPhoto" not in plan_of(prices_df, "formatted")
    assert "raw_product" not in plan_of(
        sales_at_historic_price(spark, sample), "formatted"
    )


@pytest.mark.parametrize(
    ("job", "step", "count"),
    [
        (dashboard.customer_distribution, "FileScan", 3),
        (dashboard.sales_slice, "Expand", 0),
        (dashboard.sales_by_category, "FileScan", 4),
        (validate_keys, "FileScan", 8),
        (validate_keys, "Exchange", 2),
    ],
)
def test_plan_has_no_redundant_operators(spread_out, sample, plan_of, job, step, count):
    assert plan_of(job(spread_out, sample)).count(step) == count


def test_sales_by_category_expands_each_line_into_only_two_rows(spark, sample, plan_of):
    plan = plan_of(dashboard.sales_by_category(spark, sample))
    (projections,) = re.findall(r"Expand \[\[(.*)\]\],", plan)
    assert len(projections.split("], [")) == 2


def test_gold_load_aggregates_orders_once_and_skips_hot_key_detection(
    spread_out, sample, tmp_path, monkeypatch
):
    lake = Lake(spread_out, str(tmp_path))
    load_silver(ExtractFolder(spread_out, sample), lake.silver)
    original_replace = Table.replace
    tables_reading_fact = set()

    def record_and_replace(table, df):
        if any("/fact_sales/" in file for file in df.inputFiles()):
            tables_reading_fact.add(table.path.name)
        return original_replace(table, df)

    monkeypatch.setattr(Table, "replace", record_and_replace)
    monkeypatch.delattr("tallyhouse.operators.skew.find_hot_keys")
    load_gold(lake)
    assert tables_reading_fact == {"product_sales_summary"}


def test_broadcastable_table_skips_hot_key_detection(spark, lopsided):
    assert not open_model(spark, lopsided).lines().hot_keys


def test_partial_deduplication_runs_before_the_shuffle(spark, sample, plan_of):
    plan = plan_of(open_model(spark, sample).silver(ORDER_DETAIL, *LINE_COLUMNS))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("table", ["fact_sales", "fact_orders", "order_sales"])
def test_lines_and_headers_are_each_shuffled_once(spread_out, sample, plan_of, table):
    assert (
        plan_of(getattr(open_model(spread_out, sample), table)).count("Exchange") == 2
    )


def test_hot_order_lines_are_distributed_across_partitions(
    spread_out, lopsided, plan_of
):
    sales = open_model(spread_out, lopsided).sales("order_date")
    assert sorted(sales.hot_keys) == [1, 2]
    line_shuffle_pattern = (
        r"Exchange hashpartitioning\(SalesOrderID\S+ SalesOrderDetailID.*\n.*Partial"
    )
    assert re.search(line_shuffle_pattern, plan_of(sales.hot))
    partition_sizes = [
        row["count"]
        for row in sales.hot.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_lookup_uses_aqe_skew_join_between_operations_on_the_same_key(
    spread_out, plan_of
):
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in settings.items():
        spread_out.conf.set(name, value)
    range_df = spread_out.range(60_000, numPartitions=8)
    skewed_df = range_df.selectExpr(
        "IF(id % 3 = 0, 1, id % 500) AS key", "xxhash64(id) AS value"
    )
    lookup_df = dedup_by_key(
        spread_out.range(1_000).selectExpr("id % 500 AS key", "id"), ["key"]
    )
    aggregated_df = (
        lookup_join(skewed_df, lookup_df, "key")
        .groupBy("key")
        .agg({"value": "max", "id": "max"})
    )
    assert len(aggregated_df.collect()) == 500
    assert "skew=true" in plan_of(aggregated_df)


@pytest.mark.parametrize(
    "report",
    [
        dashboard.sales_overview_kpis,
        dashboard.sales_by_category,
        dashboard.sales_cube,
        dashboard.sales_by_geography,
        products.top_products_by_category,
        trends.daily_sales_calendar,
    ],
)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    spread_out, sample, plan_of, report
):
    plan = plan_of(report(spread_out, sample))
    assert not re.search("Broadcast|Cartesian|Python", plan)
