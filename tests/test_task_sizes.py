"""Tests that shuffle partition counts scale with sales table size to keep task sizes bounded."""

from __future__ import annotations

import re

import pytest

from tallyhouse.learning.recommendations import recommend
from tallyhouse.registry import JOBS
from tallyhouse.session import configure_task_sizes
from tallyhouse.storage.paths import StoragePath, StorageUsage

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
HEAVY_JOBS = [
    "product_recommendations",
    "sales_cube",
    "sales_by_category",
    "category_tree_sales",
    "sales_report_extract",
    "full_refresh",
]


@pytest.mark.parametrize("job", HEAVY_JOBS)
def test_job_configures_task_sizes_before_reading_tables(
    spark, empty, monkeypatch, job
):
    session = spark.newSession()
    monkeypatch.setattr(StoragePath, "usage", lambda _: StorageUsage(1, 80 << 20))
    monkeypatch.setattr(
        "tallyhouse.sources.extracts.ExtractFolder.read", lambda *_: 1 / 0
    )
    with pytest.raises(ZeroDivisionError):
        JOBS[job](session, empty)
    assert (
        session.conf.get(INITIAL_PARTITION_NUM_KEY),
        session.conf.get(ADVISORY_PARTITION_SIZE_KEY),
    ) == ("100", str(16 << 20))


def test_task_sizing_preserves_user_advisory_size_and_never_reduces_partitions(spark):
    session = spark.newSession()
    session.conf.set(ADVISORY_PARTITION_SIZE_KEY, "1g")
    for gigabytes, expected_partitions in [
        (0, None),
        (1, "128"),
        (6, "768"),
        (1, "768"),
    ]:
        configure_task_sizes(session, gigabytes << 30)
        assert (
            session.conf.get(INITIAL_PARTITION_NUM_KEY, None),
            session.conf.get(ADVISORY_PARTITION_SIZE_KEY),
        ) == (expected_partitions, "1g")


def test_recommendations_are_repartitioned_before_aggregation(spark, capsys):
    purchases_df = spark.range(20).selectExpr(
        "id % 4 AS customer_id", "id AS product_id"
    )
    rules_df = spark.range(20).selectExpr(
        "id AS product_id", "id + 1 AS suggestion", "0.5 confidence"
    )
    recommend(purchases_df, rules_df, 5).explain()
    exchange_pattern = (
        r"Exchange hashpartitioning\(customer_id\S+ product_id.*\n.*Union"
    )
    assert re.search(exchange_pattern, capsys.readouterr().out)
