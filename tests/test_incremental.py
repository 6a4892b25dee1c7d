"""Tests that incremental loads produce the same tables as a full rebuild."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tallyhouse.definitions import get_definition
from tallyhouse.incremental.backfill import MonthlyFact
from tallyhouse.incremental.load import apply_load
from tallyhouse.jobs.refresh import refresh
from tallyhouse.sources.catalog import ADDRESS, CUSTOMER, ORDER_DETAIL, ORDER_HEADER
from tallyhouse.sources.extracts import EXTRACT_FILES, ExtractFolder
from tallyhouse.storage.lake import Lake
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    assert_same_rows,
    list_data_files,
)
from tests.extracts import make_order_header, make_order_line, write_extracts

MAY, JUNE, JULY = (datetime(2024, month, 1) for month in (5, 6, 7))


@pytest.fixture
def load(spark, tmp_path_factory):
    def create_raw_orders(headers=(), lines=()):
        folder = tmp_path_factory.mktemp("load")
        write_extracts(
            folder, raw_order_header=list(headers), raw_order_detail=list(lines)
        )
        source = ExtractFolder(spark, str(folder))
        return source.read(ORDER_HEADER), source.read(ORDER_DETAIL)

    return create_raw_orders


def assert_matches_full_rebuild(lake: Lake, extracts_path: str) -> None:
    for name in lake.gold.tables():
        assert_matches_sql(
            lake.spark.table(name.table), get_definition(name.table), extracts_path
        )
    for name in lake.silver.tables():
        job = EXTRACT_FILES[name].replace("raw_", "silver_").removesuffix(".parquet")
        assert_matches_sql(lake.silver.read(name), get_definition(job), extracts_path)
    for name in EXTRACT_FILES:
        assert_same_rows(
            lake.bronze.read(name), ExtractFolder(lake.spark, extracts_path).read(name)
        )


def test_incremental_load_is_append_only_and_idempotent(spark, sample, tmp_path):
    lake = Lake(spark.newSession(), str(tmp_path / "lake"))
    refresh(ExtractFolder(lake.spark, sample), lake, run_time=JUNE)
    layer_paths = lake.silver.path, lake.gold.path
    new_order = dict(
        raw_order_header=[make_order_header(10**9, "2024-05-05")],
        raw_order_detail=[make_order_line(10**9, 1)],
    )
    changes = ExtractFolder(lake.spark, write_extracts(tmp_path / "load", **new_order))
    files_after_refresh = list_data_files(*layer_paths)
    apply_load(changes, lake, run_time=JULY)
    files_after_load = list_data_files(*layer_paths)
    apply_load(changes, lake)
    assert files_after_refresh < files_after_load == list_data_files(*layer_paths)
    assert not [
        file for file in files_after_load - files_after_refresh if "/dim_" in str(file)
    ]
    updated_df = lake.spark.table("fact_sales").where(col("gold_processed_at") > JUNE)
    assert_rows(updated_df.select("sales_order_id"), [(10**9,)])


def test_load_rejects_schema_mismatch_before_writing(spark, lake, awkward):
    extracts = ExtractFolder(spark, awkward)
    lake.bronze.table(CUSTOMER).replace(extracts.read(CUSTOMER).limit(0))
    lake.bronze.table(ADDRESS).replace(extracts.read(ADDRESS).drop("City"))
    with pytest.raises(ValueError, match="SalesLT.Address"):
        apply_load(extracts, lake)
    assert lake.bronze.read(CUSTOMER).isEmpty()


def test_backfill_overwrites_only_requested_month_partitions(spark, lake, tmp_path):
    headers = [
        make_order_header(1, "2024-03-31"),
        make_order_header(2, "2024-04-01"),
        make_order_header(3, "2024-05-01"),
    ]
    lines = [make_order_line(order_id, 1) for order_id in (1, 2, 3)]
    initial_path = write_extracts(
        tmp_path / "before", raw_order_header=headers, raw_order_detail=lines
    )
    updated_path = write_extracts(
        tmp_path / "after",
        raw_order_header=[
            *headers,
            make_order_header(3, "2024-07-01", ModifiedDate=JULY),
        ],
        raw_order_detail=lines
        + [make_order_line(n, 1, price="0.125", ModifiedDate=JULY) for n in (1, 2)],
    )
    fact = MonthlyFact(lake.gold_table("fact_sales"))
    fact.build(ExtractFolder(spark, initial_path))
    march_partition = Path(str(fact.table.path), "order_period=202403")
    march_mtimes = {
        file.name: file.stat().st_mtime_ns for file in march_partition.iterdir()
    }

    months = [202404, 202405, 202406]
    for _ in range(2):
        fact.reprocess(ExtractFolder(spark, updated_path), months)
    assert_rows(
        fact.month_report(months),
        [(2024, 3, False, 1, 1, 1, 10), (2024, 4, True, 1, 1, 1, Decimal("0.13"))],
    )
    assert {
        file.name: file.stat().st_mtime_ns for file in march_partition.iterdir()
    } == march_mtimes
