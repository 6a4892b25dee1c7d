"""Tests for the full refresh, including reruns, restarts and product inserts."""

from __future__ import annotations

import re
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallyhouse.definitions import get_definition
from tallyhouse.jobs.gold import GOLD_TABLES, load_gold
from tallyhouse.jobs.new_products import insert_products
from tallyhouse.jobs.refresh import configured_refresh, refresh
from tallyhouse.sources.catalog import CUSTOMER, ORDER_DETAIL, SALES_SCHEMA
from tallyhouse.sources.extracts import EXTRACT_FILES, ExtractFolder
from tallyhouse.storage.lake import Lake
from tallyhouse.storage.table import Table
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    assert_same_rows,
    create_df,
)
from tests.extracts import make_order_header, make_order_line, write_extracts

RUN_TIME = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def refreshed(spark, awkward, tmp_path_factory):
    lake = Lake(spark.newSession(), str(tmp_path_factory.mktemp("refreshed")))
    return lake, refresh(ExtractFolder(lake.spark, awkward), lake, run_time=RUN_TIME)


def test_bronze_is_an_unchanged_copy(refreshed, awkward):
    lake, _ = refreshed
    for name, file in EXTRACT_FILES.items():
        bronze_table = pq.read_table(str(lake.bronze.table(name).path))
        source_path = f"{awkward}/{file}"
        assert bronze_table.schema.types == pq.read_schema(source_path).types
        assert_same_rows(bronze_table, pq.read_table(source_path))


def test_each_stored_silver_table_matches_its_definition(refreshed, awkward):
    lake, _ = refreshed
    assert len(lake.silver.tables()) == 9
    for name in lake.silver.tables():
        job = EXTRACT_FILES[name].replace("raw_", "silver_").removesuffix(".parquet")
        assert_matches_sql(lake.silver.read(name), get_definition(job), awkward)


def test_processed_at_timestamps_match_run_time(refreshed):
    lake, _ = refreshed
    timestamps_df = lake.silver.read(CUSTOMER).select("_processed_at")
    timestamps_df = timestamps_df.union(
        lake.spark.table("fact_sales").select("gold_processed_at")
    )
    assert timestamps_df.distinct().toArrow()[0].to_pylist() == [RUN_TIME]


def test_failed_run_publishes_nothing_and_can_be_resumed(
    spark, refreshed, awkward, tmp_path, monkeypatch
):
    reference_lake, expected_outputs = refreshed
    lake = Lake(spark.newSession(), str(tmp_path))
    original_replace = Table.replace

    def fail_on_fact_write(table, df, partition_by=None):
        if table.path.name == "fact_sales":
            df = df.where("assert_true(sales_order_id < 200) IS NULL")
        return original_replace(table, df, partition_by)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="is not true"):
        patch.setattr(Table, "replace", fail_on_fact_write)
        refresh(
            ExtractFolder(lake.spark, awkward), lake, run_id="night", run_time=RUN_TIME
        )
    assert not lake.gold_table("fact_sales").exists()
    assert not any(map(lake.spark.catalog.tableExists, GOLD_TABLES))

    missing_source = ExtractFolder(lake.spark, str(tmp_path / "nowhere"))
    assert (
        refresh(missing_source, lake, run_id="night", run_time=RUN_TIME)
        == expected_outputs
    )
    for name in GOLD_TABLES:
        assert_same_rows(lake.spark.table(name), reference_lake.spark.table(name))


def test_refresh_applies_configured_types_keys_rules_and_schemas(spark, tmp_path):
    invalid_line = make_order_line(
        1, 1, discount="1.5", ModifiedDate=datetime(2024, 1, 1)
    )
    customer_addresses = [
        (1, " Home"),
        (2, "Home "),
        (2, "Depot"),
        (3, None),
        (4, None),
    ]
    extracts = write_extracts(
        tmp_path / "extracts",
        raw_order_header=[
            make_order_header(1, "2024-01-01"),
            make_order_header(2, "2024-01-01", customer=None),
        ],
        raw_order_detail=[
            make_order_line(1, 1, quantity=3, price="1.005"),
            invalid_line,
            make_order_line(2, 1),
        ],
        raw_customer_address=[
            dict(CustomerID=1, AddressID=n, AddressType=t)
            for n, t in customer_addresses
        ],
        raw_event_log=[{"EventDate": f"2024-01-01 0{hour}:00:00"} for hour in (1, 2)],
        raw_seller=[
            {"SellerID": n, "Name": name} for n, name in ((1, "A"), (1, "B"), (2, None))
        ],
    )
    lake = Lake(spark.newSession(), str(tmp_path / "lake"))
    report = configured_refresh(lake.spark, extracts, str(lake.root)).collect()
    metrics = {(row.layer, row.table_name): row[3:] for row in report if row.row_count}
    assert {
        name: row_count
        for (layer, name), (row_count, _) in metrics.items()
        if layer == "silver"
    } == {
        **dict.fromkeys(("SalesOrderHeader", "EventLog", "Seller"), 1),
        **{"SalesOrderDetail": 2, "CustomerAddress": 3},
    }
    assert (
        metrics["gold", "fact_sales"]
        == metrics["view", "fact_sales"]
        == (1, Decimal("3.03"))
    )
    assert ("UnitPrice", "decimal(18,2)") in lake.bronze.read(ORDER_DETAIL).dtypes


def test_gold_load_writes_nothing_if_a_silver_table_or_column_is_missing(
    refreshed, lake
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_gold(lake)
    for name in refreshed[0].silver.tables([SALES_SCHEMA]):
        lake.silver.table(name).replace(refreshed[0].silver.read(name).drop("Freight"))
    with pytest.raises(AnalysisException, match="freight"):
        load_gold(lake)
    assert lake.gold.tables() == []


def test_insert_products_assigns_ids_guids_and_timestamps_and_preserves_existing_rows(
    spark, lake
):
    products = lake.gold_table("products")
    schema = "ProductID long, Name string, Color string, rowguid string, ModifiedDate timestamp"
    existing_rows = [(7, " a ", "red", None, None)] * 2 + [
        (None, None, None, None, None)
    ]
    products.replace(create_df(spark, schema, existing_rows))
    requests_df = create_df(
        spark, "Name string, RequestID long", [("c", 30), (" b", -4), ("c", 9)]
    )

    inserted_df = insert_products(products, requests_df)
    expected = [(8, " b", None), (9, "c", None), (10, "c", None)]
    assert_rows(inserted_df.select("ProductID", "Name", "Color"), expected)
    guids = {
        row.rowguid for row in inserted_df.where("ModifiedDate IS NOT NULL").collect()
    }
    assert len(guids) == 3
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", guid)
        for guid in guids
    )
    assert_rows(products.read().where("rowguid IS NULL"), existing_rows)
