"""Tests for erasing dormant customers' PII. All names and contact details are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.jobs.erasure import find_dormant_customers, erase_dormant_customers
from tallyhouse.sources import catalog
from tallyhouse.storage.lake import Lake
from tests.comparison import assert_rows, list_data_files
from tests.extracts import write_extracts

OLD = datetime(2022, 12, 31, 23, 59)
CUTOFF = datetime(2023, 1, 1)


@pytest.fixture
def extracts(tmp_path) -> str:
    """Write extracts where only customer 1 is dormant and address 10 is their only unshared one."""
    pii = dict(FirstName="Private", LastName="Private", Phone="Private")
    other_customers = [(2, OLD), (2, CUTOFF), (3, None), (None, OLD)]
    amounts = dict(SubTotal=5, TaxAmt=0, Freight=0, TotalDue=5)
    customer_addresses = [(1, 10), (1, 10), (1, 11), (1, 12), (1, None), (2, 11)]
    return write_extracts(
        tmp_path / "extracts",
        raw_customer=[
            dict(pii, CustomerID=1, ModifiedDate=OLD),
            dict(pii, CustomerID=1, LastName=None),
            *(
                dict(
                    CustomerID=customer_id,
                    FirstName="A",
                    LastName="B",
                    ModifiedDate=modified_at,
                )
                for customer_id, modified_at in other_customers
            ),
        ],
        raw_customer_address=[
            dict(CustomerID=customer_id, AddressID=address_id)
            for customer_id, address_id in customer_addresses
        ],
        raw_address=[
            dict(
                AddressID=address_id,
                City="Private" if address_id == 10 else "Town",
                CountryRegion="Land",
            )
            for address_id in (10, 11, 12, 13, None)
        ],
        raw_seller=[dict(SellerID=1, AddressID=12)],
        raw_order_header=[
            dict(
                amounts,
                SalesOrderID=customer_id,
                CustomerID=customer_id,
                OrderDate=str(order_date),
            )
            for customer_id, order_date in ((1, OLD), (3, CUTOFF))
        ],
        raw_order_detail=[
            dict(
                SalesOrderID=order_id,
                SalesOrderDetailID=1,
                ProductID=1,
                OrderQty=1,
                UnitPrice=5,
            )
            | dict(UnitPriceDiscount=0)
            for order_id in (1, 3)
        ],
    )


def test_erasure_removes_all_pii_preserves_sales_and_is_idempotent(
    spark, extracts, lake, monkeypatch
):
    monkeypatch.setattr(
        "tallyhouse.storage.lake.scratch_folder", lambda *_: str(lake.root)
    )
    assert_rows(
        erase_dormant_customers(spark, extracts).where("layer <> 'silver'"),
        [
            ("bronze", "Customer", 6, 6, 1),
            ("bronze", "CustomerAddress", 6, 1, 0),
            ("bronze", "Address", 5, 4, 0),
            ("gold", "dim_customer", 3, 3, 1),
            ("gold", "customer_sales_summary", 2, 2, 1),
        ],
    )
    sales_df = spark.table("customer_sales_summary").select(
        "customer_id", "last_name", "total_sales"
    )
    assert_rows(sales_df, [(1, "ERASED", 5), (3, "B", 5)])
    files = list_data_files(lake.root)
    assert not [
        file for file in files if "Private" in str(pq.read_table(file).to_pylist())
    ]

    assert_rows(find_dormant_customers(lake, date(2023, 1, 1)), [(1,)])
    main(["erase", "--lake", str(lake.root), "--inactive-since", "2023-01-01"])
    assert list_data_files(lake.root) == files


def test_does_not_delete_files_under_user_supplied_root(spark, extracts, lake, caplog):
    erase_dormant_customers(spark, extracts, str(lake.root))
    stale_dirs = lake.bronze.table(catalog.CUSTOMER).leftovers()
    assert list_data_files(*stale_dirs) and all(
        str(stale_dir) in caplog.text for stale_dir in stale_dirs
    )
    for target_lake in (lake, Lake(spark)):
        with pytest.raises(ValueError, match="not made by this run"):
            target_lake.discard(stale_dirs[0])
