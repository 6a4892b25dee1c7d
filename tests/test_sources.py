"""Tests for database and CSV sources. The database is Spark's embedded, in-process Derby."""

from __future__ import annotations

import uuid
from datetime import datetime
from decimal import Decimal

import pytest
from tallyhouse.jobs.branch_orders import (
    BRANCH_ORDER,
    ORDER_FILE_LAYOUT,
    clean_branch_orders,
    land_order_files,
)
from tallyhouse.jobs.channels import consolidate_orders
from tallyhouse.sources.catalog import PRODUCT
from tallyhouse.sources.csv_files import CsvLayout, read_lines
from tallyhouse.sources.extracts import ExtractFolder
from tallyhouse.storage.paths import StoragePath
from tests.comparison import assert_rows
from tests.extracts import make_order_header, write_extracts


def test_empty_extract_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ExtractFolder(spark, str(tmp_path)).tables()


def test_csv_records_are_parsed_exactly_or_flagged_as_malformed(spark, tmp_path):
    long_note = 'word, "" ' * 50_000
    well_formed = {
        "1,2,3": ("1", "2", "3"),
        ',"", x ': (None, None, " x "),
        '"a,b","say ""hi""",c\\': ("a,b", 'say "hi"', "c\\"),
        f'é,"""","{long_note}"': ("é", '"', long_note.replace('""', '"')),
    }
    # Deliberately broken lines.
    malformed = [
        "1,2",
        "1,2,3,4",
        '1,2,"open',
        'ended",2,3',
        '1,"a"b,3',
        '1, "a",3',
        " ",
    ]
    lines = ["a,b,c", *well_formed, "", *malformed, "a,b,c", "1,2,3"]
    (tmp_path / "50% a+b.csv").write_text("\r\n".join(lines), encoding="utf-8")
    layout = CsvLayout(("a", "b", "c"))
    lines_df = read_lines(StoragePath(spark, str(tmp_path)))
    records = [*well_formed.values(), ("1", "2", "3")]
    assert_rows(
        layout.well_formed(lines_df), [("50% a+b.csv", *fields) for fields in records]
    )
    assert_rows(
        layout.malformed(lines_df), [("50% a+b.csv", line) for line in malformed]
    )


def test_branch_order_deduplication_keeps_latest_valid_record(lake, tmp_path):
    input_dir = tmp_path / "inbox"
    csv_header = ",".join(ORDER_FILE_LAYOUT.columns)
    input_dir.mkdir()
    (input_dir / "01.csv").write_text(
        f"{csv_header}\n1,7,2024-01-01,1,1,0,0,1,first\n2,7,2024-01-01,1,1,0,0,1,only valid\n"
    )
    (input_dir / "02.csv").write_text(
        f"{csv_header}\n 1 ,guest,2024-01-02,5,2.5,0,0,2.5, again \n"
        '2,7,2024-01-01,5,"1,5",0,0,1,decimal comma\n3,7,2024\n'
    )
    assert land_order_files(str(input_dir), lake).count() == 4
    assert_rows(lake.quarantine.read(BRANCH_ORDER), [("02.csv", "3,7,2024")])
    assert_rows(
        clean_branch_orders(lake).drop("SubTotal", "TaxAmt", "Freight"),
        [
            (1, None, datetime(2024, 1, 2), 5, Decimal("2.5"), "again", "02.csv"),
            (2, 7, datetime(2024, 1, 1), 1, 1, "only valid", "01.csv"),
        ],
    )


def test_consolidates_branch_and_database_orders(spark, lake, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "01.csv").write_text(
        "1,7,2023-01-01,1,1,0,0,1,twice\n2,7,2024-01-01,1,1,0,0,1,\n"
    )
    headers = [
        make_order_header(1, "2024-02-01", 7, OnlineOrderFlag=True),
        make_order_header(3, "2024-01-01", None),
    ]
    source = ExtractFolder(
        spark, write_extracts(tmp_path / "extracts", raw_order_header=headers)
    )
    orders_df = consolidate_orders(source, str(input_dir), lake)
    assert_rows(
        orders_df.select("sales_order_id", "channel", "source_file", "first_channel"),
        [
            (1, "online", None, "branch"),
            (2, "branch", "01.csv", "branch"),
            (3, "Unknown", None, None),
        ],
    )
