"""Helpers for building test extracts. All names and contact details are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
INT = pa.int32()
TEXT = pa.string()
MONEY = pa.decimal128(19, 4)
TIME = pa.timestamp("us")
PRODUCT_FIELDS = {
    **dict.fromkeys(["Name", "ProductNumber", "Color"], TEXT),
    **dict.fromkeys(["StandardCost", "ListPrice"], MONEY),
    "Size": TEXT,
    "Weight": pa.decimal128(8, 2),
    **dict.fromkeys(["ProductCategoryID", "ProductModelID"], ID),
    **dict.fromkeys(["SellStartDate", "SellEndDate", "DiscontinuedDate"], TIME),
    "ThumbNailPhoto": pa.binary(),
    "ThumbnailPhotoFileName": TEXT,
}
SCHEMAS = {
    "raw_customer": {
        "CustomerID": ID,
        **dict.fromkeys(
            ["Title", "FirstName", "MiddleName", "LastName", "CompanyName"], TEXT
        ),
        **dict.fromkeys(["EmailAddress", "Phone", "Gender"], TEXT),
        "ModifiedDate": TIME,
    },
    "raw_address": {
        "AddressID": ID,
        **dict.fromkeys(
            ["AddressLine1", "AddressLine2", "City", "StateProvince"], TEXT
        ),
        **dict.fromkeys(["CountryRegion", "PostalCode"], TEXT),
        "ModifiedDate": TIME,
    },
    "raw_customer_address": {
        "CustomerID": ID,
        "AddressID": ID,
        "AddressType": TEXT,
        "ModifiedDate": TIME,
    },
    "raw_product": {
        "ProductID": ID,
        **PRODUCT_FIELDS,
        "rowguid": TEXT,
        "ModifiedDate": TIME,
    },
    "raw_product_category": {
        "ProductCategoryID": ID,
        "ParentProductCategoryID": ID,
        "Name": TEXT,
        "ModifiedDate": TIME,
    },
    "raw_product_model": {
        "ProductModelID": ID,
        "Name": TEXT,
        "CatalogDescription": TEXT,
        "ModifiedDate": TIME,
    },
    "raw_order_header": {
        **dict.fromkeys(["SalesOrderID", "CustomerID", "SellerID"], ID),
        **dict.fromkeys(["OrderDate", "DueDate", "ShipDate"], TEXT),
        "Status": INT,
        "OnlineOrderFlag": pa.bool_(),
        "ShipMethod": TEXT,
        **dict.fromkeys(["SubTotal", "TaxAmt", "Freight", "TotalDue"], MONEY),
        "OrderNote": TEXT,
        "ModifiedDate": TIME,
    },
    "raw_order_detail": {
        **dict.fromkeys(["SalesOrderID", "SalesOrderDetailID", "ProductID"], ID),
        "OrderQty": INT,
        "UnitPrice": MONEY,
        "UnitPriceDiscount": pa.decimal128(5, 4),
        "ModifiedDate": TIME,
    },
    "raw_event_log": {
        "UserID": ID,
        "EventType": TEXT,
        "EventDate": TEXT,
        "Severity": INT,
        "UpdatedBy": TEXT,
        "Message": TEXT,
    },
    "raw_seller": {"SellerID": ID, "Name": TEXT, "AddressID": ID, "ModifiedDate": TIME},
    "new_product": {"RequestID": ID, **PRODUCT_FIELDS},
    "order_csv": {"LineID": ID, "FileName": TEXT, "LineText": TEXT},
}

ROW_COUNTS = {
    "raw_customer": 150,
    "raw_address": 60,
    "raw_customer_address": 90,
    "raw_product": 120,
    "raw_product_category": 40,
    "raw_product_model": 12,
    "raw_order_header": 700,
    "raw_order_detail": 2500,
    "raw_event_log": 300,
    "raw_seller": 20,
    "new_product": 25,
}
ID_COUNTS = {
    "CustomerID": 60,
    "AddressID": 35,
    "ProductID": 40,
    "ProductCategoryID": 16,
    "ParentProductCategoryID": 16,
    "SalesOrderID": 250,
}
EDGE_CASE_STRINGS = [
    "",
    "  ",
    "a",
    " a ",
    "A",
    "\ta",
    "a\u00a0",
    "Unknown",
    "é",
    "\uffee",
    "😀",
]
EDGE_CASE_STRINGS.append("x" * 127 + "😀😀")
STRING_VALUES_BY_COLUMN = {
    "Title": ["Ms.", " Ms.", "MS.", "Dr.", ""],
    "Gender": ["F", "F ", "M", ""],
    "Name": ["Tents", "Kayaks ", "Lanterns", "tents", *EDGE_CASE_STRINGS],
    "EmailAddress": [f"{name}{n}@shop.example" for name in "aAéÉ" for n in range(25)]
    + [" "] * 9,
    "Phone": [fmt % n for fmt in ("55-%d", "(5) 5%d") for n in range(60)]
    + ["00-0", "n/a"] * 6,
}
# Deliberately malformed or out-of-range dates.
BAD_DATES = [
    "",
    "n/a",
    "2024",
    "2024-1-1",
    "31/12/2023",
    "2023-02-30 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-01-01 10:00",
    "2024-01-01T10:00:00Z",
    "2024-01-01 10:00:00.1234567",
    "2024-01-01\n",
    "\t2024-01-01",
    "0000-01-01",
]
DATE_FORMATS = ["%Y-%m-%d %H:%M:%S", " %Y-%m-%dT%H:%M:%S.%f ", "%Y-%m-%d"]
TIMESTAMPS = [
    datetime(2022, 12, 31),
    datetime(2023, 1, 1),
    datetime(2024, 1, 1),
    datetime(2024, 7, 1),
]
AMOUNTS = [
    "-0.0001",
    "0",
    "0.005",
    "1.005",
    "5.005",
    "10",
    "10.01",
    "19.9999",
    "98765432109.8765",
]
FRACTIONS = ["-0.1", "0", "0", "0", "0.3333", "0.5", "1", "1.5"]


def write_extracts(output_dir: Path, **tables: list[dict]) -> str:
    """Write all extracts as Parquet. Omitted tables are empty and omitted values are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, fields in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def split_round_robin(data_dir: str, table: str, num_batches: int) -> list[list[dict]]:
    """Split an extract round-robin to spread duplicates and versions of a row across batches."""
    rows = pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
    return [rows[start::num_batches] for start in range(num_batches)]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small, low-cardinality tables with many nulls, ties, duplicates and orphans."""
    rng = random.Random(seed)
    tables = {}
    for table, count in ROW_COUNTS.items():
        fields = SCHEMAS[table].items()
        rows = [
            {column: _generate_value(rng, column, dtype) for column, dtype in fields}
            for _ in range(count)
        ]
        for row in rng.choices(rows, k=count // 3):
            column, dtype = rng.choice(list(fields))
            rows += [row, {**row, column: _generate_value(rng, column, dtype)}]
        tables[table] = rows
    ids = rng.sample(range(-50, 500), len(tables["new_product"]))
    tables["new_product"] = [
        {**row, "RequestID": n} for row, n in zip(tables["new_product"], ids)
    ]
    return tables


def generate_skewed_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case tables in which a few hot keys account for most rows.

    One order has thousands of lines and another has thousands of duplicates of a single line.
    One order, one customer and one product each have thousands of versions.
    """
    rng = random.Random(seed)
    tables = generate_edge_case_tables(seed)
    tables["raw_order_header"] += [
        make_order_header(1, "2024-02-01"),
        make_order_header(2, "2024-03-01"),
    ]
    for table in ("raw_order_header", "raw_customer", "raw_product"):
        key_column = next(iter(SCHEMAS[table]))
        for row in rng.choices(tables[table], k=2_000):
            modified_at = TIMESTAMPS[1] + timedelta(hours=rng.randrange(0, 15_000, 5))
            tables[table].append({**row, key_column: 1, "ModifiedDate": modified_at})
    order_lines = tables["raw_order_detail"]
    for row in rng.choices(order_lines, k=4_000):
        order_lines.append(
            {**row, "SalesOrderID": 1, "SalesOrderDetailID": rng.randrange(9_000)}
        )
    order_lines += [make_order_line(2, 1)] * 3_000
    return tables


def _generate_value(rng: random.Random, column: str, dtype: pa.DataType):
    if rng.random() < 0.08:
        return None
    if dtype == TEXT and column.endswith("Date"):
        timestamp = datetime(2023, 9, 1) + timedelta(hours=rng.randrange(0, 9_000, 6))
        is_invalid = rng.random() < 0.15
        return (
            rng.choice(BAD_DATES)
            if is_invalid
            else timestamp.strftime(rng.choice(DATE_FORMATS))
        )
    if dtype == TEXT:
        return rng.choice(STRING_VALUES_BY_COLUMN.get(column, EDGE_CASE_STRINGS))
    if pa.types.is_integer(dtype):
        return rng.randrange(-1, ID_COUNTS.get(column, 7))
    if pa.types.is_decimal(dtype):
        return round(
            Decimal(rng.choice(AMOUNTS if dtype == MONEY else FRACTIONS)), dtype.scale
        )
    if dtype == TIME:
        return rng.choice(TIMESTAMPS)
    return rng.choice(
        [True, False] if dtype == pa.bool_() else [b"", b"\x00", b"\x7f", b"\xff"]
    )


def make_customer(customer_id: int, **overrides) -> dict:
    """Build a valid raw customer record."""
    return {"CustomerID": customer_id, "FirstName": "A", "LastName": "B", **overrides}


def make_order_header(
    order_id: int, order_date: str, customer: int | None = 1, **overrides
) -> dict:
    """Build a valid raw order header record."""
    amounts = dict.fromkeys(["SubTotal", "TaxAmt", "Freight", "TotalDue"], Decimal(0))
    return {
        "SalesOrderID": order_id,
        "CustomerID": customer,
        "OrderDate": order_date,
        **amounts,
        **overrides,
    }


def make_order_line(
    order_id: int,
    line_id: int,
    product: int = 1,
    quantity: int = 1,
    price: str = "10",
    discount: str = "0",
    **overrides,
) -> dict:
    """Build a raw order line record with valid defaults."""
    return {
        "SalesOrderID": order_id,
        "SalesOrderDetailID": line_id,
        "ProductID": product,
        "OrderQty": quantity,
        "UnitPrice": Decimal(price),
        "UnitPriceDiscount": Decimal(discount),
        **overrides,
    }
