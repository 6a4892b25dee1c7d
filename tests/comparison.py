"""Helpers to build test DataFrames and compare results with expected rows or DuckDB queries."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.definitions import prepend_definitions
from tallyhouse.storage.paths import StoragePath

PROCESSING_TIME_COLUMNS = ("_processed_at", "processed_at", "gold_processed_at")


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    assert Counter(map(tuple, actual.collect())) == Counter(expected)


def list_data_files(*folders: StoragePath) -> set[Path]:
    """Recursively list the Parquet files under the given directories."""
    return {file for folder in folders for file in Path(str(folder)).rglob("*.parquet")}


@contextmanager
def unreadable(root: StoragePath, partition: str) -> Iterator[None]:
    """Temporarily corrupt the data files in every partition with the given name."""
    backups = {
        file: file.read_bytes()
        for file in list_data_files(root)
        if file.parent.name == partition
    }
    assert backups
    for file in backups:
        file.write_bytes(b"corrupted for the test")
    yield
    for file, content in backups.items():
        file.write_bytes(content)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet files in ``data_dir``."""
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(file)).create_view(file.stem)
        return conn.sql(query).to_arrow_table()


def run_reference_query(query: str, data_dir: str) -> list[tuple]:
    """Return the rows of a query that can reference the library's SQL definitions as tables."""
    return [
        tuple(row.values())
        for row in run_sql(prepend_definitions(query), data_dir).to_pylist()
    ]


def to_multiset(table: pa.Table | DataFrame) -> Counter:
    """Convert rows to a multiset, rounding floats to 12 significant digits."""
    columns = [
        [
            f"{value:.11e}" if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in _as_arrow(table).columns
    ]
    return Counter(zip(*columns))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows such as {sorted(unexpected, key=str)[:3]}, "
        f"{len(missing)} missing rows such as {sorted(missing, key=str)[:3]}"
    )


def assert_matches_sql(result: pa.Table | DataFrame, query: str, data_dir: str) -> None:
    """Assert that schema and rows match the query. Processing times need only be non-null constants."""
    actual, expected = _as_arrow(result), run_sql(query, data_dir)
    for name in set(PROCESSING_TIME_COLUMNS) & set(actual.column_names):
        assert actual[name].null_count == 0 and len(actual[name].unique()) <= 1
        actual = actual.drop_columns(name)
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    assert_same_rows(actual, expected)


def _as_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table
