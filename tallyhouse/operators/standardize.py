"""Schema-driven standardization for any flat table. Each step is a single projection."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StringType

from tallyhouse.functions.dates import parse_timestamp
from tallyhouse.functions.text import quoted, snake_case

LINEAGE_COLUMNS = ("_processed_at", "_source_schema", "_source_table", "_source_layer")


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def get_date_string_columns(df: DataFrame) -> list[str]:
    """Return string columns with "date" in the name, ignoring case. Also matches ``UpdatedBy``."""
    return [name for name in get_string_columns(df) if "date" in name.lower()]


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim spaces, but not tabs or non-breaking spaces, from both ends of every string column."""
    trimmed = {name: expr(f"trim({quoted(name)})") for name in get_string_columns(df)}
    return df.withColumns(trimmed) if trimmed else df


def parse_date_columns(
    df: DataFrame, exclude: Collection[str] = (), strict: bool = False
) -> DataFrame:
    """Parse string columns with "date" in the name as timestamps, except those in ``exclude``."""
    date_cols = [name for name in get_date_string_columns(df) if name not in exclude]
    parsed = {name: parse_timestamp(col(quoted(name)), strict) for name in date_cols}
    return df.withColumns(parsed) if parsed else df


def add_lineage(
    df: DataFrame, schema: str, table: str, run_time: datetime
) -> DataFrame:
    """Add lineage columns for the processing time and the source bronze table."""
    values = map(lit, (run_time, schema, table, "bronze"))
    return df.withColumns(dict(zip(LINEAGE_COLUMNS, values)))


def with_snake_case_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case, raising ``ValueError`` if the new names collide."""
    names = [snake_case(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}.")
    return df.toDF(*names)
