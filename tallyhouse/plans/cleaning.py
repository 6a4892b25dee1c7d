"""Raw-to-silver cleaning: standardize, validate and deduplicate."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame

from tallyhouse.functions.text import snake_case
from tallyhouse.operators.convert import convert_columns
from tallyhouse.operators.dedup import dedup_by_key
from tallyhouse.operators.rules import all_pass, not_null
from tallyhouse.operators.series import Series
from tallyhouse.operators.skew import SkewSplit
from tallyhouse.operators.standardize import (
    parse_date_columns,
    trim_strings,
    with_snake_case_names,
)
from tallyhouse.plans.specs import TableSpec, get_table_spec
from tallyhouse.sources.catalog import Source, TableName

log = logging.getLogger(__name__)


def standardize(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Trim strings and parse date strings as timestamps. No rows are dropped."""
    string_casts = dict.fromkeys(spec.narrowed_to(raw.columns).as_text, "string")
    trimmed = trim_strings(convert_columns(raw, string_casts))
    return parse_date_columns(trimmed, spec.not_dates, spec.strict_dates)


def prune_columns(
    df: DataFrame, spec: TableSpec, required_cols: Collection[str]
) -> DataFrame:
    """Drop columns that cannot affect the deduplicated values of ``required_cols``.

    Every column is a tiebreaker, which prevents Spark's own column pruning. Since ties are broken
    in column order, columns after the last required one can be dropped before the shuffle.
    """
    dedup_cols = {*spec.key, spec.version}
    last_index = max(map(df.columns.index, set(required_cols) - dedup_cols), default=-1)
    return df.drop(*set(df.columns[last_index + 1 :]) - dedup_cols)


def valid_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the standardized rows that pass all rules. Rules on missing columns are skipped."""
    return standardize(raw, spec).where(all_pass(spec.narrowed_to(raw.columns).rules))


def clean(
    raw: DataFrame, spec: TableSpec, required_cols: Collection[str] = ()
) -> DataFrame:
    """Return the latest valid row per key, or the distinct valid rows if the table has no key.

    Validation runs before deduplication, so an invalid later version never replaces a valid one
    and rejected rows are not shuffled. If key columns are missing, the remaining ones are used.
    If ``required_cols`` is given, other columns may be pruned.
    """
    valid_df = valid_rows(raw, spec)
    keys = spec.narrowed_to(raw.columns).key
    if keys is None:
        return valid_df.distinct()
    if keys != spec.key:
        log.warning("Of the key %s, only the columns %s are present.", spec.key, keys)
    if not keys:
        return valid_df
    return dedup_by_key(
        prune_columns(valid_df, spec, required_cols) if required_cols else valid_df,
        keys,
        spec.version,
    )


def clean_columns(raw: DataFrame, spec: TableSpec, *columns: str) -> DataFrame:
    """Clean the table, rename its columns to snake_case and select ``columns`` by those names."""
    required_cols = [name for name in raw.columns if snake_case(name) in columns]
    return with_snake_case_names(clean(raw, spec, required_cols)).select(*columns)


def get_version_history(source: Source, table_name: TableName, *columns: str) -> Series:
    """Return each key's valid rows in time order, one per ``modified_date``, with ``columns``."""
    spec = get_table_spec(table_name.table)
    (key,) = spec.key
    history_spec = replace(
        spec, key=(key, spec.version), rules=(*spec.rules, not_null(spec.version))
    )
    key_col, version_col = map(snake_case, history_spec.key)
    raw = SkewSplit.by_key(source.read(table_name), key)
    versions = raw.transform(
        clean_columns, history_spec, key_col, version_col, *columns
    )
    return Series.per_key(versions, [version_col], key_col)
