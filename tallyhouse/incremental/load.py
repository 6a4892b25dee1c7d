"""Incremental loads of new and changed source rows into every layer of a refreshed lake."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from tallyhouse.incremental.star import StarSchemaUpdater
from tallyhouse.incremental.upsert import SilverTable
from tallyhouse.jobs.bronze import TargetTypes
from tallyhouse.jobs.serving import View, publish_views
from tallyhouse.jobs.silver import clean_table
from tallyhouse.operators.compare import find_new_rows
from tallyhouse.operators.convert import convert_columns
from tallyhouse.operators.standardize import add_lineage
from tallyhouse.plans.cleaning import valid_rows
from tallyhouse.plans.model import current_time
from tallyhouse.plans.specs import (
    SILVER_SCHEMAS,
    TABLE_SPECS,
    TableSpec,
    get_table_spec,
)
from tallyhouse.session import map_concurrently
from tallyhouse.sources.catalog import Source, TableName
from tallyhouse.storage.keyed import DEFAULT_RANGES, IdRanges
from tallyhouse.storage.lake import Lake
from tallyhouse.storage.scratch import materialize_and_count
from tallyhouse.storage.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChangedSince:
    """A source filtered to rows that may have changed at or after the ``since`` watermark.

    The filter is pushed down to database sources. Rows with a null modification time may have
    changed at any point, so they are always included, and tables without that column are read in
    full. Deletes are picked up only by a full refresh.
    """

    source: Source
    since: datetime
    column: str = TableSpec.version

    def tables(self, schemas: Collection[str] | None = None) -> list[TableName]:
        """List the source tables, optionally restricted to the given schemas."""
        return self.source.tables(schemas)

    def read(self, name: TableName) -> DataFrame:
        """Read the rows modified since the watermark, plus those with no modification time."""
        df = self.source.read(name)
        modified_at = col(self.column)
        if self.column not in df.columns:
            return df
        return df.where(modified_at.isNull() | (modified_at >= self.since.isoformat()))

    def land(self, df: DataFrame, bronze_table: Table) -> None:
        """Write a batch to bronze without duplicating stored rows that lack a modification time."""
        if self.column not in df.columns:
            bronze_table.replace(df)
            return
        is_undated = col(self.column).isNull()
        new_undated_df = df.where(is_undated).exceptAll(
            bronze_table.read().where(is_undated)
        )
        bronze_table.append(df.where(~is_undated).union(new_undated_df))


def apply_load(
    source: Source,
    lake: Lake,
    *,
    ranges: IdRanges = DEFAULT_RANGES,
    run_time: datetime | None = None,
    target_types: TargetTypes | None = None,
    silver_schemas: Collection[str] = SILVER_SCHEMAS,
    specs: Mapping[str, TableSpec] = TABLE_SPECS,
    database: str | None = None,
) -> list[View]:
    """Apply the changed rows in ``source`` to the bronze, silver and gold layers.

    The result matches a full refresh of the existing and changed rows with the same settings.
    ``source`` may contain any of the lake's tables, and empty ones are skipped. Its rows land in
    bronze. Only rows that differ from the stored ones are written to silver and gold, in new files,
    and only those get this run's timestamp. After a failure, retry the same load: it is idempotent
    except in bronze, which keeps duplicates.
    """
    run_time, table_names = run_time or current_time(), source.tables()

    def read_batch(name: TableName) -> tuple[DataFrame, int]:
        """Materialize a table's changes so that every layer sees the same rows."""
        df = convert_columns(source.read(name), (target_types or {}).get(name, {}))
        table = lake.bronze.table(name)
        if not table.exists() or table.read().dtypes != df.dtypes:
            raise ValueError(
                f"The lake has no {name} with the columns of this load; refresh it."
            )
        return materialize_and_count(df)

    def ingest_batch(name: TableName) -> None:
        if isinstance(source, ChangedSince):
            source.land(batches[name], lake.bronze.table(name))
        else:
            lake.bronze.table(name).append(batches[name])
        log.info("bronze %s: load landed", name)
        if name.schema in silver_schemas:
            _update_silver(
                batches[name],
                lake,
                name,
                get_table_spec(name.table, specs),
                ranges,
                run_time,
            )

    read_results = zip(
        table_names, map_concurrently(lake.spark, read_batch, table_names)
    )
    batches = {name: df for name, (df, row_count) in read_results if row_count}
    updater = StarSchemaUpdater(lake, ranges, run_time)
    updater.expect(batches)
    map_concurrently(lake.spark, ingest_batch, batches)
    updater.run()
    return publish_views(lake.gold, database)


def _update_silver(
    raw_df: DataFrame,
    lake: Lake,
    name: TableName,
    spec: TableSpec,
    ranges: IdRanges,
    run_time: datetime,
) -> None:
    spec = spec.narrowed_to(raw_df.columns)
    table = lake.silver.table(name)
    valid_df = valid_rows(raw_df, spec)
    if spec.key is None:
        new_df, row_count = materialize_and_count(find_new_rows(valid_df, table.read()))
        if row_count:
            table.append(add_lineage(new_df, *name, run_time))
    elif spec.key and isinstance(valid_df.schema[spec.key[0]].dataType, IntegralType):
        SilverTable(lake, name, ranges, spec).merge(valid_df, run_time=run_time)
    else:
        log.warning(
            "silver %s has no integer id to merge by, and is cleaned again", name
        )
        clean_table(lake.bronze.read(name), lake.silver, name, spec, run_time)
