"""End-to-end refresh: source to bronze, silver, gold and views."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.jobs.bronze import TargetTypes, load_bronze
from tallyhouse.jobs.gold import GOLD_TABLES, load_gold
from tallyhouse.jobs.run_report import report_frame
from tallyhouse.jobs.serving import publish_views, view_totals
from tallyhouse.jobs.settings import STRICT_SETTINGS, load_settings
from tallyhouse.jobs.silver import load_silver
from tallyhouse.plans.model import current_time
from tallyhouse.plans.specs import SILVER_SCHEMAS, TABLE_SPECS, TableSpec
from tallyhouse.sources.catalog import SALES_SCHEMA, Source
from tallyhouse.sources.extracts import open_source
from tallyhouse.storage.lake import Lake
from tallyhouse.storage.paths import StoragePath

log = logging.getLogger(__name__)

OUTPUT_SCHEMA = "layer string, schema_name string, table_name string, row_count long"


class RefreshOutput(NamedTuple):
    """A table or view produced by a refresh."""

    layer: str
    schema_name: str
    table_name: str
    row_count: int


def refresh(
    source: Source,
    lake: Lake,
    *,
    run_id: str | None = None,
    run_time: datetime | None = None,
    target_types: TargetTypes | None = None,
    silver_schemas: Collection[str] = SILVER_SCHEMAS,
    specs: Mapping[str, TableSpec] = TABLE_SPECS,
    gold_tables: Collection[str] = GOLD_TABLES,
    database: str | None = None,
) -> list[RefreshOutput]:
    """Rebuild the lake from ``source`` and publish its views, in ``database`` if one is given.

    The bronze load casts columns to their ``target_types``. The silver load cleans the tables in
    ``silver_schemas`` using the keys and validation rules in ``specs``.

    Each stage reads the previous stage's stored output, and a failure stops downstream stages.
    Rerunning is always safe. Passing the ``run_id`` of an interrupted run resumes it, skipping
    the layers and gold tables it already completed.
    """
    run_time = run_time or current_time()

    def run_bronze() -> list[RefreshOutput]:
        return [
            RefreshOutput(
                "bronze", stats.schema_name, stats.table_name, stats.row_count
            )
            for stats in load_bronze(source, lake.bronze, target_types)
        ]

    def run_silver() -> list[RefreshOutput]:
        return [
            RefreshOutput(
                "silver", stats.schema_name, stats.table_name, stats.silver_rows
            )
            for stats in load_silver(
                lake.bronze, lake.silver, silver_schemas, specs, run_time
            )
        ]

    def run_gold() -> list[RefreshOutput]:
        checkpoint_dir = (
            lake.state("refresh") / run_id / "gold_tables" if run_id else None
        )
        return [
            RefreshOutput("gold", SALES_SCHEMA, stats.table_name, stats.rows_written)
            for stats in load_gold(lake, gold_tables, run_time, checkpoint_dir)
        ]

    outputs = []
    for layer, stage in {
        "bronze": run_bronze,
        "silver": run_silver,
        "gold": run_gold,
    }.items():
        outputs += (
            _run_once(stage, lake.state("refresh") / run_id / layer)
            if run_id
            else stage()
        )
    views = publish_views(lake.gold, database)
    return outputs + [
        RefreshOutput("view", SALES_SCHEMA, name, count) for name, count, _ in views
    ]


def _run_once(
    stage: Callable[[], list[RefreshOutput]], checkpoint: StoragePath
) -> list[RefreshOutput]:
    if checkpoint.exists():
        log.info("skipping %s, which this run has already finished", checkpoint.name)
        return [RefreshOutput(*output) for output in json.loads(checkpoint.read_text())]
    outputs = stage()
    checkpoint.publish_text(json.dumps(outputs))
    return outputs


def full_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run a full refresh and report the row count of every output table and view."""
    outputs = refresh(open_source(spark, data_dir), Lake(spark, root))
    return report_frame(spark, outputs, OUTPUT_SCHEMA)


def configured_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    settings: Mapping[str, Any] = STRICT_SETTINGS,
) -> DataFrame:
    """Run a full refresh with custom settings and report row counts and net totals."""
    outputs = refresh(
        open_source(spark, data_dir), Lake(spark, root), **load_settings(settings)
    )
    join_condition = expr("layer IN ('gold', 'view') AND table_name = view_name")
    report_df = report_frame(spark, outputs, OUTPUT_SCHEMA)
    return report_df.join(view_totals(spark, GOLD_TABLES), join_condition, "left").drop(
        "view_name"
    )
