"""Load a sales database into a lake, keep the lake current, and report on it."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.incremental.backfill import MonthlyFact
from tallyhouse.incremental.load import ChangedSince, apply_load
from tallyhouse.jobs.branch_orders import clean_branch_orders, land_order_files
from tallyhouse.jobs.compaction import compact_sales_fact, compact_all_corrections
from tallyhouse.jobs.erasure import find_dormant_customers, erase_customers
from tallyhouse.jobs.gold import GOLD_TABLES, OPTIONAL_TABLES
from tallyhouse.jobs.refresh import refresh
from tallyhouse.jobs.settings import load_settings
from tallyhouse.plans.specs import TABLE_SPECS
from tallyhouse.registry import JOB_GROUPS, JOBS
from tallyhouse.session import build_session
from tallyhouse.sources.catalog import (
    EVENT_LOG,
    ORDER_DETAIL,
    ORDER_HEADER,
    Source,
    TableName,
)
from tallyhouse.sources.database import Database
from tallyhouse.sources.extracts import ExtractFolder
from tallyhouse.storage.keyed import DEFAULT_RANGES, IdRanges
from tallyhouse.storage.lake import Lake
from tallyhouse.streaming import landing, orders, quality, summaries
from tallyhouse.streaming.feeds import read_feed

STREAMS = (
    "order_files",
    "event_log",
    "silver_orders",
    "sales_fact",
    "monthly_orders",
    "category_sales",
    "line_quality",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The Spark session gets its master and config from ``spark-submit``."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    arguments.command(arguments)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], requires_lake: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if requires_lake:
            subparser.add_argument(
                "--lake", required=True, help="root folder of the lake"
            )
            subparser.add_argument(
                "--format", default="parquet", choices=["parquet", "orc", "delta"]
            )
        return subparser

    subparser = add_command("refresh", refresh_lake)
    _add_source_options(subparser)
    subparser.add_argument("--run-id", help="repeat it to resume a run that stopped")
    subparser.add_argument(
        "--gold",
        nargs="+",
        default=GOLD_TABLES,
        choices=GOLD_TABLES + OPTIONAL_TABLES,
        metavar="TABLE",
        help="gold tables to build, of %(choices)s",
    )
    _add_database_option(subparser)

    subparser = add_command("load", load_changes)
    _add_source_options(subparser)
    subparser.add_argument(
        "--since", type=datetime.fromisoformat, help="skip rows modified earlier"
    )
    _add_database_option(subparser)
    _add_range_option(subparser)

    add_command("jobs", list_jobs, requires_lake=False)

    subparser = add_command("run", run_job, requires_lake=False)
    subparser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from the jobs command"
    )
    subparser.add_argument(
        "--data", required=True, help="folder of extracts, or a refreshed lake"
    )
    subparser.add_argument(
        "--lake", help="where the job stores its tables, if it has any"
    )
    subparser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    subparser.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help="""JSON, such as '{"count": 20}'""",
    )

    add_command("branch-orders", load_branch_orders).add_argument(
        "--inbox", required=True
    )
    add_command("compact", compact_fact)
    add_command("backfill", backfill_fact).add_argument(
        "--months", nargs="+", type=int, metavar="YYYYMM"
    )

    subparser = add_command("erase", erase_dormant)
    subparser.add_argument(
        "--inactive-since", required=True, type=date.fromisoformat, metavar="DAY"
    )
    subparser.add_argument(
        "--settings", type=Path, help="JSON file that the lake was refreshed with"
    )

    subparser = add_command("stream", run_stream)
    subparser.add_argument("stream", choices=STREAMS)
    subparser.add_argument(
        "--inbox", required=True, help="CSV files, or a sub-folder per table"
    )
    subparser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    _add_range_option(subparser)
    return parser


def _add_source_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--extracts", help="folder of Parquet extracts")
    source_group.add_argument("--jdbc-url", help="URL of the source database")
    parser.add_argument(
        "--jdbc-options", type=Path, help="JSON file with user, password and more"
    )
    parser.add_argument(
        "--jdbc-splits",
        type=Path,
        help="JSON file with each table's split column or conditions",
    )
    parser.add_argument(
        "--settings", type=Path, help="JSON file with types, keys and rules"
    )


def _add_database_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database", help="catalog database in which the views outlive the run"
    )


def _add_range_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--range-width",
        type=int,
        default=DEFAULT_RANGES.width,
        help="consecutive ids stored together; about as many as a day adds",
    )


def refresh_lake(arguments: Namespace) -> None:
    """Rebuild bronze, silver and gold from the source and publish the views."""
    lake = _lake(arguments)
    outputs = refresh(
        _create_source(lake.spark, arguments),
        lake,
        run_id=arguments.run_id,
        gold_tables=arguments.gold,
        database=arguments.database,
        **load_settings(_read_json_file(arguments.settings)),
    )
    for layer, schema, table, row_count in outputs:
        print(f"{layer:8}{schema + '.' + table:36}{row_count:>16,}")


def load_changes(arguments: Namespace) -> None:
    """Merge new and changed source rows into a refreshed lake and publish the views."""
    lake = _lake(arguments)
    source = _create_source(lake.spark, arguments)
    views = apply_load(
        ChangedSince(source, arguments.since) if arguments.since else source,
        lake,
        ranges=IdRanges(arguments.range_width),
        database=arguments.database,
        **load_settings(_read_json_file(arguments.settings)),
    )
    for view in views:
        print(f"{view.view_name:36}{view.row_count:>16,}")


def list_jobs(_arguments: Namespace) -> None:
    """List the jobs available to the run command."""
    for group, jobs in JOB_GROUPS.items():
        print(f"{group}:")
        for job in jobs:
            print(f"  {job.__name__:30}{job.__doc__.splitlines()[0]}")


def run_job(arguments: Namespace) -> None:
    """Run a job and either preview its result or write it in full as Parquet."""
    job = JOBS[arguments.job]
    _spark, _data_dir, *supported_parameters = inspect.signature(job).parameters
    if arguments.lake and "root" not in supported_parameters:
        raise SystemExit(
            f"{arguments.job} stores no table; use --output to keep its result."
        )
    if not set(arguments.parameters) <= set(supported_parameters):
        raise SystemExit(
            f"The parameters of {arguments.job} are {supported_parameters}."
        )
    parameters = arguments.parameters | (
        {"root": arguments.lake} if arguments.lake else {}
    )
    result_df = job(build_session(), arguments.data, **parameters)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(50, truncate=40)


def load_branch_orders(arguments: Namespace) -> None:
    """Ingest branch CSV files into bronze and write the cleaned orders to silver."""
    lake = _lake(arguments)
    landed_count = land_order_files(arguments.inbox, lake).count()
    print(
        f"{landed_count:,} records landed, {clean_branch_orders(lake).count():,} orders kept"
    )


def compact_fact(arguments: Namespace) -> None:
    """Compact the sales fact files by year and merge pending corrections into all tables."""
    lake = _lake(arguments)
    compact_sales_fact(lake.gold_table("fact_sales")).orderBy("order_year").show(50)
    compact_all_corrections(lake)


def backfill_fact(arguments: Namespace) -> None:
    """Rebuild the sales fact from bronze in monthly partitions, or backfill months once built."""
    lake = _lake(arguments)
    fact = MonthlyFact(lake.gold_table("fact_sales"))
    if arguments.months:
        fact.reprocess(lake.bronze, arguments.months)
    else:
        fact.build(lake.bronze)


def erase_dormant(arguments: Namespace) -> None:
    """Erase the personal data of inactive customers and list the old table versions to delete."""
    lake = _lake(arguments)
    specs = load_settings(_read_json_file(arguments.settings)).get("specs", TABLE_SPECS)
    for folder in erase_customers(
        lake, find_dormant_customers(lake, arguments.inactive_since), specs
    ):
        print(folder)


def run_stream(arguments: Namespace) -> None:
    """Stream files from an input directory, resuming from the last checkpoint."""
    lake = _lake(arguments)
    interval = arguments.interval
    ranges = IdRanges(arguments.range_width)

    def read_table_feed(name: TableName) -> DataFrame:
        return read_feed(lake.spark, f"{arguments.inbox}/{name.table}", name)

    match arguments.stream:
        case "order_files":
            query = landing.start_order_file_stream(arguments.inbox, lake, interval)
        case "event_log":
            query = landing.start_event_log_stream(
                read_table_feed(EVENT_LOG), lake, interval
            )
        case "silver_orders":
            query = orders.start_silver_orders(
                read_table_feed(ORDER_HEADER), lake, interval, ranges
            )
        case "sales_fact":
            feeds = read_table_feed(ORDER_HEADER), read_table_feed(ORDER_DETAIL)
            query = orders.start_sales_fact(*feeds, lake, interval, ranges)
        case "monthly_orders":
            query = summaries.start_monthly_orders_stream(
                read_table_feed(ORDER_HEADER), lake, interval, ranges
            )
        case "category_sales":
            query = summaries.start_category_sales_stream(
                read_table_feed(ORDER_DETAIL), lake, interval, ranges
            )
        case "line_quality":
            query = quality.start_line_quality_stream(
                read_table_feed(ORDER_DETAIL), lake, interval
            )
    query.awaitTermination()


def _lake(arguments: Namespace) -> Lake:
    return Lake(build_session(), arguments.lake, arguments.format)


def _create_source(spark: SparkSession, arguments: Namespace) -> Source:
    if arguments.extracts:
        return ExtractFolder(spark, arguments.extracts)
    splits = {
        TableName.parse(name): split_spec
        for name, split_spec in _read_json_file(arguments.jdbc_splits).items()
    }
    return Database(
        spark,
        arguments.jdbc_url,
        _read_json_file(arguments.jdbc_options),
        splits=splits,
    )


def _read_json_file(path: Path | None) -> dict:
    return json.loads(path.read_text()) if path else {}
