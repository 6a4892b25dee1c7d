"""Tests that streaming results match batch results across restarts and micro-batch replays."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery
from tallyhouse.jobs.branch_orders import ORDER_FILE_LAYOUT
from tallyhouse.sources.catalog import EVENT_LOG, ORDER_DETAIL, ORDER_HEADER
from tallyhouse.storage.lake import Lake
from tallyhouse.streaming import landing
from tests.comparison import assert_rows


def run_stream_to_completion(
    start_query: Callable[[], StreamingQuery], lake: Lake, crash: bool
) -> None:
    """Run the stream. If ``crash`` is set, delete the last commit and replay that micro-batch."""
    start_query().awaitTermination()
    if crash:
        (commits_dir,) = Path(str(lake.root)).glob("state/*/checkpoint/commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for file in (
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.*"),
            *commits_dir.glob(f"{last_batch_id}.*"),
        ):
            file.unlink()
        start_query().awaitTermination()


def test_order_files_are_ingested_exactly_once(lake, tmp_path):
    input_dir = tmp_path / "inbox"
    record = "1,7,2024-01-01,1,1,0,0,1,note\n"
    input_dir.mkdir()

    def start_query():
        return landing.start_order_file_stream(str(input_dir), lake)

    (input_dir / "a.csv").write_text(
        ",".join(ORDER_FILE_LAYOUT.columns) + "\n" + record * 2
    )
    run_stream_to_completion(start_query, lake, crash=False)
    (input_dir / "b.csv").write_text(record + "cut,off\n")
    (input_dir / "c.csv").write_text("\n")
    run_stream_to_completion(start_query, lake, crash=True)
    assert_rows(landing.build_landing_report(lake), [("a.csv", 2, 0), ("b.csv", 1, 1)])
