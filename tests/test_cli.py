"""End-to-end CLI tests, from refreshing a lake to running a report."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.definitions import get_definition
from tallyhouse.registry import JOBS
from tallyhouse.storage.lake import Lake
from tests.comparison import assert_matches_sql


def test_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert {line[0] for line in lines if line[-1].endswith(".")} == set(JOBS)


def test_refresh_compact_backfill_load_and_report(spark, sample, tmp_path, capsys):
    lake_root = str(tmp_path / "lake")
    report_path = str(tmp_path / "report")
    main(["refresh", "--extracts", sample, "--lake", lake_root, "--database", "sales"])
    assert len(capsys.readouterr().out.splitlines()) == 33

    main(["compact", "--lake", lake_root])
    assert_matches_sql(
        spark.table("sales.fact_sales"), get_definition("fact_sales"), sample
    )
    with pytest.raises(ValueError, match="partitioned by order_year"):
        main(["backfill", "--lake", lake_root, "--months", "202405"])
    main(["backfill", "--lake", lake_root])
    main(["backfill", "--lake", lake_root, "--months", "202405"])
    fact_df = spark.table("sales.fact_sales")
    assert_matches_sql(
        fact_df.drop("gold_processed_at"), get_definition("fact_sales"), sample
    )
    months_df = fact_df.select(
        "gold_processed_at", "order_year", "order_month"
    ).distinct()
    *earlier, latest = sorted(months_df.collect())
    assert latest[1:] == (2024, 5) and {row[0] < latest[0] for row in earlier} == {True}

    replay_dir = tmp_path / "resent"
    replay_dir.mkdir()
    order_lines = pq.read_table(f"{sample}/raw_order_detail.parquet")
    pq.write_table(order_lines.slice(0, 100), replay_dir / "raw_order_detail.parquet")
    main(
        [
            "load",
            "--extracts",
            str(replay_dir),
            "--lake",
            lake_root,
            "--database",
            "sales",
        ]
    )
    fact_df = spark.table("sales.fact_sales")
    assert_matches_sql(
        fact_df.drop("gold_processed_at"), get_definition("fact_sales"), sample
    )
    assert max(row.gold_processed_at for row in fact_df.collect()) == latest[0]

    main(["run", "sales_by_category", "--data", lake_root, "--output", report_path])
    assert_matches_sql(
        pq.read_table(report_path), get_definition("sales_by_category"), sample
    )


def test_stream_processes_available_files_and_stops(spark, sample, tmp_path):
    inbox = tmp_path / "inbox"
    lake_root = str(tmp_path / "lake")
    (inbox / "SalesOrderDetail").mkdir(parents=True)
    shutil.copy(f"{sample}/raw_order_detail.parquet", inbox / "SalesOrderDetail")
    main(["stream", "line_quality", "--inbox", str(inbox), "--lake", lake_root])
    counts_df = Lake(spark, lake_root).gold_table("order_line_quality").read()
    assert_matches_sql(counts_df, get_definition("order_line_quality"), sample)


def test_job_accepts_known_parameters_and_rejects_unknown(spark, sample, tmp_path):
    run_args = ["run", "top_products_by_category", "--data", sample]
    report_path = str(tmp_path / "report")
    main([*run_args, "--parameters", '{"count": 1}', "--output", report_path])
    assert set(pq.read_table(report_path)["sales_rank"].to_pylist()) == {1}
    with pytest.raises(SystemExit, match="count"):
        main([*run_args, "--parameters", '{"limit": 1}'])


def test_report_job_rejects_lake_option():
    with pytest.raises(SystemExit, match="--output"):
        main(["run", "sales_cube", "--data", "extracts", "--lake", "lake"])
