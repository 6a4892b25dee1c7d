"""Query plan tests for reading the sales fact table after an incremental load updates it."""

from __future__ import annotations

from datetime import datetime

from tallyhouse.incremental.load import apply_load
from tallyhouse.jobs.refresh import refresh
from tallyhouse.plans import summaries
from tallyhouse.sources.extracts import ExtractFolder
from tallyhouse.storage.lake import Lake
from tests.comparison import assert_rows
from tests.extracts import make_order_header, make_order_line, write_extracts


def test_summary_reads_unchanged_orders_without_a_shuffle(
    spread_out, tmp_path, monkeypatch, capsys
):
    initial_path = write_extracts(
        tmp_path / "first",
        raw_order_header=[
            make_order_header(order_id, "2024-01-01") for order_id in (1, 2)
        ],
        raw_order_detail=[
            make_order_line(1, 1),
            make_order_line(1, 2),
            make_order_line(2, 1),
        ],
    )
    updated_line = make_order_line(1, 2, quantity=5, ModifiedDate=datetime(2024, 2, 1))
    incremental_path = write_extracts(
        tmp_path / "later", raw_order_detail=[updated_line]
    )
    lake = Lake(spread_out, str(tmp_path / "lake"))
    summarize = summaries.product_summary
    refresh(
        ExtractFolder(spread_out, initial_path),
        lake,
        gold_tables=["product_sales_summary"],
    )

    def explain_and_summarize(lines_df, *args, **kwargs):
        lines_df.explain()
        return summarize(lines_df, *args, **kwargs)

    monkeypatch.setattr(summaries, "product_summary", explain_and_summarize)
    apply_load(ExtractFolder(spread_out, incremental_path), lake)
    plan_above_scan, scan, _ = capsys.readouterr().out.partition("FileScan")
    assert scan and "Exchange" not in plan_above_scan
    summary_df = spread_out.table("product_sales_summary")
    assert_rows(
        summary_df.select("units_sold", "order_count", "net_sales"), [(7, 2, 70)]
    )
