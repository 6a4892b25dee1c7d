"""Tests that a restarted refresh avoids redundant work."""

from __future__ import annotations

import re

import pytest
from tallyhouse.jobs.refresh import refresh
from tallyhouse.plans.model import GoldModel
from tallyhouse.sources.extracts import ExtractFolder
from tallyhouse.storage.lake import Lake
from tallyhouse.storage.table import Table

SUMMARY_TABLE = "product_sales_summary"


@pytest.fixture(scope="module")
def restarted(spark, awkward, tmp_path_factory) -> tuple[Lake, list[str]]:
    """Fail a refresh at the summary write, resume it, and return the lake and attempted writes."""
    lake = Lake(spark.newSession(), str(tmp_path_factory.mktemp("restarted")))
    source = ExtractFolder(lake.spark, awkward)
    original_replace = Table.replace
    attempted_writes = []

    def fail_first_summary_write(table, df):
        attempted_writes.append(table.path.name)
        if (
            table.path.name == SUMMARY_TABLE
            and attempted_writes.count(SUMMARY_TABLE) == 1
        ):
            raise OSError("interrupted")
        return original_replace(table, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "replace", fail_first_summary_write)
        with pytest.raises(OSError, match="interrupted"):
            refresh(source, lake, run_id="night", gold_tables=[SUMMARY_TABLE])
        refresh(source, lake, run_id="night", gold_tables=[SUMMARY_TABLE])
    return lake, attempted_writes


def test_stored_amounts_are_not_shuffled_by_order(restarted, capsys):
    GoldModel(restarted[0]).product_sales_summary.explain()
    order_aggregates = re.findall(
        r"Aggregate\(keys=\[[^]]*sales_order_id.*", capsys.readouterr().out
    )
    assert order_aggregates and not any(
        "sum(" in aggregate for aggregate in order_aggregates
    )
