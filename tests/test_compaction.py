"""Tests for when table compaction requires a shuffle."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyhouse.jobs.compaction import compact
from tallyhouse.storage.lake import Lake
from tallyhouse.storage.table import Table
from tests.comparison import assert_rows, list_data_files


@pytest.mark.parametrize(
    ("years", "is_shuffled", "files"), [(3, False, 2), (20, True, 1)]
)
def test_compaction_avoids_shuffle_for_few_year_partitions(
    spark, tmp_path, monkeypatch, capsys, years, is_shuffled, files
):
    session = spark.newSession()
    original_replace = Table.replace
    table = Lake(session, str(tmp_path)).gold_table("sales")
    numbers_df = session.range(400, numPartitions=24)
    table.replace(numbers_df.selectExpr(f"nullif(int(id % {years}), 0) AS year", "id"))
    target_file_bytes = table.path.usage().bytes // 5
    session.conf.set(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", target_file_bytes
    )

    def explain_and_replace(table, df, partition_by):
        df.explain()
        return original_replace(table, df, partition_by)

    monkeypatch.setattr(Table, "replace", explain_and_replace)
    compact(table, "year")
    assert ("Exchange" in capsys.readouterr().out) == is_shuffled
    assert_rows(table.read(), [(n % years or None, n) for n in range(400)])
    assert (
        list(Counter(file.parent for file in list_data_files(table.path)).values())
        == [files] * years
    )
