"""Tests for safe table replacement, table discovery and view publishing."""

from __future__ import annotations

from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallyhouse.jobs.compaction import compact
from tallyhouse.session import map_concurrently, scratch_folder
from tallyhouse.sources.catalog import TableName
from tallyhouse.storage.lake import Lake
from tallyhouse.storage.paths import StoragePath
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import with_layout_column
from tallyhouse.storage.views import publish_view
from tests.comparison import assert_rows, list_data_files, create_df


@pytest.fixture
def table(lake):
    return lake.gold_table("numbers")


def test_republished_view_reflects_replaced_rows_and_schema(spark, table):
    table.replace(create_df(spark, "id int, old string", [(1, "a")]))
    publish_view(table)
    assert (
        table.replace(create_df(spark, "new date, id long", [(None, 2), (None, 2)]))
        == 2
    )
    view_df = spark.table(publish_view(table))
    assert view_df.dtypes == [("new", "date"), ("id", "bigint")]
    assert_rows(view_df, [(None, 2), (None, 2)])


def test_view_reflects_new_rows_without_republishing(spark, table):
    table.replace(spark.range(1))
    view_name = publish_view(table, database="reporting")
    table.replace(spark.range(5, 7))
    assert_rows(spark.newSession().table(view_name), [(5,), (6,)])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    failing_df = spark.range(100, numPartitions=4).where("assert_true(id < 99) IS NULL")
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_rows(table.read(), [(0,), (1,), (2,)])


def test_replace_can_read_from_target_table(spark, table):
    table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id * 2 AS id"))
    assert_rows(table.read(), [(0,), (2,), (4,)])


OLD_ROWS = [(1, "old"), (2, "old"), (3, "old")]
NEW_ROWS = [(1, "new"), (3, "old"), (4, "new")]
# One (overwrite mode, rename index) case for each rename in a full or partition overwrite.
RENAME_FAILURE_CASES = [
    *(("whole", index) for index in range(4)),
    *(("parts", index) for index in range(7)),
]


def replace_with_failures(spark, table, monkeypatch, how: str, should_fail) -> None:
    """Publish the old rows, then attempt an overwrite, failing renames where ``should_fail(index)``."""
    schema = "part int, value string"
    original_move_to = StoragePath.move_to
    rename_counter = count()
    table.replace(create_df(spark, schema, OLD_ROWS), "part")
    publish_view(table)

    def flaky_move_to(path, target):
        if should_fail(next(rename_counter)):
            raise OSError("interrupted")
        original_move_to(path, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(StoragePath, "move_to", flaky_move_to)
        if how == "whole":
            table.replace(create_df(spark, schema, NEW_ROWS))
        else:
            table.replace_partitions(
                create_df(spark, schema, NEW_ROWS[::2]), "part", [1, 2, 4]
            )


@pytest.mark.parametrize(("how", "failing"), RENAME_FAILURE_CASES)
def test_failed_rename_preserves_old_version_for_readers_and_views(
    spark, lake, table, monkeypatch, how, failing
):
    replace_with_failures(
        spark, table, monkeypatch, how, lambda index: index == failing
    )
    assert_rows(table.read(), OLD_ROWS)
    assert_rows(spark.table("numbers"), OLD_ROWS)
    assert lake.gold.tables() == [TableName("SalesLT", "numbers")]


@pytest.mark.parametrize(
    ("how", "last"), [case for case in RENAME_FAILURE_CASES if case[1]]
)
def test_writer_crash_between_renames_leaves_complete_new_version(
    spark, lake, table, monkeypatch, how, last
):
    replace_with_failures(spark, table, monkeypatch, how, lambda index: index >= last)
    assert_rows(table.read(), NEW_ROWS)
    assert lake.gold.tables() == [TableName("SalesLT", "numbers")]
    table.settle()
    assert_rows(spark.table("numbers"), NEW_ROWS)


def test_rejects_writes_with_mismatched_partitioning(spark, table):
    df = create_df(spark, "part int, value int", [(1, 1)])
    table.replace(df)
    with pytest.raises(ValueError, match="partitioned by None"):
        table.replace_partitions(df, "part", [1])
    table.replace(df, "part")
    with pytest.raises(ValueError, match="partitioned by part"):
        table.append(df)


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_empty_table_preserves_schema_and_can_be_published(spark, table, partition_by):
    assert (
        table.replace(create_df(spark, "part int, value string", []), partition_by) == 0
    )
    view_df = spark.table(publish_view(table))
    assert (
        table.read().dtypes == view_df.dtypes == [("part", "int"), ("value", "string")]
    )
    assert view_df.count() == 0


@pytest.mark.parametrize(
    "name", ["a b", "x`; DROP VIEW y; --", "sales.2024", "[a]*{b}", "50%é"]
)
def test_special_characters_in_table_names_are_treated_literally(spark, lake, name):
    lake.gold_table(name).replace(spark.range(1))
    assert lake.gold.tables() == [TableName("SalesLT", name)]
    assert_rows(spark.table(publish_view(lake.gold_table(name))), [(0,)])
    assert_rows(lake.gold.manifest().select("table_name"), [(name,)])


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_rejects_path_traversal_in_table_names(lake, name):
    with pytest.raises(ValueError):
        lake.gold_table(name)


def test_manifest_counts_only_current_data_files(spark, lake):
    included_table = lake.bronze.table(TableName("dbo", "Kept"))
    included_table.replace(spark.range(50, numPartitions=5))
    included_table.replace(spark.range(50, numPartitions=2))
    lake.bronze.table(TableName("Staff", "Skipped")).replace(spark.range(1))
    (lake.bronze.path / "dbo" / "Empty").make_folder()
    (lake.bronze.path / "dbo" / "notes.txt").write_text("Not a table.")
    size_bytes = sum(
        file.stat().st_size for file in list_data_files(included_table.path)
    )
    assert_rows(lake.bronze.manifest(["dbo"]), [("dbo", "Kept", 2, size_bytes)])
    assert lake.bronze.tables(["dbo", "Absent"]) == [TableName("dbo", "Kept")]


def test_orc_tables_support_views_and_manifest(spark, tmp_path):
    gold = Lake(spark, str(tmp_path), "orc").gold
    table = gold.table(TableName("SalesLT", "stripes"))
    table.replace(spark.range(2, numPartitions=1))
    assert_rows(spark.table(publish_view(table)), [(0,), (1,)])
    assert_rows(gold.manifest().select("table_name", "file_count"), [("stripes", 1)])


def test_compaction_reduces_file_count_and_preserves_rows_and_column_order(
    spark, table
):
    df = spark.range(200, numPartitions=16).selectExpr("int(id % 3) AS year", "id")
    table.replace(df)
    compact(table, "year")
    assert_rows(table.read(), [(n % 3, n) for n in range(200)])
    partition_dirs = sorted(file.parent.name for file in list_data_files(table.path))
    assert partition_dirs == ["year=0", "year=1", "year=2"]


def test_layout_column_filters_partitions_but_is_hidden_from_schema(spark, table):
    table.replace(with_layout_column(spark.range(4), "half", "int(id / 2)"), "half")
    assert table.read().columns == spark.table(publish_view(table)).columns == ["id"]
    assert_rows(table.read_partitions("half", [1, 7]), [(2,), (3,)])
    assert_rows(table.read_partitions("half", []), [])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: n * n, range(20)) == [
        n * n for n in range(20)
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 // n, range(3))
