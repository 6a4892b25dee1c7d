"""SQL views over stored tables."""

from __future__ import annotations

from tallyhouse.functions.text import quoted
from tallyhouse.storage.corrections import DELETED
from tallyhouse.storage.table import Table


def publish_view(table: Table, database: str | None = None) -> str:
    """Create or replace a view named after the table's directory, and return its quoted name.

    The view is not materialized: each query reads the files currently in the directory. It is
    persisted in ``database`` if given, and is otherwise a session-scoped temporary view. Republish
    it after the table's schema changes or its first data file is written.
    """
    spark = table.spark
    view_name = quoted(table.path.name)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        view_name = f"{quoted(database)}.{view_name}"
    view_type = "VIEW" if database else "TEMPORARY VIEW"
    spark.sql(f"CREATE OR REPLACE {view_type} {view_name} AS {_build_view_sql(table)}")
    if database:
        (table.versions / "views" / database).make_folder()
    else:
        spark.conf.set(_get_view_config_key(table), str(table.path))
    return view_name


def republish_views(table: Table) -> None:
    """Recreate the table's catalog and session views so they apply its corrections."""
    for database in (table.versions / "views").names():
        publish_view(table, database)
    if table.spark.conf.get(_get_view_config_key(table), None) == str(table.path):
        publish_view(table)


def _get_view_config_key(table: Table) -> str:
    """Return the Spark config key that stores the source path of the same-named temporary view."""
    return f"tallyhouse.views.{table.path.name}"


def _build_view_sql(table: Table) -> str:
    schema = table.read().schema
    if table.has_data_files():
        source_sql, corrections_sql = (
            f"{table.file_format}.{quoted(folder.absolute().pattern)}"
            for folder in (table.path, table.corrections.folder)
        )
        if table.corrections.key():
            latest_sql = table.corrections.resolving_query(
                source_sql, corrections_sql, schema.names
            )
            source_sql = f"({latest_sql}) WHERE NOT {DELETED}"
        return f"SELECT {', '.join(map(quoted, schema.names))} FROM {source_sql}"
    # An empty partitioned table has no data files to infer the view's schema from.
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema
    )
    return f"SELECT {', '.join(null_exprs)} WHERE FALSE"
