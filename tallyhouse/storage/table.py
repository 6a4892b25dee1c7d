"""Path-based tables whose overwrites are committed only after the write succeeds."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StructType

from tallyhouse.functions.text import quoted
from tallyhouse.storage.compression import build_compressed_writer
from tallyhouse.storage.corrections import DELETED, Corrections
from tallyhouse.storage.paths import StoragePath

VERSIONS_FOLDER = "_versions"
SCHEMA_FILE = "_schema.json"

# Column metadata keys: a hidden layout column's SQL expression, and the partition column flag.
LAYOUT_ONLY = "layout_only"
PARTITIONS = "partitions"

Partitions = Mapping[str, Collection[int | str]]


def with_layout_column(df: DataFrame, name: str, sql_expr: str) -> DataFrame:
    """Add a derived column for partitioning or lookups, hidden from table readers and views."""
    return df.select("*", expr(sql_expr).alias(name, metadata={LAYOUT_ONLY: sql_expr}))


class Table:
    """A single-writer table stored as a directory of Parquet or ORC files.

    Spark's built-in overwrite deletes the old files before writing the new ones. This class stages
    new data in ``_versions/<table>`` next to the table and renames it into place once complete. A
    failed write therefore leaves the table unchanged, and a job can overwrite a table it reads
    from. Previous versions are retained in that directory and can be restored.

    If a rename fails, earlier renames are rolled back. If the writer crashes between renames,
    :meth:`read` still returns the complete new version, and the next writer finishes the commit.
    """

    def __init__(self, path: StoragePath, file_format: str = "parquet"):
        self.spark = path.spark
        self.path = path
        self.file_format = file_format
        self.versions = path.parent / VERSIONS_FOLDER / path.name
        self._pending = self.versions / "pending"

    @property
    def corrections(self) -> Corrections:
        """The merge-on-read changes not yet compacted into the table's base files."""
        return Corrections(self._home(), self.file_format)

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return (self._home() / SCHEMA_FILE).exists() or self.has_data_files()

    def has_data_files(self) -> bool:
        """Return whether the table or any partition has a data file, even a schema-only one."""
        return _contains_data(self._home())

    def stored_schema(self) -> StructType:
        """Return the schema the table was written with, including layout columns."""
        schema_file = self._home() / SCHEMA_FILE
        if schema_file.exists():
            return StructType.fromJson(json.loads(schema_file.read_text()))
        return self.spark.read.load(self.path.pattern, self.file_format).schema

    def partition_column(self) -> str | None:
        """Return the partition column, or ``None`` if the table is unpartitioned."""
        partition_cols = (
            field.name for field in self.stored_schema() if PARTITIONS in field.metadata
        )
        first_entry = next(
            (name for name in self._home().names() if not _is_hidden(name)), ""
        )
        return next(partition_cols, first_entry.rpartition("=")[0] or None)

    def read(self) -> DataFrame:
        """Read all current rows, preserving the schema and column order they were written with."""
        return _exclude_deleted(self.latest_versions())

    def read_uncorrected(self) -> DataFrame:
        """Read the base files without applying uncompacted corrections."""
        schema = self.stored_schema()
        return self._files(schema, None).select(
            *(
                quoted(field.name)
                for field in schema
                if LAYOUT_ONLY not in field.metadata
            )
        )

    def read_partitions(self, column: str, values: Collection[int | str]) -> DataFrame:
        """Read the partitions where ``column`` is in ``values``, without listing files in others.

        Assumes that no correction has moved a row between partitions.
        """
        self._require_layout(column)
        return _exclude_deleted(self.latest_versions({column: values}))

    def latest_versions(
        self,
        partitions: Partitions | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        reveal: Collection[str] = (),
    ) -> DataFrame:
        """Return the latest rows, including tombstones and the layout columns in ``reveal``.

        ``key_filter`` selects rows by key before corrections are merged, to keep the merge cheap.
        """
        schema = self.stored_schema()
        corrections = self.corrections
        output_cols = [
            f.name for f in schema if LAYOUT_ONLY not in f.metadata or f.name in reveal
        ]
        base_df = key_filter(self._files(schema, partitions))
        if not corrections.key():
            return base_df.selectExpr(*map(quoted, output_cols), f"FALSE AS {DELETED}")
        corrections_df = key_filter(
            _filter_partitions(corrections.read(schema), partitions)
        )
        query = corrections.resolving_query("{rows}", "{corrected}", output_cols)
        return self.spark.sql(query, rows=base_df, corrected=corrections_df)

    def replace(self, df: DataFrame, partition_by: str | None = None) -> int:
        """Overwrite the data and schema, and return the row count observed during the write."""
        observation = Observation()
        self._replace(df.observe(observation, count("*").alias("rows")), partition_by)
        return observation.get["rows"]

    def store(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self._replace(df, None)
        return self.read()

    def append(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows as new files, creating the table if it does not exist."""
        self.settle()
        if self.exists():
            self._require_layout(partition_by)
            self._writer(df, partition_by).mode("append").save(str(self.path))
        else:
            self._replace(df, partition_by)

    def insert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append rows with new keys, using the table's existing layout."""
        partition_by = self.partition_column()
        self.append(
            cluster_for_write(self._with_layout(df), partition_by, key_cols),
            partition_by,
        )

    def correct(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Update rows by key, or delete those flagged as deleted, without rewriting any files."""
        self.settle()
        self.corrections.add(
            cluster_for_write(self._with_layout(df), None, key_cols), key_cols
        )

    def fold_corrections(self) -> None:
        """Compact any corrections into the table, preserving its layout, so reads avoid a join."""
        if key_cols := self.corrections.key():
            partition_by = self.partition_column()
            df = cluster_for_write(
                self._with_layout(self.read()), partition_by, key_cols
            )
            self._replace(df, partition_by)

    def replace_partitions(
        self, df: DataFrame, column: str, values: Collection[int]
    ) -> None:
        """Overwrite only the partitions where ``column`` is in ``values``.

        All rows in ``df`` must belong to those partitions. Any that receives no rows is emptied.
        The table must have no uncompacted corrections, as they would supersede the new rows.
        """
        self.settle()
        if not self.exists():
            self._replace(df, column)
        elif values:
            self._require_layout(column)
            if self.corrections.key():
                raise ValueError(f"Fold the corrections of {self.path} in first.")
            self._replace_partitions(df, column, values)

    def leftovers(self) -> list[StoragePath]:
        """List old versions and orphaned staging directories, which readers no longer need."""
        return [
            f
            for f in self.versions.folders()
            if f.name.startswith(("replaced-", "draft-"))
        ]

    def settle(self) -> None:
        """Finish a pending commit whose data was fully written but whose renames were interrupted."""
        if self._pending.exists():
            _rename_with_rollback(self._swaps(self._pending))

    def _swaps(
        self, staging_path: StoragePath
    ) -> list[tuple[StoragePath, StoragePath]]:
        """Return the renames that commit ``staging_path`` once it becomes the pending directory."""
        pending_path, renames = self._pending, []
        if (staging_path / "table").exists():
            path_pairs = [(pending_path / "table", self.path)]
        else:
            names = [folder.name for folder in (staging_path / "partitions").folders()]
            path_pairs = [
                (pending_path / "partitions" / name, self.path / name) for name in names
            ]
        for source, target in path_pairs:
            if target.exists():
                renames.append((target, pending_path / "earlier" / target.name))
            renames.append((source, target))
        return [
            *renames,
            (pending_path, self.versions / f"replaced-{uuid.uuid4().hex}"),
        ]

    def _home(self) -> StoragePath:
        """Return the directory containing the current table version."""
        pending_path = self._pending / "table"
        return pending_path if pending_path.exists() else self.path

    def _files(self, schema: StructType, partitions: Partitions | None) -> DataFrame:
        def load(base_path: StoragePath, folders: list[StoragePath]) -> DataFrame:
            patterns = [folder.pattern for folder in folders]
            return self.spark.read.load(
                patterns, self.file_format, schema, basePath=str(base_path)
            )

        current_path = self._home()
        pending_path = self._pending / "partitions"
        if partitions is None and not pending_path.exists():
            return load(current_path, [current_path])
        current, pending = (
            {name for name in path.names() if "=" in name}
            for path in (current_path, pending_path)
        )
        for column, values in (partitions or {}).items():
            requested = {f"{column}={value}" for value in values}
            current, pending = current & requested, pending & requested
        df = load(
            current_path, [current_path / name for name in sorted(current - pending)]
        )
        return (
            df.unionByName(
                load(pending_path, [pending_path / name for name in pending])
            )
            if pending
            else df
        )

    def _with_layout(self, df: DataFrame) -> DataFrame:
        for field in self.stored_schema():
            if LAYOUT_ONLY in field.metadata:
                df = with_layout_column(df, field.name, field.metadata[LAYOUT_ONLY])
        return df

    def _require_layout(self, partition_by: str | None) -> None:
        """Validate the partition column, since mixed layouts make readers silently skip files."""
        if (actual := self.partition_column()) != partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {actual}, not by {partition_by}."
            )

    def _replace(self, df: DataFrame, partition_by: str | None) -> None:
        staging_path = self._new_draft()
        self._writer(df, partition_by).save(str(staging_path / "table"))
        # Data files preserve neither the partition column's position nor an empty table's schema.
        (staging_path / "table" / SCHEMA_FILE).write_text(
            _mark_partition_columns(df.schema, partition_by).json()
        )
        if self.corrections.folder.exists():
            Corrections(staging_path / "table", self.file_format).reserve(df)
        self._publish(staging_path)

    def _replace_partitions(
        self, df: DataFrame, column: str, values: Collection[int]
    ) -> None:
        staging_path = self._new_draft()
        self._writer(df, column).save(str(staging_path / "partitions"))
        written_partitions = set((staging_path / "partitions").names())
        for name in {f"{column}={value}" for value in values} - written_partitions:
            (staging_path / "partitions" / name).make_folder()
        self._publish(staging_path)

    def _new_draft(self) -> StoragePath:
        return self.versions / f"draft-{uuid.uuid4().hex}"

    def _publish(self, staging_path: StoragePath) -> None:
        self.settle()
        _rename_with_rollback(
            [(staging_path, self._pending), *self._swaps(staging_path)]
        )

    def _writer(self, df: DataFrame, partition_by: str | None) -> DataFrameWriter:
        writer = build_compressed_writer(df, self.file_format)
        return writer.partitionBy(partition_by) if partition_by else writer


class DeltaTable(Table):
    """A Delta table whose transaction log makes writes atomic. Requires the Delta Lake package."""

    def __init__(self, path: StoragePath):
        super().__init__(path, "delta")

    def exists(self) -> bool:
        return (self.path / "_delta_log").exists()

    def has_data_files(self) -> bool:
        return self.exists()

    def stored_schema(self) -> StructType:
        return self._stored().schema

    def partition_column(self) -> str | None:
        details = self.spark.sql(f"DESCRIBE DETAIL {self._sql_name()}").first()
        return next(iter(details.partitionColumns), None)

    def correct(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        merge_condition = " AND ".join(
            f"old.{name} <=> new.{name}" for name in map(quoted, key_cols)
        )
        self.spark.sql(
            f"""MERGE INTO {self._sql_name()} AS old USING {{rows}} AS new ON {merge_condition}
                WHEN MATCHED AND new.{DELETED} THEN DELETE WHEN MATCHED THEN UPDATE SET *""",
            rows=df,
        )

    def _sql_name(self) -> str:
        return f"delta.{quoted(str(self.path.absolute()))}"

    def _stored(self) -> DataFrame:
        return self.spark.read.load(str(self.path), self.file_format)

    def _files(self, schema: StructType, partitions: Partitions | None) -> DataFrame:
        return _filter_partitions(self._stored(), partitions)

    def _replace(self, df: DataFrame, partition_by: str | None) -> None:
        self._writer(df, partition_by).save(
            str(self.path), mode="overwrite", overwriteSchema=True
        )

    def _replace_partitions(
        self, df: DataFrame, column: str, values: Collection[int]
    ) -> None:
        predicate = f"{quoted(column)} IN ({', '.join(map(str, values))})"
        self._writer(df, column).save(
            str(self.path), mode="overwrite", replaceWhere=predicate
        )


def open_table(path: StoragePath, file_format: str = "parquet") -> Table:
    """Return a handle to the table at ``path``, which may not exist yet."""
    return DeltaTable(path) if file_format == "delta" else Table(path, file_format)


def cluster_for_write(
    df: DataFrame, partition_by: str | None, key_cols: Sequence[str]
) -> DataFrame:
    """Rebalance for well-sized files and sort by key so file statistics enable data skipping."""
    partition_cols = [partition_by] if partition_by else []
    return df.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, *map(quoted, key_cols)
    )


def _exclude_deleted(df: DataFrame) -> DataFrame:
    return df.where(f"NOT {DELETED}").drop(DELETED)


def _filter_partitions(df: DataFrame, partitions: Partitions | None) -> DataFrame:
    for column, values in (partitions or {}).items():
        df = df.where(col(column).isin(list(values)))
    return df


def _mark_partition_columns(schema: StructType, partition_by: str | None) -> StructType:
    marked_schema = StructType()
    for field in schema:
        metadata = {
            name: value for name, value in field.metadata.items() if name != PARTITIONS
        }
        if field.name == partition_by:
            metadata[PARTITIONS] = True
        marked_schema.add(field.name, field.dataType, field.nullable, metadata)
    return marked_schema


def _rename_with_rollback(renames: Sequence[tuple[StoragePath, StoragePath]]) -> None:
    """Apply renames in order. On failure, roll back in reverse, stopping if a rollback step fails."""
    for index, (source, target) in enumerate(renames):
        try:
            source.move_to(target)
        except BaseException:
            for original_path, renamed_path in reversed(renames[:index]):
                renamed_path.move_to(original_path)
            raise


def _contains_data(folder: StoragePath) -> bool:
    visible_names = (name for name in folder.names() if not _is_hidden(name))
    return any(
        "=" not in name or _contains_data(folder / name) for name in visible_names
    )


def _is_hidden(name: str) -> bool:
    return name.startswith((".", "_"))
