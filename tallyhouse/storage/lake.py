"""Data lake directory layout: ``<root>/<layer>/<schema>/<table>``."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, split

from tallyhouse.session import scratch_folder
from tallyhouse.sources.catalog import SALES_SCHEMA, TableName
from tallyhouse.storage.paths import StoragePath
from tallyhouse.storage.table import VERSIONS_FOLDER, Table, open_table


class Layer:
    """The tables in one lake layer. Also serves as a source for the next stage."""

    def __init__(self, path: StoragePath, file_format: str = "parquet"):
        self.spark = path.spark
        self.path = path
        self.file_format = file_format

    def table(self, name: TableName) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return open_table(self.path / name.schema / name.table, self.file_format)

    def tables(self, schemas: Collection[str] | None = None) -> list[TableName]:
        """List the existing tables in the given schemas, or in all schemas by default."""
        if schemas is None:
            schemas = [folder.name for folder in self.path.folders()]
        # After an interrupted overwrite, a table may exist only in the versions directory.
        names = {
            TableName(schema, folder.name)
            for schema in schemas
            for parent in (self.path / schema, self.path / schema / VERSIONS_FOLDER)
            for folder in parent.folders()
            if folder.name != VERSIONS_FOLDER
        }
        return [name for name in sorted(names) if self.table(name).exists()]

    def read(self, name: TableName) -> DataFrame:
        """Read a table using its stored schema."""
        return self.table(name).read()

    def size(self) -> int:
        """Return the total size of all tables in bytes, excluding previous versions."""
        return sum(self.table(name).path.usage().bytes for name in self.tables())

    def manifest(self, schemas: Collection[str] | None = None) -> DataFrame:
        """Return each table's data file count and total size, using only the file listing."""
        files_df = list_data_files(self.path, self.file_format).where(
            "size(folders) >= 2"
        )
        if schemas is not None:
            files_df = files_df.where(col("folders")[0].isin(list(schemas)))
        return (
            files_df.selectExpr(
                "folders[0] AS schema_name", "folders[1] AS table_name", "length"
            )
            .groupBy("schema_name", "table_name")
            .agg(count("*").alias("file_count"), F.sum("length").alias("total_bytes"))
        )


class Lake:
    """A data lake with bronze, silver, gold and quarantine layers under one root.

    If ``root`` is omitted, the lake uses a new directory in the session's shared scratch space.
    ``file_format`` applies to silver and gold; raw data is always stored as Parquet.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, file_format: str = "parquet"
    ):
        self.spark = spark
        self.root = StoragePath(spark, root or scratch_folder(spark, "lake"))
        self.is_scratch = not root
        self.bronze = Layer(self.root / "bronze")
        self.silver = Layer(self.root / "silver", file_format)
        self.gold = Layer(self.root / "gold", file_format)
        self.quarantine = Layer(self.root / "quarantine")

    def gold_table(self, name: str) -> Table:
        """Return a handle to a table in the gold star schema."""
        return self.gold.table(TableName(SALES_SCHEMA, name))

    def state(self, job_name: str) -> StoragePath:
        """Return the directory where a job persists its state between runs."""
        return self.root / "state" / job_name

    def discard(self, folder: StoragePath) -> None:
        """Delete a directory. Restricted to scratch lakes, which contain only this run's files."""
        if not (self.is_scratch and str(folder).startswith(f"{self.root}/")):
            raise ValueError(f"{folder} was not made by this run in a lake of its own.")
        folder.remove()


def list_data_files(folder: StoragePath, file_format: str = "parquet") -> DataFrame:
    """Return one row per data file under ``folder``, with its parent ``folders`` and ``length``.

    No files are opened. Marker files, checksums and hidden directories are excluded.
    """
    extension = "orc" if file_format == "orc" else "parquet"
    files_df = folder.spark.read.load(
        folder.pattern,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=f"*.{extension}",
    )
    path_parts = split("path", "/")
    base_depth = len(str(folder.absolute()).split("/"))
    return files_df.select(
        F.slice(path_parts, base_depth + 1, F.size(path_parts) - base_depth - 1).alias(
            "folders"
        ),
        "length",
    )
