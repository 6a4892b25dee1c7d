"""Merge-on-read upserts and deletes, stored alongside a table's files until its next rewrite."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.functions.text import quoted
from tallyhouse.storage.compression import build_compressed_writer
from tallyhouse.storage.paths import StoragePath

DELETED, NUMBER = "_deleted", "_correction"


class Corrections:
    """An append-only log of numbered batches. Each row supersedes earlier rows with its key."""

    def __init__(self, table_folder: StoragePath, file_format: str):
        self.folder = table_folder / "_corrections" / "rows"
        self._key_file = self.folder.parent / "key.json"
        self._file_format = file_format

    def key(self) -> list[str]:
        """Return the key columns, or an empty list if there are no corrections."""
        return json.loads(self._key_file.read_text()) if self._key_file.exists() else []

    def add(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append a batch with one row per key. A partially written batch is still valid."""
        self._append(df)
        if not self._key_file.exists():
            self._key_file.publish_text(json.dumps(list(key_columns)))

    def reserve(self, template_df: DataFrame) -> None:
        """Create the folder with an empty batch, so that views referencing it stay valid."""
        self._append(template_df.limit(0).withColumn(DELETED, lit(False)))

    def read(self, table_schema: StructType) -> DataFrame:
        """Read all correction batches."""
        schema = (
            StructType([*table_schema]).add(DELETED, "boolean").add(NUMBER, "integer")
        )
        return self.folder.spark.read.load(
            self.folder.pattern, self._file_format, schema
        )

    def resolving_query(
        self, base_relation: str, corrections_relation: str, columns: Sequence[str]
    ) -> str:
        """Build SQL that selects the latest row per key across both relations, with a delete flag."""
        key_columns = list(map(quoted, self.key()))
        select_list = ", ".join(map(quoted, columns))
        join_condition = " AND ".join(
            f"stored.{name} <=> corrected.{name}" for name in key_columns
        )
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY {NUMBER} DESC)"
        return f"""
            SELECT {select_list}, FALSE AS {DELETED}
            FROM {base_relation} AS stored LEFT ANTI JOIN {corrections_relation} AS corrected ON {join_condition}
            UNION ALL
            SELECT {select_list}, {DELETED}
            FROM (SELECT *, {row_number_sql} AS _age FROM {corrections_relation}) WHERE _age = 1"""

    def _append(self, df: DataFrame) -> None:
        # The folder is append-only, so its file count is a monotonically increasing batch number.
        batch_df = df.withColumn(NUMBER, lit(self.folder.usage().files))
        build_compressed_writer(batch_df, self._file_format).save(
            str(self.folder), mode="append"
        )
