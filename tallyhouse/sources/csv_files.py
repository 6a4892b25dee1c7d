"""Strict parsing of CSV files with one record per line.

Spark's CSV reader silently repairs malformed quoting. Landing jobs must quarantine those lines
instead, so the files are read as text and validated against the CSV grammar.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    url_decode,
    when,
)

from tallyhouse.storage.paths import StoragePath

# Matches a quoted field with doubled inner quotes, or an unquoted field. Possessive quantifiers
# never backtrack, so matching takes linear time and long fields cannot overflow the stack.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def read_lines(folder: StoragePath, streaming: bool = False) -> DataFrame:
    """Recursively read the files under ``folder`` into ``source_file`` and ``line`` columns.

    A large file may be delivered as part files in a folder named ``source_file=<name>``.
    """
    reader = folder.spark.readStream if streaming else folder.spark.read
    lines = reader.schema("value string").text(folder.pattern, recursiveFileLookup=True)
    path = _percent_decode(col("_metadata.file_path"))
    partition_value = regexp_extract(path, r"/source_file=([^/]+)/[^/]+\z", 1)
    file_name = substring_index(path, "/", -1)
    source_file = when(
        partition_value != "", _percent_decode(partition_value)
    ).otherwise(file_name)
    return lines.select(source_file.alias("source_file"), col("value").alias("line"))


@dataclass(frozen=True)
class CsvLayout:
    """The expected columns of a CSV file. Empty lines and header lines are skipped."""

    columns: tuple[str, ...]

    def well_formed(self, lines: DataFrame) -> DataFrame:
        """Parse valid records into ``source_file`` and one column per field.

        Fields are unquoted and empty fields become null. Values are otherwise unchanged.
        """
        fields = regexp_extract_all(
            concat(lit(","), "line"), lit(f",({FIELD_PATTERN})")
        )
        return (
            self._records(lines)
            .where(self._is_well_formed())
            .select("source_file", fields.alias("fields"))
            .select(
                "source_file",
                *(_parse_field(i).alias(name) for i, name in enumerate(self.columns)),
            )
        )

    def malformed(self, lines: DataFrame) -> DataFrame:
        """Return records with invalid quoting or the wrong number of fields."""
        return self._records(lines).where(~self._is_well_formed())

    def _records(self, lines: DataFrame) -> DataFrame:
        return lines.where(~col("line").isin("", ",".join(self.columns)))

    def _is_well_formed(self) -> Column:
        return col("line").rlike(
            rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(self.columns) - 1}}}\z"
        )


def _parse_field(index: int) -> Column:
    raw = f"fields[{index}]"
    unquoted = f"""replace(substring({raw}, 2, length({raw}) - 2), '""', '"')"""
    return expr(f"""nullif(IF(startswith({raw}, '"'), {unquoted}, {raw}), '')""")


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
