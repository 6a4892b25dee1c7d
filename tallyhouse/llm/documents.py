"""Column helpers for reading and updating a documents table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import char_length, coalesce, col, lit


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def with_updated_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace ``text`` where ``new_text`` is not null, and update ``n_chars`` if present."""
    columns = {"text": coalesce(new_text, "text")}
    if "n_chars" in docs.columns:
        length = char_length(new_text).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = coalesce(length, "n_chars")
    return docs.withColumns(columns)
