"""Compression settings for sales data files."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter

COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def build_compressed_writer(
    df: DataFrame, file_format: str = "parquet"
) -> DataFrameWriter:
    """Return a writer for the format. Parquet uses Zstandard unless the session sets a codec."""
    writer = df.write.format(file_format)
    session_codec = df.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", None
    )
    return (
        writer.options(**COMPRESSION_OPTIONS)
        if file_format == "parquet" and not session_codec
        else writer
    )
