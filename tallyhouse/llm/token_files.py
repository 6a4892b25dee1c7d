"""Flat token files: concatenated token ids with a separator after each document and no index."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.steps import stored
from tallyhouse.llm.tasks import to_record_batch, iter_rows
from tallyhouse.operators.series import Series
from tallyhouse.storage.paths import StoragePath

BLOCK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "file_tokens": pa.int64(),
        "block_start": pa.int64(),
        "ends": pa.list_(pa.int64()),
    }
)

# Spark URI schemes of the filesystems for which Arrow supports range reads.
RANGE_READ_SCHEMES = ("file:", "hdfs:", "s3:", "s3a:", "s3n:", "gs:", "abfs:", "abfss:")


def write_token_files(
    encoded_df: DataFrame, output_dir: str, separator_id: int, id_bytes: int = 2
) -> None:
    """Write the packed ``ids`` of each partition, in row order, to one file in a new directory."""
    # The text writer copies bytes unchanged and appends its line separator to each row.
    separator = separator_id.to_bytes(id_bytes, "little").decode("latin-1")
    text_df = encoded_df.select(col("ids").cast("string"))
    writer = text_df.write.options(encoding="ISO-8859-1", maxRecordsPerFile=0)
    writer.text(output_dir, compression="none", lineSep=separator)


def count_tokens(
    spark: SparkSession,
    input_dir: str,
    separator_id: int,
    id_bytes: int = 2,
    block_tokens: int = 1 << 21,
    small_file_bytes: int = 4 << 20,
) -> DataFrame:
    """Find document boundaries in a directory of token files and count the tokens per document.

    Each row has the ``file``, the document's zero-based ``number`` in it, the ``start`` offset of
    its first token, and ``n_tokens`` excluding the separator. Consecutive separators delimit an
    empty document. Tokens after a file's last separator form a document with ``terminated`` set to
    false. Empty files produce no rows, and trailing bytes that don't form a whole id are ignored.

    Blocks of ``block_tokens`` tokens are scanned independently. A prefix scan then gives each block
    the number of preceding documents and the start of its first one, even if it spans many blocks.

    Spark reads files of up to ``small_file_bytes`` in full. Larger files are split across tasks
    using Arrow range reads, which support mounted disks, HDFS, S3, GCS and Azure. On any other
    filesystem Spark reads every file in full, so each must fit in a task's memory.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(input_dir)
    )
    files = files.withColumn("tokens", expr(f"length DIV {id_bytes}")).where(
        "tokens > 0"
    )
    starts = sequence(lit(0), col("tokens") - 1, lit(block_tokens))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    supports_ranges = str(StoragePath(spark, input_dir).absolute()).startswith(
        RANGE_READ_SCHEMES
    )
    use_ranges = lit(supports_ranges) & (col("length") > small_file_bytes)
    small_df = files.where(~use_ranges).select(
        "path", "tokens", starts.alias("starts"), "content"
    )
    large_df = (
        files.where(use_ranges)
        .select("path", "tokens", explode(starts).alias("start"))
        .repartition(num_partitions, "path", "start")
        .select("path", "tokens", array("start"), lit(None).cast("binary"))
    )
    scan = partial(
        _scan_blocks,
        separator_id=separator_id,
        id_bytes=id_bytes,
        block_tokens=block_tokens,
    )
    return _resolve_document_spans(
        stored(
            small_df.union(large_df).mapInArrow(scan, from_arrow_schema(BLOCK_SCHEMA))
        )
    )


def _scan_blocks(
    batches: Iterable[pa.RecordBatch],
    separator_id: int,
    id_bytes: int,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document ends as token offsets in the file, skipping blocks with none."""
    for file, file_tokens, starts, content in iter_rows(batches):
        with (
            _open_input_file(file) if content is None else pa.BufferReader(content)
        ) as stream:
            for start in starts:
                count = min(block_tokens, file_tokens - start)
                block = stream.read_at(count * id_bytes, start * id_bytes)
                ids = np.frombuffer(block, f"<u{id_bytes}", count)
                ends = start + np.flatnonzero(ids == separator_id)
                if start + count == file_tokens and ids[-1] != separator_id:
                    ends = np.append(ends, file_tokens)
                if ends.size:
                    yield to_record_batch(
                        [(file, file_tokens, start, ends)], BLOCK_SCHEMA
                    )


def to_arrow_uri(path: str) -> str:
    """Convert a Spark file path to an Arrow URI, mapping Hadoop's S3 schemes to ``s3:``."""
    return re.sub("^s3[an]:", "s3:", quote(path, safe="/:@"))


def _open_input_file(file: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(to_arrow_uri(file))
    return filesystem.open_input_file(path)


def _resolve_document_spans(blocks: DataFrame) -> DataFrame:
    scanned_df = (
        Series.arrange(blocks, ["block_start"], ["file"])
        .with_running_sum("ended", size("ends"))
        .with_previous("earlier_end", element_at("ends", -1))
        .rows()
    )
    start = coalesce(get("ends", col("place") - 1), "earlier_end", lit(-1)) + 1
    return scanned_df.select("*", posexplode("ends").alias("place", "end")).select(
        "file",
        (col("ended") - size("ends") + col("place")).alias("number"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        (col("end") < col("file_tokens")).alias("terminated"),
    )
