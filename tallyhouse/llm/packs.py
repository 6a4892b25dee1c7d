"""Compress records into one pack per bucket when they are too small and many to shuffle as rows."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard

from tallyhouse.llm.hashing import BASE
from tallyhouse.llm.tasks import iter_rows

PACK_SCHEMA = "bucket int, pack binary"


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always marked."""
    is_group_start = np.ones(len(columns[0]), bool)
    is_group_start[1:] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return is_group_start


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash each integer so that both the high and low output bits depend on all input bits."""
    values = values.astype(np.uint64) + np.uint64(BASE)
    for _ in range(2):
        values *= np.uint64(BASE)
        values ^= values >> 32
    return values


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Compress records into one pack per bucket, transposing their bytes for better compression."""
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(mark_group_starts(buckets[order]))
    record_bytes = (
        np.frombuffer(records, np.uint8)
        .reshape(-1, records.itemsize)
        .take(order, axis=0)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    packs = [
        compress(part.T.ravel()) for part in np.split(record_bytes, bucket_starts)[1:]
    ]
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_starts]].astype(np.int32),
            "pack": pa.array(packs, pa.binary()),
        }
    )


def unpack_records(batches: Iterable[pa.RecordBatch], dtype: np.dtype) -> np.ndarray:
    """Decompress all packs into a single array of records."""
    parts = (
        np.frombuffer(zstandard.decompress(pack), np.uint8)
        for _, pack in iter_rows(batches)
    )
    record_bytes = b"".join(
        part.reshape(dtype.itemsize, -1).T.ravel() for part in parts
    )
    return np.frombuffer(record_bytes, dtype)
