"""SimHash near-duplicate detection, joining on deletion variants of fingerprint segments.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment
differs in at most one bit. They therefore match on that segment with one bit deleted. See Zhang et
al., "HmSearch: An Efficient Hamming Distance Query Processing Algorithm" (2013).

A variant has only about 20 bits, so collisions are common among billions of fingerprints. A true
pair also matches on one of k + 1 interleaved bit stripes, so adding a stripe to the join key
eliminates most false candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.documents import doc_id, text_bytes
from tallyhouse.llm.links import (
    UnionFind,
    replicate_to_tiles,
    with_connected_components,
)
from tallyhouse.llm.steps import stored, exclude_ids
from tallyhouse.llm.tasks import limit_arrow_batch_size
from tallyhouse.operators.combine import lookup_join, get_unique_column_name

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_535

# Sampling one in this many fingerprints is enough to detect buckets that need multiple tasks.
SIZING_STRIDE = 16


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 512,
) -> DataFrame:
    """Transitively cluster documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` (the cluster's
    lowest id) for each input row. No match is missed: identical fingerprints are compared once, and
    buckets with more than ``block_rows`` distinct fingerprints are split into tiles.

    Null and blank texts have fingerprint zero and are matched normally. Rows with the same id are
    treated as one document. Rows with a null id match nothing and get a null ``component_id``.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}.")
    fingerprints = stored(
        limit_arrow_batch_size(docs).select(
            doc_id(), _fingerprint_column(shingle_words)
        )
    )
    valid_df = fingerprints.where("doc_id IS NOT NULL")
    distinct_df = stored(
        valid_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    exact_links = lookup_join(valid_df, distinct_df, "fingerprint", how="inner").select(
        "doc_id", "first_id"
    )
    avg_bucket_size = distinct_df.count() / 2 ** (
        len(_get_bit_segments(max_distance)[0]) - 1
    )
    near_links = find_near_duplicate_links(
        distinct_df, max_distance, block_rows, striped=avg_bucket_size > block_rows
    )
    return with_connected_components(
        fingerprints, "doc_id", exact_links.union(near_links)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the lowest-id document in each ``cluster_by_simhash`` cluster, with all its columns.

    If several rows share that id, keep the first ordered by text, breaking ties by the row's JSON
    representation. All rows with a null id are kept.
    """
    clusters = cluster_by_simhash(docs, shingle_words, max_distance)
    affected_ids = stored(
        clusters.groupBy("doc_id", (col("doc_id") == col("component_id")).alias("kept"))
        .count()
        .where("NOT kept OR kept AND count > 1")
    )
    retained_docs = exclude_ids(docs, affected_ids.where("NOT kept").select("doc_id"))
    duplicate_ids = affected_ids.where("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return retained_docs
    rank_col = get_unique_column_name("rank", docs)
    dedup_window = Window.partitionBy("doc_id").orderBy("text", rank_col)
    deduplicated = (
        lookup_join(retained_docs, duplicate_ids, "doc_id", how="left_semi")
        .withColumn(rank_col, to_json(struct("*").dropFields("text")))
        .withColumn(rank_col, row_number().over(dedup_window))
        .where(col(rank_col) == 1)
    )
    return lookup_join(retained_docs, duplicate_ids, "doc_id", how="left_anti").union(
        deduplicated.drop(rank_col)
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half the shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _fingerprint_column(shingle_words: int) -> Column:
    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprint_udf(text_bytes()).alias("fingerprint")


def _get_bit_segments(max_distance: int) -> list[range]:
    """Return the segments' bit ranges: at least two, so the wildcard index fits in a signature."""
    count = max(max_distance // 2 + 1, 2)
    return [
        range(FINGERPRINT_BITS * i // count, FINGERPRINT_BITS * (i + 1) // count)
        for i in range(count)
    ]


def with_signatures(
    fingerprints: DataFrame, max_distance: int, striped: bool
) -> DataFrame:
    """Explode to one signature per bit: its segment with that bit masked, then its six-bit index.

    If ``striped``, emit one row per bit and stripe, with the stripe hashed into the variant.
    """
    variants = [
        f"(shiftright(fingerprint, {bits.start}) & {2 ** len(bits) - 1 - 2**offset}L) * {FINGERPRINT_BITS}"
        f" + {bit}"
        for bits in _get_bit_segments(max_distance)
        for offset, bit in enumerate(bits)
    ]
    signatures_df = fingerprints.selectExpr(
        "*", f"explode(array({', '.join(variants)})) AS signature"
    )
    if not striped:
        return signatures_df
    num_stripes = max_distance + 1
    mask = sum(1 << bit for bit in range(0, FINGERPRINT_BITS - 1, num_stripes))
    stripes = (
        shiftrightunsigned("fingerprint", i).bitwiseAND(mask)
        for i in range(num_stripes)
    )
    keys = [xxhash64("signature", lit(i), stripe) for i, stripe in enumerate(stripes)]
    signatures = [
        shiftleft(key, 6) + col("signature") % FINGERPRINT_BITS for key in keys
    ]
    return signatures_df.withColumn("signature", explode(array(*signatures)))


def find_near_duplicate_links(
    distinct_df: DataFrame, max_distance: int, block_rows: int, striped: bool
) -> DataFrame:
    """Find enough links between distinct fingerprints to connect all pairs within ``max_distance``.

    Striping produces more signatures but smaller buckets. It does not change the clusters.
    """
    sample = distinct_df.where(pmod(F.hash("fingerprint"), lit(SIZING_STRIDE)) == 0)
    skewed_buckets = stored(
        with_signatures(sample, max_distance, striped)
        .groupBy("signature")
        .agg(ceil(F.count("*") * SIZING_STRIDE / block_rows).alias("blocks"))
        .where("blocks > 1")
    )
    # Signatures expand the table 64-fold, so file sizes are a poor basis for partitioning.
    num_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    signatures_df = with_signatures(
        distinct_df.repartition(num_partitions, "fingerprint"), max_distance, striped
    )
    with_block_counts = lookup_join(signatures_df, skewed_buckets, "signature")
    return (
        replicate_to_tiles(with_block_counts, "fingerprint", coalesce("blocks", lit(1)))
        .select("signature", "tile", "fingerprint", "first_id")
        .repartition("signature", "tile")
        .sortWithinPartitions("signature", "tile")
        .mapInArrow(
            partial(_self_join_tiles, max_distance=max_distance),
            "doc_id long, root_id long",
        )
    )


def _self_join_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join each tile of a sorted stream, buffering a batch's last tile for the next batch."""
    buffered = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        in_last_tile = (rows[:2] == rows[:2, -1:]).all(axis=0)
        buffered = rows[:, in_last_tile]
        yield _find_spanning_links(*rows[:, ~in_last_tile], max_distance)
    yield _find_spanning_links(*buffered, max_distance)


def _find_spanning_links(
    signatures: np.ndarray,
    tiles: np.ndarray,
    fingerprints: np.ndarray,
    ids: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    """Verify candidate pairs within each tile and return at most one link per row."""
    wildcards = signatures % FINGERPRINT_BITS
    is_segment_start = np.isin(
        wildcards, [bits.start for bits in _get_bit_segments(max_distance)]
    )
    union_find = UnionFind(len(ids))
    left = np.arange(len(ids))
    for offset in range(1, len(ids)):
        left = left[left + offset < len(ids)]
        right = left + offset
        left = left[
            (signatures[left] == signatures[right]) & (tiles[left] == tiles[right])
        ]
        if not left.size:
            break
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        # Identical segments match on every wildcard, so emit them only for the segment's first bit.
        should_emit = is_segment_start[left] | (diff_bits >> wildcards[left] & 1 == 1)
        matches = left[
            should_emit & (np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance)
        ]
        union_find.link(matches, matches + offset)
    is_linked = ids != ids[union_find.roots]
    return pa.record_batch(
        {"doc_id": ids[is_linked], "root_id": ids[union_find.roots[is_linked]]}
    )
