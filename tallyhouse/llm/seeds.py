"""Find seeds for passage deduplication: word n-grams that a document shares with an earlier one."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, octet_length, struct, xxhash64
from xxhash import xxh3_64_digest

from tallyhouse.llm.hashing import RollingHashes
from tallyhouse.llm.packs import (
    PACK_SCHEMA,
    mark_group_starts,
    mix_hash,
    pack_records,
    unpack_records,
)
from tallyhouse.llm.tasks import iter_chunks, iter_rows
from tallyhouse.operators.combine import lookup_join
from tallyhouse.storage.scratch import Materializer

SEED_DTYPE = np.dtype(
    [
        *[("doc_id", "<i8"), ("start", "<i4"), ("seed", "<i8"), ("sequel", "<i4")],
        *[("is_long", "?"), ("is_shared", "?")],
    ]
)
TEXT_BYTES_PER_BUCKET = 16 << 20


@dataclass(frozen=True)
class PassageSettings:
    """Match thresholds and search parameters for repeated passage detection.

    A passage has at least ``min_words`` words and at least ``min_identity`` identity to its source.
    It starts and ends with an exact match, so unrelated words can't pad a shorter duplicate.

    The other settings tune the fast search, which removes most of the work from the full search.
    Seeds are minimizers: the lowest-hash n-gram of ``seed_words`` words among ``window``
    consecutive n-grams. Texts with ``seed_words + window - 1`` consecutive matching words therefore
    share a seed. A seed chain is penalized ``gap_cost`` matched words per skipped word.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 6
    window: int = 10
    gap_cost: float = 0.05

    def __post_init__(self) -> None:
        if self.long_seed_words < self.min_chain_words:
            raise ValueError("min_words must leave room for a window and two seeds.")
        if not 0 < self.min_identity <= 1:
            raise ValueError("min_identity must be above 0 and at most 1.")

    @property
    def tolerance(self) -> float:
        """Maximum edits per word, plus an epsilon for rounding error."""
        return 1 - self.min_identity + 1e-9

    @cached_property
    def anchor_words(self) -> int:
        """Longest exact match, in words, guaranteed in a passage regardless of edit positions."""
        lengths = range(self.min_words, 2 * self.min_words + 1)
        return min(length // (int(self.tolerance * length) + 1) for length in lengths)

    @property
    def core_words(self) -> int:
        """Length above which a passage always contains a shorter valid passage.

        Such a passage has enough exact matches of ``anchor_words`` that one is ``min_words`` from
        both ends. Splitting there leaves at least one part with identity no lower than the whole.
        """
        return int(2 * self.min_words / (1 - self.anchor_words * self.tolerance))

    @property
    def long_seed_words(self) -> int:
        """Number of words guaranteed to remain in a passage from the start of its first seed."""
        return self.min_words - self.window + 1

    @property
    def min_chain_words(self) -> int:
        """Minimum number of matched words for a chain to be aligned."""
        return 2 * self.seed_words


def hash_words(text: bytes) -> np.ndarray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    digests = b"".join(map(xxh3_64_digest, text.lower().split()))
    return np.frombuffer(digests, ">u8").astype("<u4")


def hash_texts(texts: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``bytes`` and ``words`` (from ``hash_words``) per text."""

    @arrow_udf("binary")
    def hash_words_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_words(text.as_py()).tobytes() for text in texts], pa.binary()
        )

    return texts.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        octet_length("text").alias("bytes"),
        hash_words_udf("text").alias("words"),
    )


def iter_long_texts(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, ...]]]:
    """Yield chunks of ids and word hashes for texts with at least ``min_words`` words."""
    hashed = (
        (doc_id, np.frombuffer(word_hashes, "<u4"))
        for doc_id, word_hashes in iter_rows(batches)
    )
    for rows in iter_chunks(
        (row for row in hashed if len(row[1]) >= min_words), lambda row: row[1].nbytes
    ):
        ids, word_hashes = zip(*rows)
        yield np.array(ids, np.int64), word_hashes


def find_shared_seeds(
    texts: DataFrame,
    text_bytes: int,
    settings: PassageSettings,
    materialize: Materializer,
) -> DataFrame:
    """Find seeds shared by multiple documents, with their first occurrence and ``length``.

    A common phrase usually first occurs in an unrelated document. Each seed is therefore also
    joined at a second, longer length, which finds the first document that contains the passage.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    buckets = max(text_bytes // TEXT_BYTES_PER_BUCKET, parallelism)
    shared_seeds = (
        texts.select("doc_id", "words")
        .mapInArrow(partial(_generate_seeds, settings, buckets), PACK_SCHEMA)
        .repartitionById(buckets, "bucket")
        .mapInArrow(
            _filter_shared_seeds, "doc_id long, start int, seed long, sequel int"
        )
    )
    stack_expr = (
        f"stack(2, seed, {settings.seed_words}, long_seed, {settings.long_seed_words})"
    )
    occurrences = (
        materialize(shared_seeds)
        .withColumn(
            "long_seed", expr("IF(sequel IS NULL, NULL, xxhash64(seed, sequel))")
        )
        .selectExpr("doc_id", "start", f"{stack_expr} AS (hash, length)")
        .where("hash IS NOT NULL")
    )
    matches = with_first_occurrence(occurrences)
    return matches.where(f"source_id < doc_id OR length = {settings.long_seed_words}")


def with_first_occurrence(occurrences: DataFrame) -> DataFrame:
    """Join each ``hash`` found in multiple documents to its lowest (``doc_id``, ``start``).

    Adds these as ``source_id`` and ``source_start``. n occurrences give n - 1 rows, not all pairs.
    """
    first_occurrences = (
        occurrences.groupBy("hash")
        .agg(
            F.min(struct("doc_id", "start")).alias("first"),
            F.max("doc_id").alias("last_id"),
        )
        .where("first.doc_id < last_id")
        .selectExpr("hash", "first.doc_id AS source_id", "first.start AS source_start")
    )
    joined = lookup_join(occurrences, first_occurrences, "hash", how="inner").drop(
        "hash"
    )
    return joined.where("source_id < doc_id OR source_start < start")


def _generate_seeds(
    settings: PassageSettings, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Generate seeds and partition them into buckets by hash.

    If a seed is shared within a chunk, one occurrence carries the ``is_shared`` flag to its hash
    bucket. The rest are partitioned by document id to avoid skew from very common seeds.
    """
    for ids, word_hashes in iter_long_texts(batches, settings.min_words):
        seeds = _compute_minimizers(ids, word_hashes, settings)
        representatives = _mark_shared(seeds)
        partition_keys = np.where(seeds["is_shared"], seeds["doc_id"], seeds["seed"])
        partition_keys[representatives] = seeds["seed"][representatives]
        yield pack_records(seeds, mix_hash(partition_keys) % buckets)


def _filter_shared_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter a bucket to the seeds that occur in multiple documents."""
    if len(seeds := unpack_records(batches, SEED_DTYPE).copy()):
        _mark_shared(seeds)
        columns = {
            name: pa.array(seeds[name].copy()) for name in ("doc_id", "start", "seed")
        }
        columns["sequel"] = pa.array(seeds["sequel"].copy(), mask=~seeds["is_long"])
        yield pa.record_batch(columns).filter(seeds["is_shared"].copy())


def _mark_shared(seeds: np.ndarray) -> np.ndarray:
    """Flag all occurrences of known shared seeds in place; return one index per distinct seed."""
    order = np.argsort(seeds["seed"])
    ids = seeds["doc_id"][order]
    is_new_seed = mark_group_starts(seeds["seed"][order])
    is_shared = seeds["is_shared"][order] | (mark_group_starts(ids) & ~is_new_seed)
    group_starts = np.flatnonzero(is_new_seed)
    seeds["is_shared"][order] = np.logical_or.reduceat(is_shared, group_starts)[
        is_new_seed.cumsum() - 1
    ]
    return order[group_starts]


def _compute_minimizers(
    ids: np.ndarray, word_hashes: tuple[np.ndarray, ...], settings: PassageSettings
) -> np.ndarray:
    """Compute minimizer seeds for a chunk of documents in one pass over their word hashes."""
    lengths = np.array([len(hashes) for hashes in word_hashes])
    ends = lengths.cumsum()
    rolling_hashes = RollingHashes(np.concatenate(word_hashes))
    hashes = rolling_hashes.everywhere(settings.seed_words)
    min_offsets = _sliding_window_argmin(hashes, settings.window)
    windows = np.arange(len(min_offsets))
    in_bounds = (
        windows + settings.window + settings.seed_words - 1
        <= ends.repeat(lengths)[windows]
    )
    positions = (windows + min_offsets)[in_bounds]
    positions = positions[np.diff(positions, prepend=-1) > 0]

    doc_indices = np.searchsorted(ends, positions, side="right")
    starts = positions - (ends - lengths)[doc_indices]
    span_lengths = np.minimum(ends[doc_indices] - positions, settings.long_seed_words)
    long_hashes = rolling_hashes.at(positions, span_lengths)
    # Repetitive text yields runs of the same seed. Keeping both ends and a few samples is enough.
    is_run_boundary = (np.diff(long_hashes) != 0) | (np.diff(doc_indices) > 0)
    is_sample_point = np.diff(starts // (settings.long_seed_words // 2)) > 0
    keep_mask = np.append(True, is_run_boundary | is_sample_point) | np.append(
        is_run_boundary, True
    )
    seeds = np.zeros(len(positions), SEED_DTYPE)
    seeds["doc_id"], seeds["start"] = ids[doc_indices], starts
    seeds["seed"], seeds["sequel"] = (
        hashes[positions].view(np.int64),
        mix_hash(long_hashes) >> 32,
    )
    seeds["is_long"] = span_lengths == settings.long_seed_words
    return seeds[keep_mask]


def _sliding_window_argmin(values: np.ndarray, window: int) -> np.ndarray:
    """Return the offset of each window's first minimum, computed by doubling the window width."""
    offsets = np.zeros(len(values), np.min_scalar_type(window))
    width = 1
    while width < window:
        step = min(width, window - width)
        right_is_smaller = values[step:] < values[:-step]
        offsets = np.maximum(
            offsets[:-step], right_is_smaller * (offsets[step:] + step)
        )
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return offsets
