"""Search every document that contains both ends of a candidate passage, with no cap on group size.

Pages with the same header and footer form one such candidate group (the ``crowd`` column). Its
requests and source documents are co-located in one task, or one task per block for very large
groups, so pairs are never materialized as rows. An inverted index over the sources' words selects
those that could extend the existing cuts, and only those are aligned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.anchors import ENDS
from tallyhouse.llm.chaining import Passage, align_exhaustively
from tallyhouse.llm.hashing import RollingHashes
from tallyhouse.llm.packs import mark_group_starts, mix_hash
from tallyhouse.llm.seeds import PassageSettings
from tallyhouse.llm.steps import split_by_candidate_ids
from tallyhouse.llm.tasks import to_record_batch, iter_chunks, iter_rows
from tallyhouse.operators.combine import lookup_join
from tallyhouse.storage.scratch import Materializer

PAIR_COLUMNS = ("doc_id", "text_hash", "source_id")
PASSAGE_SCHEMA = pa.schema(dict.fromkeys((*PAIR_COLUMNS, *Passage._fields), pa.int64()))

# A group's sources are indexed in blocks of about this many words. Requests are replicated to each.
BLOCK_WORDS = 1 << 20
PROBE_BATCH_SIZE = 1 << 16
PASSAGE_BATCH_SIZE = 10_000


class CandidateGroupMember(NamedTuple):
    """A search request with its overlapping ``cuts``, or a source document with null ``cuts``."""

    crowd: int
    block: int
    doc_id: int
    text_hash: int | None
    first: int
    last: int
    cuts: list[list[int]] | None
    words: bytes


def search_candidate_groups(
    requests: DataFrame,
    sources: DataFrame,
    texts: DataFrame,
    settings: PassageSettings,
    materialize: Materializer,
) -> DataFrame:
    """Return passages that match a source and cover words outside a request's existing ``cuts``.

    Near-duplicates share many label pairs. Label pairs with the same lowest source id are
    therefore merged into one group, within which two texts are compared only once.
    """
    groups = materialize(sources.groupBy(*ENDS).agg(F.min("source_id").alias("crowd")))
    source_spans = materialize(
        lookup_join(sources, groups, *ENDS, how="inner")
        .groupBy("crowd", "source_id")
        .agg(F.min("source_first").alias("first"), F.max("source_last").alias("last"))
    )
    block_counts = source_spans.groupBy("crowd").agg(
        expr(f"sum(last - first) DIV {BLOCK_WORDS} + 1 AS blocks")
    )
    request_spans = (
        lookup_join(requests, groups, *ENDS, how="inner")
        .where("crowd < doc_id")
        .groupBy("crowd", "doc_id", "text_hash", "span")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            array_distinct(flatten(collect_set("cuts"))).alias("cuts"),
        )
    )
    request_members = (
        lookup_join(request_spans, block_counts, "crowd", how="inner")
        .withColumn("block", expr("explode(sequence(0, blocks - 1))"))
        .select(*CandidateGroupMember._fields[:-1])
    )
    source_members = lookup_join(
        source_spans, block_counts, "crowd", how="inner"
    ).selectExpr(
        "crowd",
        "pmod(xxhash64(source_id), blocks)",
        "source_id",
        "NULL",
        "first",
        "last",
        "NULL",
    )
    members = materialize(request_members.union(source_members))
    members_by_doc = members.groupBy("doc_id").agg(
        collect_list(struct("*")).alias("members")
    )
    candidate_texts, _ = split_by_candidate_ids(texts, members)
    # The search is CPU-heavy for its input size, so Spark would otherwise use too few partitions.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        lookup_join(candidate_texts, members_by_doc, "doc_id", how="inner")
        .withColumnRenamed("text_hash", "own")
        .selectExpr(
            "words", "filter(members, m -> coalesce(m.text_hash, own) = own) AS members"
        )
        .mapInArrow(_with_words, StructType([*members.schema]).add("words", "binary"))
        .repartition(num_partitions, "crowd", "block")
        .sortWithinPartitions(
            "crowd", "block", col("cuts").isNotNull(), "doc_id", "words"
        )
        .mapInArrow(partial(_search, settings), from_arrow_schema(PASSAGE_SCHEMA))
    )


def _with_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_excerpts(
        batch: pa.RecordBatch, members: pa.RecordBatch
    ) -> Iterator[bytes]:
        columns = (
            pc.list_parent_indices(batch["members"]),
            members["first"],
            members["last"],
        )
        spans = zip(*(column.to_numpy().tolist() for column in columns))
        for row, row_spans in groupby(spans, lambda span: span[0]):
            words = np.frombuffer(batch["words"][row].as_py(), "<u4")
            yield from (words[first:last].tobytes() for _, first, last in row_spans)

    for batch in batches:
        members, offset = (
            pa.RecordBatch.from_struct_array(batch["members"].flatten()),
            0,
        )
        for chunk in iter_chunks(iter_excerpts(batch, members), len):
            yield members.slice(offset, len(chunk)).append_column(
                "words", pa.array(chunk, pa.binary())
            )
            offset += len(chunk)


def _search(
    settings: PassageSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_passages() -> Iterator[tuple]:
        for _, members in groupby(
            map(CandidateGroupMember._make, iter_rows(batches)),
            lambda member: member[:2],
        ):
            group = None
            for is_source, subgroup in groupby(
                members, lambda member: member.cuts is None
            ):
                if is_source:
                    group = CandidateGroup(list(subgroup), settings)
                elif group:
                    for request in subgroup:
                        yield from group.passages(request)

    for rows in iter_chunks(iter_passages(), lambda _: 1, PASSAGE_BATCH_SIZE):
        yield to_record_batch(rows, PASSAGE_SCHEMA)


class InvertedIndex:
    """Maps each 32-bit hash to the indices of the sources that contain it."""

    def __init__(self, hashes: np.ndarray, source_indices: np.ndarray):
        keys = np.sort(hashes.astype(np.int64) << 31 | source_indices)
        self._keys = np.append(keys[mark_group_starts(keys)], np.iinfo(np.int64).max)

    def count(self, hashes: np.ndarray, source_range: range) -> np.ndarray:
        """Return the document frequency of each hash within ``source_range``."""
        starts, ends = self._bounds(hashes, source_range)
        return ends - starts

    def with_any(self, hashes: np.ndarray, source_range: range) -> np.ndarray:
        """Return the sorted indices of sources in ``source_range`` containing any of the hashes."""
        postings = [
            self._keys[slice(*bounds)]
            for bounds in zip(*self._bounds(np.unique(hashes), source_range))
        ]
        return np.unique(np.concatenate([self._keys[:0], *postings]) & (1 << 31) - 1)

    def table(self, hashes: np.ndarray, source_indices: np.ndarray) -> np.ndarray:
        """Return a boolean membership matrix with one row per source and one column per hash."""
        distinct, inverse = np.unique(hashes, return_inverse=True)
        keys = distinct.astype(np.int64)[:, None] << 31 | source_indices
        return (self._keys[self._keys.searchsorted(keys)] == keys).T[:, inverse]

    def _bounds(self, hashes: np.ndarray, source_range: range) -> np.ndarray:
        keys = hashes.astype(np.int64) << 31
        return self._keys.searchsorted(
            [keys | source_range.start, keys | source_range.stop]
        )


class CandidateGroup:
    """Source documents that share a label pair, sorted by id and indexed by word and n-gram."""

    def __init__(
        self, sources: Sequence[CandidateGroupMember], settings: PassageSettings
    ):
        self._holders, self._settings = sources, settings
        self._ids = np.array([source.doc_id for source in sources])
        words = np.frombuffer(b"".join(source.words for source in sources), "<u4")
        source_indices = np.arange(len(sources)).repeat(
            [len(source.words) // 4 for source in sources]
        )
        # An n-gram that spans two sources is harmless: it only adds a false-positive candidate.
        ngrams = self._runs_of(words)
        self._words = InvertedIndex(words, source_indices)
        self._runs = InvertedIndex(ngrams, source_indices[: len(ngrams)])

    def passages(self, request: CandidateGroupMember) -> Iterator[tuple]:
        """Yield ``PASSAGE_SCHEMA`` rows that each cover at least one previously uncovered word."""
        settings = self._settings
        words = np.frombuffer(request.words, "<u4")
        params = (
            settings.min_words,
            settings.tolerance,
            settings.anchor_words,
            settings.core_words,
        )
        is_uncovered = np.ones(len(words), bool)
        for start, end in request.cuts:
            is_uncovered[max(start - request.first, 0) : end - request.first] = False
        source_range = range(self._ids.searchsorted(request.doc_id))
        candidates = self._candidates(words, is_uncovered, source_range)
        while (idx := next(candidates, None)) is not None:
            source = self._holders[idx]
            source_words = np.frombuffer(source.words, "<u4")
            for passage in align_exhaustively(
                words.tolist(), source_words.tolist(), *params
            ):
                if is_uncovered[passage.start : passage.end].any():
                    is_uncovered[passage.start : passage.end] = False
                    candidates = self._candidates(
                        words, is_uncovered, source_range[idx + 1 :]
                    )
                    shifted = passage.shifted(request.first, source.first)
                    yield request.doc_id, request.text_hash, source.doc_id, *shifted

    def _candidates(
        self, words: np.ndarray, is_uncovered: np.ndarray, source_range: range
    ) -> Iterator[int]:
        """Yield indices of sources sharing enough words and n-grams to cover an uncovered word.

        A source that lacks all of the rarest words cannot match, so only sources containing one
        are probed (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
        """
        ngram_size = self._settings.anchor_words
        if not (
            source_range
            and is_uncovered.any()
            and len(words) >= self._settings.min_words
        ):
            return
        ngrams = self._runs_of(words)
        doc_freqs = self._words.count(words, source_range)
        is_rare = (
            doc_freqs < 1 << np.arange(len(source_range).bit_length() + 1)[:, None]
        )
        may_match_without = self._may_match(
            is_rare, self._runs.count(ngrams, source_range) > 0, is_uncovered
        )
        source_indices = self._words.with_any(
            words[is_rare[may_match_without[:-1].sum()]], source_range
        )
        batch_size = PROBE_BATCH_SIZE // len(words) + 1
        for offset in range(0, len(source_indices), batch_size):
            batch = source_indices[offset : offset + batch_size]
            has_ngram = self._runs.table(ngrams, batch)
            is_candidate = self._may_match(
                ~self._words.table(words, batch), has_ngram, is_uncovered
            )
            if is_candidate.any():
                has_ngram = has_ngram[is_candidate]
                yield from batch[is_candidate][
                    self._may_match(~has_ngram / ngram_size, has_ngram, is_uncovered)
                ].tolist()

    def _may_match(
        self, min_edits: np.ndarray, has_ngram: np.ndarray, is_uncovered: np.ndarray
    ) -> np.ndarray:
        """Return a mask of rows that allow a passage with an uncovered word and both ends anchored.

        ``min_edits`` is a lower bound on the edits each position adds to a passage that spans it.
        """
        ngram_size = self._settings.anchor_words
        starts = np.arange(has_ngram.shape[-1])
        min_edits = min_edits[:, : len(starts)]
        scores = self._settings.tolerance * starts - (
            min_edits.cumsum(axis=1) - min_edits
        )
        end_scores = np.where(
            has_ngram, scores + self._settings.tolerance * ngram_size, -np.inf
        )
        best_end_scores = np.maximum.accumulate(end_scores[:, ::-1], axis=1)[:, ::-1]
        uncovered = np.append(np.flatnonzero(is_uncovered), len(is_uncovered))
        ends = np.maximum(
            starts + self._settings.min_words,
            uncovered[uncovered.searchsorted(starts)] + 1,
        )
        ends = ends[ends <= len(is_uncovered)]
        within_tolerance = (
            best_end_scores[:, ends - ngram_size] >= scores[:, : len(ends)]
        )
        return (within_tolerance & has_ngram[..., : len(ends)]).any(axis=1)

    def _runs_of(self, words: np.ndarray) -> np.ndarray:
        return (
            mix_hash(RollingHashes(words).everywhere(self._settings.anchor_words)) >> 32
        )
