"""Find and remove passages that are exact or near duplicates of text in an earlier document.

Shared seeds are chained per document pair. The words around each chain are then fetched from both
documents and aligned, so a passage is never reported based on seed matches alone.

A seed links only to the first document that contains it, which may have just part of what two
later documents share. Text that an alignment leaves uncovered around a long match is therefore
joined again on full-length n-grams, so that no exact duplicate is missed.

This fast pass finds most duplicates. The remaining spans are then compared with every earlier
document that contains both ends of a candidate passage, so that no near duplicate is missed. The
most likely sources are tried first, and words already marked for removal are not searched again,
so a group of duplicates is never expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    dense_rank,
    expr,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import anchors
from tallyhouse.llm.chaining import (
    Match,
    Passage,
    align_chain,
    align_exhaustively,
    build_chains,
    align_overhangs,
)
from tallyhouse.llm.crowds import PAIR_COLUMNS, PASSAGE_SCHEMA, search_candidate_groups
from tallyhouse.llm.documents import doc_id, text_bytes, with_updated_text
from tallyhouse.llm.hashing import RollingHashes
from tallyhouse.llm.seeds import (
    PassageSettings,
    hash_texts,
    find_shared_seeds,
    with_first_occurrence,
)
from tallyhouse.llm.steps import passing_steps, split_by_candidate_ids, stored
from tallyhouse.llm.tasks import (
    to_record_batch,
    iter_chunks,
    limit_arrow_batch_size,
    iter_rows,
)
from tallyhouse.operators.combine import lookup_join, union_all, get_unique_column_name
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.storage.scratch import Materializer

LONG = pa.int64()
EXTENT_COLUMNS = ("doc_id", "first", "last")
SOURCE_EXTENT_COLUMNS = ("source_id", "source_first", "source_last")
CHAIN_SCHEMA = pa.schema(
    {
        **dict.fromkeys(EXTENT_COLUMNS + SOURCE_EXTENT_COLUMNS, LONG),
        "matches": pa.binary(),
    }
)
EXCERPT_SCHEMA = pa.schema(
    {**dict.fromkeys(EXTENT_COLUMNS, LONG), "text_hash": LONG, "words": pa.binary()}
)
# Each row is an aligned passage or, if it has a hash, an n-gram that the alignment didn't cover.
ALIGNMENT_SCHEMA = pa.schema(
    dict.fromkeys((*PAIR_COLUMNS, *Passage._fields, "is_clipped", "hash"), LONG)
)

# Excerpt bounds are multiples of this, so duplicates of a passage reuse the same few excerpts.
PAGE_WORDS = 32

# Sources per label pair that are joined directly to its requests. The rest are searched as a group.
INITIAL_CANDIDATE_SOURCES = 4

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return the passages that each document shares with a document that has a lower id.

    Each row has the ``doc_id`` and ``text_hash`` of the later document, the passage's ``start`` and
    exclusive ``end`` word offsets, the same for its ``source_id``, and the ``edits`` between the
    two. Passages may overlap. Matching ignores ASCII case and differences in whitespace.

    Outside these passages, no ``min_words`` consecutive words occur in two documents, and no near
    duplicate of earlier text lies entirely outside them. A duplicate extends from its first run of
    ``anchor_words`` matching words, four by default, to its last. If a passage has many earlier
    occurrences, only some are listed as sources.

    Null, empty and short texts have no passages, and rows without an id are ignored. Duplicates
    within a document, or between rows that share an id, are not reported.
    """
    texts = (
        limit_arrow_batch_size(docs)
        .select(doc_id(), text_bytes())
        .where("doc_id IS NOT NULL")
    )
    with passing_steps(docs.sparkSession) as materialize:
        # Later steps need only the word hashes, which are expensive to compute.
        texts = materialize(hash_texts(texts))
        total_bytes = texts.agg(F.sum("bytes")).first()[0] or 0
        seeded_passages = _find_seeded_passages(
            texts, total_bytes, settings, materialize
        )
        anchor_ranges = anchors.anchor_stretches(
            texts, total_bytes, settings, materialize
        )
        # Passages that their excerpt may have clipped are searched again to find their true bounds.
        cut_ranges = _collect_cut_ranges(seeded_passages.where("is_clipped = 0"))
        doc_versions = lookup_join(
            texts.drop("bytes", "words").distinct(), cut_ranges, "doc_id", "text_hash"
        )
        requests = materialize(
            anchors.possible_passages(anchor_ranges, doc_versions, settings)
        )
        extent_pairs = _pair_with_clipped_sources(
            requests, seeded_passages.where("is_clipped = 1"), settings
        )
        anchored_passages = _align_extent_pairs(
            materialize(extent_pairs), texts, settings, materialize
        )

        requests = materialize(
            _get_unresolved_requests(requests, anchored_passages).drop("cuts")
        )
        sources = anchors.holders_of(requests, anchor_ranges, settings, materialize)
        initial_sources = materialize(
            top_n_per_key(
                sources, anchors.ENDS, ["source_id"], INITIAL_CANDIDATE_SOURCES, "place"
            )
        )
        anchored_passages = anchored_passages.union(
            _align_extent_pairs(
                materialize(_pair_with_candidate_sources(requests, initial_sources)),
                texts,
                settings,
                materialize,
            )
        )

        last_tried = initial_sources.where(col("place") == INITIAL_CANDIDATE_SOURCES)
        last_tried = last_tried.selectExpr(*anchors.ENDS, "source_id AS tried")
        overflow_requests = lookup_join(
            requests, last_tried, *anchors.ENDS, how="inner"
        ).where("tried < doc_id")
        requests = materialize(
            _get_unresolved_requests(overflow_requests, anchored_passages)
        )
        remaining_sources = lookup_join(
            sources, last_tried, *anchors.ENDS, how="inner"
        ).where("source_id > tried")
        remaining_sources = materialize(anchors.serving(remaining_sources, requests))
        group_passages = search_candidate_groups(
            requests, remaining_sources, texts, settings, materialize
        )
        return stored(
            union_all(
                [seeded_passages.drop("is_clipped"), anchored_passages, group_passages]
            ).distinct()
        )


def remove_repeated_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    report: str | None = None,
) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages``, keeping each in its first document.

    All rows and columns are preserved. Text outside the removed ranges is unchanged byte for byte,
    a null text stays null, and a fully duplicated text becomes blank. If ``report`` is given, a
    column of that name lists each row's passages.
    """
    passages = find_repeated_passages(docs, settings)
    affected, unaffected = split_by_candidate_ids(docs, passages)
    join_key, passages_column, deduped_column = (
        get_unique_column_name(name, docs) for name in ("key", "passages", "rest")
    )
    passages_by_text = passages.groupBy(
        xxhash64("doc_id", "text_hash").alias(join_key)
    ).agg(
        sort_array(collect_set(struct(*Passage._fields, "source_id"))).alias(
            passages_column
        )
    )

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = iter_rows(
            [pa.record_batch([texts, starts, ends], ["text", "starts", "ends"])]
        )
        return pa.array(
            [text and _remove_word_ranges(text, *spans) for text, *spans in rows],
            pa.binary(),
        )

    keyed = affected.withColumn(join_key, xxhash64(doc_id(), xxhash64(text_bytes())))
    spans = col(passages_column)
    # Stop Spark from inlining the UDF into a later filter, which would need a second Python worker.
    remove_spans_udf = remove_spans.asNondeterministic()
    deduped_text = remove_spans_udf(
        when(spans.isNotNull(), text_bytes()), spans["start"], spans["end"]
    )
    deduped = lookup_join(keyed, passages_by_text, join_key).withColumn(
        deduped_column, deduped_text.cast("string")
    )
    result = (
        with_updated_text(deduped, col(deduped_column))
        .drop(join_key, deduped_column)
        .union(unaffected.select("*", lit(None)))
    )
    if report:
        result = result.withColumn(report, coalesce(spans, array()))
    return result if report == passages_column else result.drop(passages_column)


def _find_seeded_passages(
    texts: DataFrame, total_bytes: int, settings: PassageSettings, store: Materializer
) -> DataFrame:
    """Find passages by aligning seed chains. ``is_clipped`` flags those that may be truncated."""
    seed = struct("source_id", "start", "source_start", "length")
    with passing_steps(texts.sparkSession) as materialize:
        chains = materialize(
            find_shared_seeds(texts, total_bytes, settings, materialize)
            .groupBy("doc_id")
            .agg(collect_set(seed).alias("seeds"))
            .mapInArrow(
                partial(_chain_batches, settings), from_arrow_schema(CHAIN_SCHEMA)
            )
        )
        pairs = _with_words(chains, texts, materialize)
        aligned = materialize(
            pairs.mapInArrow(
                partial(_align_batches, settings), from_arrow_schema(ALIGNMENT_SCHEMA)
            )
        )
        uncovered_ngrams = aligned.where("hash IS NOT NULL").select(
            "doc_id", "text_hash", "start", "hash"
        )
        exact_passages = _find_exact_passages(
            uncovered_ngrams, settings.min_words
        ).withColumn("is_clipped", lit(0))
        return store(
            aligned.where("hash IS NULL").drop("hash").unionByName(exact_passages)
        )


def _collect_cut_ranges(passages: DataFrame) -> DataFrame:
    return passages.groupBy("doc_id", "text_hash").agg(
        sort_array(collect_set(array("start", "end"))).alias("cuts")
    )


def _get_unresolved_requests(requests: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the requests not contained in any passage, each with its overlapping ``cuts``."""
    overlapping_cuts = (
        "coalesce(filter(cuts, cut -> cut[0] < last AND cut[1] > first), array())"
    )
    return (
        lookup_join(requests, _collect_cut_ranges(passages), "doc_id", "text_hash")
        .withColumn("cuts", expr(overlapping_cuts))
        .where("NOT exists(cuts, cut -> cut[0] <= first AND cut[1] >= last)")
    )


def _pair_with_clipped_sources(
    requests: DataFrame, clipped_passages: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Pair each span with the sources of its clipped passages, widened to their maximum extent."""
    spans = requests.groupBy("doc_id", "text_hash", "span").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    margin = ceil((col("last") - col("first")) * settings.tolerance)
    return _merge_extents(
        lookup_join(clipped_passages, spans, "doc_id", "text_hash", how="inner")
        .where("start < last AND end > first")
        .withColumn("source_first", expr("source_start - (start - first)") - margin)
        .withColumn("source_first", expr("greatest(source_first, 0)"))
        .withColumn("source_last", expr("source_end + (last - end)") + margin)
    )


def _pair_with_candidate_sources(requests: DataFrame, sources: DataFrame) -> DataFrame:
    """Pair each span with the candidate sources that contain both ends of one of its requests."""
    return _merge_extents(
        lookup_join(requests, sources, *anchors.ENDS, how="inner").where(
            anchors.IN_REACH
        )
    )


def _merge_extents(extent_pairs: DataFrame) -> DataFrame:
    """Merge extents into one pair per span and source."""
    return (
        extent_pairs.groupBy(*PAIR_COLUMNS, "span")
        .agg(
            *(F.min(name).alias(name) for name in ("first", "source_first")),
            *(F.max(name).alias(name) for name in ("last", "source_last")),
        )
        .drop("span")
    )


def _align_extent_pairs(
    extent_pairs: DataFrame,
    texts: DataFrame,
    settings: PassageSettings,
    store: Materializer,
) -> DataFrame:
    """Align materialized extent pairs and return the passages within them."""
    # Alignment is CPU-intensive per byte, so Spark would otherwise create too few partitions.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with passing_steps(texts.sparkSession) as materialize:
        pairs = _with_words(extent_pairs, texts, materialize).repartition(
            num_partitions
        )
        return store(
            pairs.mapInArrow(
                partial(_align_batches_exhaustively, settings),
                from_arrow_schema(PASSAGE_SCHEMA),
            )
        )


def _with_words(pairs: DataFrame, texts: DataFrame, store: Materializer) -> DataFrame:
    """Add the ``text_hash``, ``words`` and ``source_words`` columns to extent pairs."""
    extents = pairs.select(*EXTENT_COLUMNS).union(pairs.select(*SOURCE_EXTENT_COLUMNS))
    extents_by_doc = extents.groupBy("doc_id").agg(
        collect_set(array("first", "last")).alias("extents")
    )
    candidate_texts, _ = split_by_candidate_ids(texts, extents)
    excerpts = store(
        lookup_join(candidate_texts, extents_by_doc, "doc_id", how="inner")
        .select("doc_id", "words", "extents", "text_hash")
        .mapInArrow(_extract_excerpts, from_arrow_schema(EXCERPT_SCHEMA))
        .distinct()
    )
    source_excerpts = excerpts.drop("text_hash").toDF(
        *SOURCE_EXTENT_COLUMNS, "source_words"
    )
    join_keys = [
        name for name in (*EXTENT_COLUMNS, "text_hash") if name in pairs.columns
    ]
    pairs = lookup_join(pairs, excerpts, *join_keys, how="inner")
    return lookup_join(pairs, source_excerpts, *SOURCE_EXTENT_COLUMNS, how="inner")


def _chain_batches(
    settings: PassageSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield chains long enough to align, with their extents and extent-relative match offsets."""
    for batch in batches:
        rows = []
        for document_id, source_id, matches in _merge_seeds_by_pair(
            batch, settings.min_chain_words
        ):
            for chain in build_chains(matches, settings.gap_cost):
                if sum(match.length for match in chain) >= settings.min_chain_words:
                    head, tail = chain[0], chain[-1]
                    extent, source_extent = (
                        _page_aligned_extent(
                            head[side], tail[side] + tail.length, settings.min_words
                        )
                        for side in (0, 1)
                    )
                    relative_matches = (
                        np.array(chain) - (extent[0], source_extent[0], 0)
                    ).astype("<i4")
                    rows.append(
                        (
                            document_id,
                            *extent,
                            source_id,
                            *source_extent,
                            relative_matches.tobytes(),
                        )
                    )
        yield to_record_batch(rows, CHAIN_SCHEMA)


def _merge_seeds_by_pair(
    batch: pa.RecordBatch, min_shared_words: int
) -> Iterator[tuple[int, int, list[Match]]]:
    """Merge seeds that overlap on a diagonal, keeping pairs with at least ``min_shared_words``."""
    document_ids = batch["doc_id"].take(pc.list_parent_indices(batch["seeds"]))
    seeds = np.array(
        [
            column.to_numpy()
            for column in (document_ids, *batch["seeds"].flatten().flatten())
        ]
    )
    seeds[3] -= seeds[2]
    document_ids, source_ids, starts, shifts, lengths = seeds[
        :, np.lexsort(seeds[[2, 3, 1, 0]])
    ]
    is_new_pair = np.append(
        True,
        (document_ids[1:] != document_ids[:-1]) | (source_ids[1:] != source_ids[:-1]),
    )
    is_new_diagonal = is_new_pair | np.append(True, shifts[1:] != shifts[:-1])
    positions = starts + (is_new_diagonal.cumsum() << 32)
    max_ends = np.maximum.accumulate(positions + lengths)
    group_starts = np.flatnonzero(np.append(True, positions[1:] > max_ends[:-1]))
    lengths = np.maximum.reduceat(max_ends, group_starts) - positions[group_starts]
    matches = np.column_stack(
        [starts[group_starts], starts[group_starts] + shifts[group_starts], lengths]
    )
    bounds = np.append(np.flatnonzero(is_new_pair[group_starts]), len(group_starts))
    for pair in np.flatnonzero(
        np.add.reduceat(lengths, bounds[:-1]) >= min_shared_words
    ):
        first_seed = group_starts[bounds[pair]]
        pair_matches = matches[bounds[pair] : bounds[pair + 1]]
        yield int(document_ids[first_seed]), int(source_ids[first_seed]), list(
            map(Match._make, pair_matches.tolist())
        )


def _page_aligned_extent(start: int, end: int, margin: int) -> tuple[int, int]:
    first, last = max(start - margin, 0), end + margin
    return first - first % PAGE_WORDS, last + -last % PAGE_WORDS


def _extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_excerpts() -> Iterator[tuple]:
        for document_id, word_hashes, extents, text_hash in iter_rows(batches):
            words = np.frombuffer(word_hashes, "<u4")
            for first, last in extents:
                yield document_id, first, last, text_hash, words[first:last].tobytes()

    for rows in iter_chunks(iter_excerpts(), lambda row: len(row[-1])):
        yield to_record_batch(rows, EXCERPT_SCHEMA)


def _align_batches(
    settings: PassageSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def meets_min_length(passage: Passage) -> bool:
        lengths = passage.end - passage.start, passage.source_end - passage.source_start
        return min(lengths) >= settings.min_words

    align_args = (
        settings.min_words,
        settings.tolerance,
        settings.anchor_words,
        settings.core_words,
    )
    for batch in batches:
        rows = []
        for row in iter_rows([batch]):
            document_id, first, last, source_id, source_first, source_last, *rest = row
            matches, text_hash, *word_buffers = rest
            text, source = (np.frombuffer(buffer, "<u4") for buffer in word_buffers)
            chain, passages = np.frombuffer(matches, "<i4").reshape(-1, 3).tolist(), []
            if source_id != document_id:
                word_lists = text.tolist(), source.tolist()
                passages = list(
                    filter(
                        meets_min_length,
                        align_chain(*word_lists, chain, settings.min_identity),
                    )
                )
                passages += list(align_overhangs(*word_lists, passages, *align_args))
            pair = document_id, text_hash, source_id
            for passage in (
                passage.shifted(first, source_first) for passage in passages
            ):
                is_clipped = passage.edits > 0 and (
                    _is_near_excerpt_edge(
                        *passage[:2], first, last, len(text), settings
                    )
                    or _is_near_excerpt_edge(
                        *passage[2:4], source_first, source_last, len(source), settings
                    )
                )
                rows.append((*pair, *passage, int(is_clipped), None))
            for start, ngram_hash in _find_uncovered_ngrams(
                text, chain, passages, settings
            ):
                rows.append(
                    (*pair, first + start, None, None, None, None, None, ngram_hash)
                )
        yield to_record_batch(rows, ALIGNMENT_SCHEMA)


def _is_near_excerpt_edge(
    start: int, end: int, first: int, last: int, words: int, settings: PassageSettings
) -> bool:
    """Return whether a passage is near an excerpt boundary beyond which the text may continue."""
    margin = settings.long_seed_words
    return (first > 0 and start - first < margin) or (
        words == last - first and last - end < margin
    )


def _align_batches_exhaustively(
    settings: PassageSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    align_args = (
        settings.min_words,
        settings.tolerance,
        settings.anchor_words,
        settings.core_words,
    )
    columns = [*PAIR_COLUMNS, "first", "source_first", "words", "source_words"]
    for batch in batches:
        rows = []
        for *pair, first, source_first, words, source_words in iter_rows(
            [batch.select(columns)]
        ):
            text, source = (
                np.frombuffer(buffer, "<u4").tolist()
                for buffer in (words, source_words)
            )
            passages = align_exhaustively(text, source, *align_args)
            rows += [
                (*pair, *passage.shifted(first, source_first)) for passage in passages
            ]
        yield to_record_batch(rows, PASSAGE_SCHEMA)


def _find_uncovered_ngrams(
    words: np.ndarray,
    chain: Sequence[Match],
    passages: Sequence[Passage],
    settings: PassageSettings,
) -> Iterator[tuple[int, int]]:
    """Yield the start and hash of each possibly shared ``min_words``-gram that no passage covers.

    An n-gram can only be shared if its leading long seed is, so that seed must lie within a match.
    """
    size = settings.min_words
    seed_length = settings.long_seed_words
    is_candidate = np.zeros(max(len(words) - size + 1, 0), bool)
    is_matched = np.zeros(len(words), bool)
    for start, _, length in chain:
        if length >= seed_length:
            is_matched[start : start + length - seed_length + 1] = True
            is_candidate[
                max(start + seed_length - size, 0) : start + length - seed_length + 1
            ] = True
    for passage in passages:
        is_candidate[passage.start : passage.end - size + 1] = False
    if (starts := np.flatnonzero(is_candidate)).size:
        hashes = RollingHashes(words)
        seed_hashes = hashes.at(
            starts[:, None] + np.arange(settings.window), settings.seed_words
        )
        starts = starts[is_matched[starts + seed_hashes.argmin(axis=1)]]
        yield from zip(starts.tolist(), hashes.at(starts, size).view(np.int64).tolist())


def _find_exact_passages(ngrams: DataFrame, size: int) -> DataFrame:
    """Join n-grams to their first occurrence and merge those that are consecutive in both texts."""
    rank = dense_rank().over(
        Window.partitionBy(*PAIR_COLUMNS, "shift").orderBy("start")
    )
    return (
        with_first_occurrence(ngrams)
        .where("source_id < doc_id")
        .withColumn("shift", col("source_start") - col("start"))
        .withColumn("stretch", col("start") - rank)
        .groupBy(*PAIR_COLUMNS, "shift", "stretch")
        .agg(F.min("start").alias("start"), (F.max("start") + size).alias("end"))
        .selectExpr(
            *(*PAIR_COLUMNS, "start", "end"),
            *(
                "start + shift AS source_start",
                "end + shift AS source_end",
                "0L AS edits",
            ),
        )
    )


def _remove_word_ranges(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    """Remove word ranges and their trailing whitespace. The ranges must be sorted by start."""
    is_space = IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    segments, cursor = [], 0
    for start, end in zip(offsets[starts], offsets[ends]):
        segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return b"".join(segments) + text[cursor:]
