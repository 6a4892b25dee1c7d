"""Chain exact matches between two word sequences and align the chains into fuzzy-matched passages.

The chaining follows Abouelhoda and Ohlebusch, "Chaining Algorithms for Multiple Genome Comparison"
(2005), and the alignment Zhang et al., "A Greedy Algorithm for Aligning DNA Sequences" (2000).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import compress, repeat
from operator import add
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.hashing import RollingHashes

# Maximum number of edits between two consecutive matches in a chain.
MAX_GAP_EDITS = 10

# Stop extending an alignment once its score drops this many edits below the best so far.
X_DROP_EDITS = 3

# Number of word histogram buckets, used for a cheap lower bound on the edit distance of two ranges.
DISTINCT_WORD_THRESHOLD = 15

# Trying to extend a match costs about as much as comparing this many word pairs in a DP table.
WORD_PAIRS_PER_MATCH = 200


class Match(NamedTuple):
    """An exact match of consecutive words between a text and its source."""

    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    """A text span aligned to a source span, with its edit count. End offsets are exclusive."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    def shifted(self, words: int, source_words: int) -> Passage:
        """Return a copy with the given word offsets added to its text and source positions."""
        return Passage._make(
            map(add, self, (words, words, source_words, source_words, 0))
        )


class PrefixMaxTree:
    """A Fenwick tree for prefix maxima over ``size`` entries, initialized to ``min_value``."""

    def __init__(self, size: int, min_value: tuple):
        self._nodes = [min_value] * (size + 1)

    def raise_to(self, index: int, value: tuple) -> None:
        """Set the entry at ``index`` to the maximum of its current value and ``value``."""
        node = index + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], value)
            node += node & -node

    def of_first(self, count: int) -> tuple:
        """Return the maximum of the first ``count`` entries."""
        best = self._nodes[0]
        while count:
            best = max(best, self._nodes[count])
            count &= count - 1
        return best


def build_chains(matches: Sequence[Match], gap_cost: float) -> Iterator[list[Match]]:
    """Group matches into collinear chains and yield them, highest score first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text.
    A sweep line over the text inserts each match into a Fenwick tree, keyed by its source end, once
    it has passed the match. Finding a match's best predecessor then takes one prefix query.
    """
    if len(matches) == 1:
        yield list(matches)
        return
    source_ends = sorted({match.source_start + match.length for match in matches})
    tree = PrefixMaxTree(len(source_ends), (0.0, -1))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    ends = [
        (match.start + match.length, False, idx) for idx, match in enumerate(matches)
    ]
    starts = [(match.start, True, idx) for idx, match in enumerate(matches)]
    for position, is_start, idx in sorted(ends + starts):
        _, source_start, length = matches[idx]
        if is_start:
            priority, best = tree.of_first(bisect_right(source_ends, source_start))
            gain = priority - gap_cost * (position + source_start)
            scores[idx], predecessors[idx] = (
                (length + gain, best) if gain > 0 else (length, -1)
            )
        else:
            priority = scores[idx] + gap_cost * (position + source_start + length)
            tree.raise_to(
                bisect_left(source_ends, source_start + length), (priority, idx)
            )

    unassigned = set(range(len(matches)))
    for idx in sorted(unassigned, key=lambda idx: (-scores[idx], idx)):
        chain = []
        while idx in unassigned:
            unassigned.remove(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def align_chain(
    text: Sequence, source: Sequence, chain: Sequence[Match], min_identity: float
) -> Iterator[Passage]:
    """Align the gaps in a chain and extend its ends while maintaining ``min_identity``.

    Identity is one minus the edits per word of the text. The chain is split at any gap that needs
    too many edits, and matches whose words are not actually equal are skipped.
    """
    tolerance = 1 - min_identity + 1e-9
    cores: list[Passage] = []
    for start, source_start, length in chain:
        end = start + length
        source_end = source_start + length
        if end > len(text) or text[start:end] != source[source_start:source_end]:
            continue
        if cores:
            last = cores[-1]
            budget = min(
                int(tolerance * (end - last.start)) - last.edits, MAX_GAP_EDITS
            )
            gap = _bounded_edit_distance(
                text[last.end : start], source[last.source_end : source_start], budget
            )
            if gap is not None:
                cores[-1] = last._replace(
                    end=end, source_end=source_end, edits=last.edits + gap
                )
                continue
        cores.append(Passage(start, end, source_start, source_end, 0))

    covered_end = 0
    for start, end, source_start, source_end, edits in cores:
        if end > covered_end:
            left = _extend_alignment(
                text[:start][::-1], source[:source_start][::-1], tolerance
            )
            right = _extend_alignment(text[end:], source[source_end:], tolerance)
            covered_end = end + right[0]
            total = edits + left[2] + right[2]
            yield Passage(
                start - left[0],
                covered_end,
                source_start - left[1],
                source_end + right[1],
                total,
            )


def align_exhaustively(
    text: Sequence,
    source: Sequence,
    min_words: int,
    tolerance: float,
    anchor_words: int,
    stride: int,
) -> Iterator[Passage]:
    """Yield passages of at least ``min_words`` words, such that every other passage overlaps one.

    Each starts and ends with ``anchor_words`` matching words and has at most ``tolerance`` edits
    per word of the text, in any distribution. Matches are extended by up to ``stride`` words at a
    time, so any longer passage must contain a shorter one.

    The number of matches is quadratic in the length of repetitive texts. For those, first check
    whether any shared passage exists with the repeats collapsed.
    """
    params = (min_words, tolerance, anchor_words, stride)
    width = int(stride * (1 + tolerance)) + 1
    collapsed, collapsed_source = (
        _collapse_repeats(seq, width) for seq in (text, source)
    )
    has_repeats = 2 * len(collapsed) * len(collapsed_source) < len(text) * len(source)
    if not has_repeats or any(_extend_matches(collapsed, collapsed_source, *params)):
        yield from _extend_matches(text, source, *params)


def _collapse_repeats(words: Sequence, width: int) -> Sequence:
    """Drop repeated text while preserving every distinct n-gram of ``width`` words."""
    if len(words) <= width:
        return words
    _, first_indices = np.unique(
        _hash_contexts(words, width)[: len(words) - width + 1], return_index=True
    )
    window_ends = np.zeros(len(words), int)
    window_ends[first_indices] = first_indices + width
    return list(
        compress(words, np.maximum.accumulate(window_ends) > np.arange(len(words)))
    )


def _hash_contexts(words: Sequence, width: int) -> np.ndarray:
    """Hash the window of ``width`` words at each position, truncating windows at the end."""
    positions = np.arange(len(words))
    hashes = np.fromiter(map(hash, words), np.int64).view(np.uint64)
    lengths = np.minimum(len(words) - positions, width)
    return RollingHashes(hashes).at(positions, lengths) + lengths.astype(np.uint64)


def _has_approximate_match(
    text: Sequence, source: Sequence, min_words: int, tolerance: float
) -> bool:
    """Return whether a span of at least ``min_words`` matches within tolerance, ignoring anchors."""
    source_hashes = np.fromiter(map(hash, source), np.int64)
    positions = np.arange(len(source) + 1)
    # Minimum edits above the tolerance, by span length (capped at ``min_words``) and source end.
    excess = np.full((min_words + 1, len(positions)), np.inf)
    excess[0] = 0
    for word in text:
        costs = excess + 1
        np.minimum(
            costs[:, 1:],
            excess[:, :-1] + (source_hashes != hash(word)),
            out=costs[:, 1:],
        )
        costs[-2] = costs[-2:].min(axis=0)
        excess[1:] = np.minimum.accumulate(costs[:-1] - positions, axis=1) + (
            positions - tolerance
        )
        if excess[-1].min() <= 0:
            return True
    return False


def _extend_matches(
    text: Sequence,
    source: Sequence,
    min_words: int,
    tolerance: float,
    anchor_words: int,
    stride: int,
) -> Iterator[Passage]:
    buckets = {
        word: idx % DISTINCT_WORD_THRESHOLD
        for idx, word in enumerate(dict.fromkeys(source))
    }
    text_buckets, source_buckets = (
        np.array([0, *map(buckets.get, seq, repeat(DISTINCT_WORD_THRESHOLD))])
        for seq in (text, source)
    )
    missing_counts = (text_buckets == DISTINCT_WORD_THRESHOLD).cumsum()
    scores = tolerance * np.arange(len(missing_counts)) - missing_counts
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1]
    candidate_starts = set(
        np.flatnonzero(suffix_max[min_words:] >= scores[:-min_words]).tolist()
    )
    if not candidate_starts or not (
        matches := list(_find_maximal_matches(text, source, anchor_words))
    ):
        return
    # Any passage splits into segments under twice the minimum length, one of which scores no worse.
    segment_width = int(2 * min_words * (1 + tolerance))
    collapsed, collapsed_source = (
        _collapse_repeats(seq, segment_width) for seq in (text, source)
    )
    use_prefilter = len(collapsed) * len(collapsed_source) < WORD_PAIRS_PER_MATCH * len(
        matches
    )
    if use_prefilter and not _has_approximate_match(
        collapsed, collapsed_source, min_words, tolerance
    ):
        return
    ends, source_ends = np.array(
        sorted((match.end, match.source_end) for match in matches)
    ).T
    one_hot = np.eye(DISTINCT_WORD_THRESHOLD + 1, dtype=np.int32)
    counts, source_counts = (
        one_hot[seq].cumsum(axis=0, dtype=np.int32)
        for seq in (text_buckets, source_buckets)
    )
    count_diffs = counts[ends] - source_counts[source_ends]
    # A match may start within a stride and end beyond it.
    stride += max(match.end - match.start for match in matches)

    def find_extension_targets(passage: Passage) -> list[list[int]]:
        """Return [length, shift, edit budget] for each match end that passes the count filter."""
        start, end, source_start, source_end, edits_used = passage
        idx = np.arange(
            *ends.searchsorted([max(end + 1, start + min_words), end + stride])
        )
        idx = idx[source_ends[idx] >= max(source_end, source_start + min_words)]
        budgets = (tolerance * (ends[idx] - start)).astype(int) - edits_used
        lengths = ends[idx] - end
        shifts = source_ends[idx] - source_end - lengths
        unmatched = abs(
            count_diffs[idx] - (counts[end] - source_counts[source_end])
        ).sum(axis=1)
        min_edits = np.maximum(
            (unmatched + abs(shifts)) // 2,
            missing_counts[ends[idx]] - missing_counts[end],
        )
        return np.array([lengths, shifts, budgets]).T[min_edits <= budgets].tolist()

    def try_extend(passage: Passage) -> Passage | None:
        if not (targets := find_extension_targets(passage)):
            return None
        start, end, source_start, source_end, edits_used = passage
        width = max(length + shift for length, shift, _ in targets)
        rows = _distance_rows(
            text[end : end + targets[-1][0]], source[source_end:][:width]
        )
        for length, shift, budget in reversed(targets):
            (positive, negative), mask = rows[length], (1 << length + shift) - 1
            edits = (
                length + (positive & mask).bit_count() - (negative & mask).bit_count()
            )
            if edits <= budget:
                new_source_end = source_end + length + shift
                return Passage(
                    start,
                    end + length,
                    source_start,
                    new_source_end,
                    edits_used + edits,
                )
        return None

    # Cache failed extensions: other matches followed by the same words would fail too.
    context_width = int((min_words + stride) * (1 + tolerance)) + 1
    contexts, source_contexts = (
        _hash_contexts(seq, context_width).tolist() for seq in (text, source)
    )
    covered_end, failed_contexts = 0, set()
    for passage in matches:
        if passage.end > covered_end and passage.start in candidate_starts:
            context_key = contexts[passage.start], source_contexts[passage.source_start]
            if context_key in failed_contexts:
                continue
            while extended := try_extend(passage):
                passage = extended
            if passage.end - passage.start >= min_words:
                covered_end = passage.end
                yield passage
            else:
                failed_contexts.add(context_key)


def align_overhangs(
    text: Sequence,
    source: Sequence,
    passages: Sequence[Passage],
    min_words: int,
    tolerance: float,
    anchor_words: int,
    stride: int,
) -> Iterator[Passage]:
    """Run ``align_exhaustively`` where dense edits cut a passage short but shared anchors follow."""
    spans = [range(passage.start, passage.end) for passage in passages]
    for start, end, source_start, source_end, _ in passages:
        for edge, source_edge, is_end in (
            (start, source_start, False),
            (end, source_end, True),
        ):
            offset = max(edge - stride, 0)
            source_offset = max(source_edge - stride, 0)
            flanks = text[offset:edge], text[edge : edge + stride]
            source_flanks = (
                source[source_offset:source_edge],
                source[source_edge : source_edge + stride],
            )
            if set(_runs(flanks[is_end], anchor_words)).isdisjoint(
                _runs(source_flanks[is_end], anchor_words)
            ):
                continue
            for passage in align_exhaustively(
                add(*flanks),
                add(*source_flanks),
                min_words,
                tolerance,
                anchor_words,
                stride,
            ):
                passage = passage.shifted(offset, source_offset)
                if set(span := range(passage.start, passage.end)).difference(*spans):
                    spans.append(span)
                    yield passage


def _distance_rows(text: Sequence, source: Sequence) -> list[tuple[int, int]]:
    """Return the positive and negative edit distance deltas along the source for each text prefix.

    Both are bit vectors, following Myers, "A Fast Bit-Vector Algorithm for Approximate String
    Matching Based on Dynamic Programming" (1999).
    """
    word_masks: dict = {}
    for pos, word in enumerate(source):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(source)) - 1
    rows = [(full_mask, 0)]
    for word in text:
        v_pos, v_neg = rows[-1]
        equal = word_masks.get(word, 0) | v_neg
        diag_zero = (((equal & v_pos) + v_pos) ^ v_pos) | equal
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        rows.append(
            ((h_neg | ~(diag_zero | h_pos)) & full_mask, h_pos & diag_zero & full_mask)
        )
    return rows


def _runs(words: Sequence, length: int) -> Iterator[tuple]:
    return zip(*(words[offset:] for offset in range(length)))


def _find_maximal_matches(
    text: Sequence, source: Sequence, min_words: int
) -> Iterator[Passage]:
    """Yield maximal exact matches of at least ``min_words`` words, ordered by start position."""
    ngram_positions: dict[tuple, list[int]] = {}
    for pos, ngram in enumerate(_runs(source, min_words)):
        ngram_positions.setdefault(ngram, []).append(pos)
    prev_words = [None, *text]
    source_prev_words = [object(), *source]
    for start, ngram in enumerate(_runs(text, min_words)):
        for pos in ngram_positions.get(ngram, ()):
            if prev_words[start] != source_prev_words[pos]:
                end = _extend_diagonal(text, source, start, pos - start)
                yield Passage(start, end, pos, pos + end - start, 0)


def _bounded_edit_distance(
    text: Sequence, source: Sequence, max_edits: int
) -> int | None:
    """Return the edit distance, or None if it exceeds ``max_edits``."""
    if abs(len(source) - len(text)) > max_edits:
        return None
    wavefront = {0: _extend_diagonal(text, source, 0, 0)}
    for edits in range(max_edits + 1):
        if wavefront.get(len(source) - len(text)) == len(text):
            return edits
        wavefront = _advance_wavefront(text, source, wavefront)
    return None


def _extend_alignment(
    text: Sequence, source: Sequence, tolerance: float
) -> tuple[int, int, int]:
    """Return (text length, source length, edits) for the best-scoring prefix alignment."""
    wavefront = {0: _extend_diagonal(text, source, 0, 0)}
    edits = 0
    if _is_dead_end(text, source, wavefront[0], tolerance):
        return wavefront[0], wavefront[0], 0
    best_score, best_alignment = 0.0, (0, 0, 0)
    while wavefront:
        shift = max(wavefront, key=wavefront.__getitem__)
        if (score := tolerance * wavefront[shift] - edits) > best_score:
            best_score = score
            best_alignment = (wavefront[shift], wavefront[shift] + shift, edits)
        edits += 1
        cutoff = best_score - X_DROP_EDITS + edits
        next_wavefront = _advance_wavefront(text, source, wavefront)
        wavefront = {
            shift: pos
            for shift, pos in next_wavefront.items()
            if tolerance * pos >= cutoff
        }
    return best_alignment


def _is_dead_end(text: Sequence, source: Sequence, pos: int, tolerance: float) -> bool:
    """Return whether extending from ``pos`` would hit the X-drop limit before any shared word."""
    lookahead_end = pos + int(X_DROP_EDITS / max(1 - tolerance, 1e-9)) + 2
    return set(text[pos:lookahead_end]).isdisjoint(source[pos:lookahead_end])


def _advance_wavefront(
    text: Sequence, source: Sequence, wavefront: dict[int, int]
) -> dict[int, int]:
    """Return the furthest text position on each diagonal with one more edit than ``wavefront``."""
    length, source_length = len(text), len(source)
    furthest: dict[int, int] = {}
    for shift, pos in wavefront.items():
        for diagonal, next_pos in (
            (shift, pos + 1),
            (shift - 1, pos + 1),
            (shift + 1, pos),
        ):
            if (
                furthest.get(diagonal, -1) < next_pos <= length
                and next_pos + diagonal <= source_length
            ):
                furthest[diagonal] = next_pos
    for shift, pos in furthest.items():
        if (
            pos < length
            and pos + shift < source_length
            and text[pos] == source[pos + shift]
        ):
            furthest[shift] = _extend_diagonal(text, source, pos, shift)
    return furthest


def _extend_diagonal(text: Sequence, source: Sequence, pos: int, shift: int) -> int:
    end = min(len(text), len(source) - shift)
    while pos < end and text[pos] == source[pos + shift]:
        pos += 1
    return pos
