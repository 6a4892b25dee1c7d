"""Tests for chaining, alignment and passage removal against brute force and injected duplicates."""

from __future__ import annotations

import random
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import char_length, size

from tallyhouse.llm import queries
from tallyhouse.llm.chaining import Match, align_chain, align_exhaustively, build_chains
from tallyhouse.llm.passages import remove_repeated_passages, find_repeated_passages
from tallyhouse.llm.seeds import PassageSettings
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    create_documents_df,
    perturb_text,
    prose,
)

MATCHES = st.builds(Match, st.integers(0, 80), st.integers(0, 80), st.integers(1, 12))
LETTERS = st.text("abc", max_size=25)


def edit_distance(first, second) -> int:
    row = list(range(len(second) + 1))
    for i, item in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other in enumerate(second):
            row.append(
                min(prev_row[j] + (item != other), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def compute_gaps(earlier: Match, later: Match) -> list[int]:
    return [later[side] - earlier[side] - earlier.length for side in (0, 1)]


def find_exact_duplicate_positions(texts: dict[int, str]) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each word in a 50-gram shared with a lower-id document."""
    first_doc_by_ngram, positions = {}, set()
    for doc_id, text in sorted(texts.items()):
        words = text.encode().lower().split()
        for start in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                positions.update((doc_id, pos) for pos in range(start, start + 50))
    return positions


def find_fuzzy_duplicate_spans(
    text, source, min_words: int = 50, anchor_words: int = 4
) -> set[tuple[int, int]]:
    """Return all spans bounded by exact anchors that are at least 80% identical to a source span."""
    anchors = [
        (pos, source_pos)
        for pos in range(len(text) - anchor_words + 1)
        for source_pos in range(len(source) - anchor_words + 1)
        if text[pos : pos + anchor_words]
        == source[source_pos : source_pos + anchor_words]
    ]
    spans = set()
    for (start, source_start), (last, source_last) in product(anchors, anchors):
        words = text[start : last + anchor_words]
        source_words = source[source_start : source_last + anchor_words]
        if min(len(words), len(source_words)) >= min_words and 5 * edit_distance(
            words, source_words
        ) <= len(words):
            spans.add((start, last + anchor_words))
    return spans


def get_covered_positions(passages) -> set[tuple[int, int]]:
    return {(row.doc_id, pos) for row in passages for pos in range(row.start, row.end)}


@given(st.lists(MATCHES, min_size=1, max_size=25))
def test_first_chain_is_optimal_and_all_chains_are_ordered(matches):
    best_scores: dict[Match, float] = {}
    for match in sorted(matches):
        predecessors = [
            prev for prev in best_scores if min(compute_gaps(prev, match)) >= 0
        ]
        gains = [
            best_scores[prev] - 0.25 * sum(compute_gaps(prev, match))
            for prev in predecessors
        ]
        best_scores[match] = match.length + max([0, *gains])
    chains = list(build_chains(matches, 0.25))
    gaps = [[compute_gaps(*pair) for pair in zip(chain, chain[1:])] for chain in chains]
    assert all(min(gap) >= 0 for chain_gaps in gaps for gap in chain_gaps)
    assert sorted(match for chain in chains for match in chain) == sorted(matches)
    score = sum(match.length for match in chains[0]) - 0.25 * sum(map(sum, gaps[0]))
    assert score == max(best_scores.values())


@settings(deadline=None)
@given(st.lists(LETTERS, min_size=6, max_size=6))
def test_alignment_covers_matches_and_meets_min_identity(parts):
    anchor = "X" * 20
    text = anchor.join(parts[:3])
    source = anchor.join(parts[3:])
    chain = [
        Match(find(text, anchor), find(source, anchor), 20)
        for find in (str.find, str.rfind)
    ]
    passages = list(align_chain(text, source, chain, 0.8))
    for start, end, source_start, source_end, edits in passages:
        assert edit_distance(text[start:end], source[source_start:source_end]) <= edits
        assert 5 * edits <= end - start
    covered_positions = {
        pos for passage in passages for pos in range(passage.start, passage.end)
    }
    assert covered_positions >= {
        pos for pos, letter in enumerate(text) if letter == "X"
    }


def test_exact_duplicates_match_brute_force(spread_out):
    rng = random.Random(3)
    shared = [prose(length, 100 + length) for length in (20, 45, 50, 51, 60, 400)] + [
        "la " * 300
    ]
    texts = {doc_id: prose(rng.randint(0, 150), doc_id) for doc_id in range(150)}
    for doc_id in range(20, 150):
        passage = shared[2] if doc_id % 3 == 0 else rng.choice(shared)
        texts[
            doc_id
        ] += (
            f" before{doc_id} {passage} after{doc_id} {prose(doc_id % 7, 900 + doc_id)}"
        )
    # Earlier documents cover one passage with overlapping fragments, but none contains all of it.
    for doc_id in range(8):
        texts[
            doc_id
        ] += f" {' '.join(shared[4].split()[5 * doc_id :][:25])} {prose(50, 700 + doc_id)}"
    passages = find_repeated_passages(
        create_documents_df(spread_out, texts.items()).repartition(3)
    ).collect()
    assert get_covered_positions(passages) == find_exact_duplicate_positions(texts)


def test_finds_passage_despite_partial_matches_in_earlier_documents(spark):
    words = prose(52, 1).split()
    texts = [words[:49], words[1:50], words[2:51], words[3:], words, words]
    rows = [
        (n, " ".join([f"a{n}", *body, f"z{n}", prose(9, n + 2)]))
        for n, body in enumerate(texts)
    ]
    passages_df = find_repeated_passages(create_documents_df(spark, rows)).drop(
        "text_hash"
    )
    assert_rows(passages_df, [(5, 4, 1, 53, 1, 53, 0)])


def test_finds_near_duplicate_despite_fragments_in_earlier_documents(spread_out):
    words = prose(60, 160).split()
    texts = {
        doc_id: words[5 * doc_id :][:25] + prose(50, 700 + doc_id).split()
        for doc_id in range(8)
    }
    # Document 21 differs from document 20 by one synthetic substitution.
    texts |= {20: words, 21: [*words[:30], "changed", *words[31:]]}
    expected = {
        (doc_id, pos)
        for source_id, doc_id in combinations(texts, 2)
        for span in find_fuzzy_duplicate_spans(texts[doc_id], texts[source_id])
        for pos in range(*span)
    }
    docs_df = create_documents_df(
        spread_out, [(doc_id, " ".join(text)) for doc_id, text in texts.items()]
    )
    passages_df = find_repeated_passages(docs_df).drop("text_hash")
    assert get_covered_positions(passages_df.collect()) == expected
    assert_rows(passages_df, [(21, 20, 0, 60, 0, 60, 1)])


def test_finds_near_duplicates_regardless_of_edit_spacing(spread_out):
    # The duplicates are deliberately corrupted with synthetic words.
    rng, rows, expected = random.Random(8), [], set()
    cases = [
        (length, range(4, length - 4, step))
        for length in (54, 99)
        for step in (5, 6, 8, 10)
    ]
    cases += [
        (length, rng.sample(range(4, length - 4), length // 5))
        for length in range(50, 101)
    ]
    for doc_id, (length, edit_positions) in enumerate(
        [*cases, (2004, range(4, 2000, 5))]
    ):
        duplicate = prose(length, 300 + doc_id).split()
        source = duplicate.copy()
        for pos in edit_positions:
            source[pos] = rng.choice(
                [f"new{pos}", f"{duplicate[pos]} new{pos}", *[""] * (length > 62)]
            )
        rows += [
            (doc_id, f"a{doc_id} {' '.join(source)}"),
            (100 + doc_id, f"{' '.join(duplicate)} z{doc_id}"),
        ]
        expected |= {(100 + doc_id, pos) for pos in range(length)}
    assert (
        get_covered_positions(
            find_repeated_passages(create_documents_df(spread_out, rows)).collect()
        )
        == expected
    )


def test_exhaustive_alignment_is_valid_and_misses_no_passage():
    rng, num_matched_pairs = random.Random(4), 0
    for _ in range(150):
        text, source = (rng.choices("aab", k=rng.randint(0, 36)) for _ in range(2))
        passages = list(align_exhaustively(text, source, 12, 0.2 + 1e-9, 3, 60))
        for start, end, source_start, source_end, edits in passages:
            assert (
                min(end - start, source_end - source_start) >= 12
                and 5 * edits <= end - start
            )
            assert (
                edit_distance(text[start:end], source[source_start:source_end]) <= edits
            )
        for start, end in find_fuzzy_duplicate_spans(text, source, 12, 3):
            assert any(
                passage.start < end and start < passage.end for passage in passages
            )
        num_matched_pairs += bool(passages)
    assert num_matched_pairs > 20


def test_no_cross_document_duplicate_ngrams_remain_in_repetitive_text(spread_out):
    rng, ngram_size = random.Random(6), 14
    phrases = [rng.choices("abc", k=rng.randint(1, 9)) for _ in range(12)]
    texts = [
        [
            word
            for phrase in rng.choices(phrases, k=12)
            for word in phrase * rng.choice([1, 1, 7])
        ]
        for _ in range(400)
    ]
    docs_df = create_documents_df(spread_out, enumerate(map(" ".join, texts)))
    exact_settings = PassageSettings(
        min_words=ngram_size, min_identity=1, seed_words=2, window=5
    )
    covered_positions = get_covered_positions(
        find_repeated_passages(docs_df, exact_settings).collect()
    )
    first_doc_by_ngram = {}
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - ngram_size + 1):
            if covered_positions.isdisjoint(
                (doc_id, pos) for pos in range(start, start + ngram_size)
            ):
                assert (
                    first_doc_by_ngram.setdefault(
                        tuple(words[start : start + ngram_size]), doc_id
                    )
                    == doc_id
                )
    assert len(first_doc_by_ngram) > 100


def test_finds_all_exact_duplicates_in_sample_without_false_positives(spark, sample):
    docs_df = queries.read_table(spark, sample, "documents")
    texts = dict(docs_df.select("doc_id", "text").collect())
    passages = find_repeated_passages(docs_df).collect()
    assert (
        get_covered_positions(passages) >= find_exact_duplicate_positions(texts) > set()
    )
    for row in passages:
        words = texts[row.doc_id].encode().lower().split()[row.start : row.end]
        source_words = (
            texts[row.source_id]
            .encode()
            .lower()
            .split()[row.source_start : row.source_end]
        )
        assert row.source_id < row.doc_id and len(words) >= 50
        assert words == source_words or edit_distance(
            words, source_words
        ) <= row.edits <= 0.2 * len(words)


@pytest.mark.parametrize("bitmap_bits", [1, 1009])
def test_removal_preserves_first_occurrence_and_other_content(
    spark, monkeypatch, bitmap_bits
):
    monkeypatch.setattr("tallyhouse.llm.steps.BITMAP_BITS", bitmap_bits)
    passage = prose(200, 1)
    long_text = prose(60_000, 2)
    cases = {
        (1, f"First home. {passage} The end."): None,
        (2, f"  Ünï\t{passage.replace('a', 'A')}\n\nrest "): "  Ünï\trest ",
        (3, f"Fuzzy {perturb_text(passage, 22)} copy"): "Fuzzy copy",
        (4, passage): "",
        (4, "Another text under the same id. " + prose(300, 3)): None,
        (5, f"{long_text} {long_text}"): None,
        (6, f"Long {long_text} again"): "Long again",
        (None, passage): None,
        **dict.fromkeys(enumerate(EDGE_CASE_TEXTS, 10)),
    }
    rows = [*cases, (4, passage)]
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", char_length("text").cast("long")
    )
    result_df = remove_repeated_passages(docs_df)
    texts = [(row[0], row[1] if cases[row] is None else cases[row]) for row in rows]
    expected = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in texts
    ]
    assert_rows(result_df.select("doc_id", "text", "n_chars"), expected)
    assert_columns_untouched(docs_df, result_df)


@pytest.mark.parametrize("rows", [[], [(1, prose(80, 1))]], ids=["none", "one"])
def test_removal_is_noop_without_duplicates(spark, rows):
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), report="found"
    )
    assert_rows(
        result_df.select("doc_id", "text", size("found")), [(*row, 0) for row in rows]
    )
