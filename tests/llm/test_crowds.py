"""Tests for passage search across many documents that share a header and footer."""

from __future__ import annotations

import random
import uuid

import pytest

from tallyhouse.llm import passages
from tallyhouse.llm.chaining import align_exhaustively
from tallyhouse.llm.crowds import CandidateGroup, CandidateGroupMember
from tallyhouse.llm.seeds import PassageSettings, hash_words
from tallyhouse.storage import scratch
from tests.comparison import assert_rows
from tests.llm.corpora import create_documents_df, prose


@pytest.mark.parametrize("block_words", [300, 1 << 20])
def test_finds_near_duplicate_in_large_group_without_all_pairs_comparison(
    spread_out, monkeypatch, tmp_path, block_words
):
    # The documents are synthetic. The near-duplicate body shares no 4-gram with the original.
    bodies = [[f"w{doc_id}x{pos}" for pos in range(31)] for doc_id in range(40)]
    bodies.append(
        [f"new{pos}" if pos % 3 == 0 else word for pos, word in enumerate(bodies[30])]
    )
    rows = [
        (n, " ".join([prose(14, 1), *body, prose(14, 2)]))
        for n, body in enumerate(bodies)
    ]
    original_with_words = passages._with_words
    pair_counts = []

    def with_words_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_with_words(pairs_df, *args)

    monkeypatch.setattr(passages, "_with_words", with_words_spy)
    monkeypatch.setattr("tallyhouse.llm.crowds.BLOCK_WORDS", block_words)
    monkeypatch.setattr(
        scratch, "scratch_folder", lambda *_: str(tmp_path / uuid.uuid4().hex)
    )
    passages_df = passages.find_repeated_passages(create_documents_df(spread_out, rows))
    assert_rows(passages_df.drop("text_hash"), [(40, 30, 0, 59, 0, 59, 11)])
    assert max(pair_counts) <= 4 * len(rows)
    assert len(list(tmp_path.iterdir())) == 1


def test_candidate_group_index_matches_exhaustive_alignment():
    rng = random.Random(5)
    settings = PassageSettings(min_words=15, seed_words=2, window=5)
    match_params = (
        settings.min_words,
        settings.tolerance,
        settings.anchor_words,
        settings.core_words,
    )
    texts = [
        hash_words(" ".join(rng.choices("aaaabbcd", k=30)).encode()) for _ in range(40)
    ]
    members = [
        CandidateGroupMember(0, 0, n, 0, 0, 30, [], words.tobytes())
        for n, words in enumerate(texts)
    ]
    group = CandidateGroup(members, settings)
    num_matched_docs = 0
    for doc_id, words in enumerate(texts):
        expected = {
            pos
            for source in texts[:doc_id]
            for passage in align_exhaustively(
                words.tolist(), source.tolist(), *match_params
            )
            for pos in range(passage.start, passage.end)
        }
        actual = group.passages(members[doc_id])
        assert {pos for row in actual for pos in range(*row[3:5])} == expected
        num_matched_docs += bool(expected)
    assert num_matched_docs > 5
