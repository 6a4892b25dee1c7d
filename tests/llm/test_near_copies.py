"""Tests for passage search in a large group of near-duplicates."""

from __future__ import annotations

import random

import pytest
from tallyhouse.llm.passages import find_repeated_passages
from tallyhouse.llm.steps import stored
from tests.llm.corpora import create_documents_df, prose


def generate_near_duplicates(
    num_docs: int, num_words: int, num_edits: int
) -> list[tuple[int, str]]:
    """Generate a document and near-duplicates, each with ``num_edits`` synthetic substitutions."""
    rng = random.Random(num_docs)
    rows = [(0, prose(num_words, 1))]
    for doc_id in range(1, num_docs):
        words = rows[0][1].split()
        for pos in rng.sample(range(4, num_words - 4), num_edits):
            words[pos] = f"new{doc_id}x{pos}"
        rows.append((doc_id, " ".join(words)))
    return rows


def test_finds_all_near_duplicates_in_large_group_at_min_length_and_identity(spark):
    passages = find_repeated_passages(
        create_documents_df(spark, generate_near_duplicates(80, 50, 10))
    ).collect()
    covered_positions = {
        (row.doc_id, pos) for row in passages for pos in range(row.start, row.end)
    }
    assert covered_positions == {
        (doc_id, pos) for doc_id in range(1, 80) for pos in range(50)
    }
