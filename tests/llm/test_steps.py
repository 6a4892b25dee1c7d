"""Tests for filtering documents by ID without shuffling the non-candidate rows."""

from __future__ import annotations

import pytest

from tallyhouse.llm.steps import BITMAP_BITS, split_by_candidate_ids, exclude_ids
from tests.comparison import assert_rows, create_df
from tests.llm.corpora import assert_columns_untouched, create_documents_df

LISTED_IDS = [0, 63, 64, 127, -1, 5 << 33, 2**63 - 1, -(2**63)]
UNLISTED_IDS = [1, 31, 32, 62, 65, 128, -2, 6 << 33, None]


def create_documents_with_ids(spark, ids):
    return create_documents_df(spark, [(doc_id, "text") for doc_id in ids])


def id_rows(ids) -> list[tuple]:
    return [(doc_id,) for doc_id in ids]


def test_candidates_are_listed_ids_and_bitmap_collisions_only(spread_out):
    candidate_ids = [*LISTED_IDS, 63, 63 + BITMAP_BITS]
    docs_df = create_documents_with_ids(spread_out, candidate_ids + UNLISTED_IDS)
    listed_ids_df = create_df(
        spread_out, "doc_id long", id_rows([*LISTED_IDS, *LISTED_IDS, None])
    )
    for split_df, expected_ids in zip(
        split_by_candidate_ids(docs_df, listed_ids_df), (candidate_ids, UNLISTED_IDS)
    ):
        assert_rows(split_df.select("doc_id"), id_rows(expected_ids))
        assert_columns_untouched(docs_df, split_df)


def test_empty_id_list_yields_no_candidates(spark):
    candidates_df, remaining_df = split_by_candidate_ids(
        create_documents_with_ids(spark, UNLISTED_IDS),
        create_df(spark, "doc_id long", []),
    )
    assert candidates_df.isEmpty()
    assert_rows(remaining_df.select("doc_id"), id_rows(UNLISTED_IDS))


@pytest.mark.parametrize(
    ("broadcast_ids", "bitmap_bits"), [(1000, 1), (0, 1), (0, 7), (0, 1009)]
)
def test_exclude_ids_is_exact_for_any_broadcast_threshold_and_bitmap_size(
    spread_out, monkeypatch, broadcast_ids, bitmap_bits
):
    monkeypatch.setattr("tallyhouse.llm.steps.BROADCAST_IDS", broadcast_ids)
    monkeypatch.setattr("tallyhouse.llm.steps.BITMAP_BITS", bitmap_bits)
    docs_df = create_documents_with_ids(spread_out, (LISTED_IDS + UNLISTED_IDS) * 2)
    filtered_df = exclude_ids(
        docs_df, create_df(spread_out, "doc_id long", id_rows([*LISTED_IDS, None]))
    )
    assert_rows(filtered_df.select("doc_id"), id_rows(UNLISTED_IDS * 2))
    assert_columns_untouched(docs_df, filtered_df)
