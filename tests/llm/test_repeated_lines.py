"""Tests for aligning texts that repeat one line many times."""

from __future__ import annotations

from tallyhouse.llm import chaining

MATCH_PARAMS = 50, 0.2 + 1e-9, 4, 500
LINE = list(range(30))


def test_rejects_near_misses_without_aligning_each_match(monkeypatch):
    monkeypatch.delattr(chaining, "_distance_rows")
    modified_line = LINE[:18] + LINE[18:][::-1]
    assert not list(
        chaining.align_exhaustively(LINE * 100, modified_line * 100, *MATCH_PARAMS)
    )


def test_passage_after_repeated_lines_has_correct_offsets():
    modified_line = LINE[:10] + list(range(30, 50))
    passage = list(range(100, 160))
    text = LINE * 60 + [-1] * 40 + passage
    source = modified_line * 70 + passage
    assert list(chaining.align_exhaustively(text, source, *MATCH_PARAMS)) == [
        (1840, 1900, 2100, 2160, 0)
    ]
