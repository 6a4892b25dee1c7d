"""Tests for the optimizations that avoid redundant work in passage search."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.functions import udf

from tallyhouse.llm import chaining, seeds
from tallyhouse.llm.passages import find_repeated_passages
from tallyhouse.llm.steps import stored
from tests.comparison import assert_rows
from tests.llm.corpora import create_documents_df, prose


def test_search_reads_each_document_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def record_read(_):
        read_count.add(1)
        return True

    docs_df = create_documents_df(
        spark, [(1, prose(80, 1)), (2, prose(80, 1)), (3, prose(80, 2))]
    )
    passages_df = find_repeated_passages(docs_df.where(record_read("text")))
    assert_rows(passages_df.drop("text_hash"), [(2, 1, 0, 80, 0, 80, 0)])
    assert read_count.value == 3


@pytest.mark.parametrize("window", [1, 2, 5, 8, 10, 255, 300])
def test_sliding_window_argmin_returns_first_minimum(window):
    values = (
        np.random.default_rng(window).integers(0, window + 1, 2000).astype(np.uint64)
    )
    expected = sliding_window_view(values, window).argmin(axis=1)
    assert seeds._sliding_window_argmin(values, window).tolist() == expected.tolist()


@pytest.mark.parametrize("tolerance", [1e-9, 0.2 + 1e-9, 0.5 + 1e-9])
def test_early_termination_does_not_change_alignment_extension(monkeypatch, tolerance):
    rng = random.Random(1)
    suffix = list(range(100, 160))
    sequences = [
        rng.choices(range(20), k=rng.randint(0, 9)) + suffix for _ in range(1000)
    ]
    pairs = list(zip(sequences, sequences[1:]))
    extensions = [chaining._extend_alignment(*pair, tolerance) for pair in pairs]
    monkeypatch.setattr(chaining, "_is_dead_end", lambda *_: False)
    assert extensions == [
        chaining._extend_alignment(*pair, tolerance) for pair in pairs
    ]
