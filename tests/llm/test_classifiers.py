"""Tests for the quality and toxicity models, including gradient checks and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tallyhouse.llm.recurrent import initialize_weights, forward_pass
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyhouse.llm.training import SampleLimit, sample_labelled_texts
from tallyhouse.llm.word_features import SlidingWindows
from tests.comparison import assert_rows, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_columns_untouched,
    create_documents_df,
    prose,
)

CLASSIFIERS = [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)]


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id long, label int", rows)


def junk(words: int, seed: int) -> str:
    """Generate synthetic low-quality text by inserting symbols between words."""
    return prose(words, seed).replace(
        " ", random.Random(seed).choice(["### ", "!! ", " | "])
    )


def rude(words: int, seed: int) -> str:
    """Generate text containing two random variants of a made-up insult."""
    rng = random.Random(seed)
    tokens = prose(words, seed).split()
    for _ in range(2):
        tokens.insert(rng.randrange(words), "grelk" + rng.choice(SYLLABLES[:10]))
    return " ".join(tokens)


def fit_classifier(spark, fit, generate_text, label: int):
    """Fit a model on 300 texts, a quarter of them from ``generate_text`` and labelled ``label``."""
    texts = [
        (doc_id, (prose if doc_id % 4 else generate_text)(20 + doc_id, doc_id))
        for doc_id in range(300)
    ]
    labels = [(doc_id, 1 - label if doc_id % 4 else label) for doc_id in range(300)]
    edge_case_labels = [(0, label), (1, None), (None, 1), (999, 0), (400, 7)]
    docs_df = create_documents_df(
        spark, [*texts, texts[0], (None, "no id"), *enumerate(EDGE_CASE_TEXTS, 400)]
    )
    return fit(docs_df, create_labels_df(spark, [*labels, *edge_case_labels]))


def score_texts(spark, score, model, texts) -> list[float]:
    """Return the score of each text, asserting that added edge-case rows are also scored."""
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, texts[0])]
    scored_rows = score(create_documents_df(spark, rows), model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    scores_by_id = dict(scored_rows)
    assert scores_by_id[None] == pytest.approx(scores_by_id[0], abs=1e-5)
    assert scores_by_id[len(texts)] == pytest.approx(
        scores_by_id[len(texts) + 1], abs=1e-5
    )
    return [scores_by_id[doc_id] for doc_id in range(len(texts))]


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_per_class(spark, large_sample, query, column):
    labels_df = queries.read_table(spark, large_sample, "labels")
    rows = (
        query(spark, large_sample).where("held_out").join(labels_df, "doc_id").collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row[column] == label])
            > 0.9
        )


def test_quality_score_uses_entire_text(spark):
    model = fit_classifier(spark, fit_quality_model, junk, 0)
    texts = [
        prose(90, 500),
        prose(50_000, 501),
        junk(90, 502),
        prose(500, 503) + junk(9000, 503),
    ]
    scores = score_texts(spark, score_quality, model, texts)
    assert min(scores[:2]) > 0.9 and max(scores[2:]) < 0.1
    docs_df = create_documents_df(spark, enumerate(texts))
    filtered_df = filter_by_quality(docs_df, model, 0.3)
    assert_rows(filtered_df.select("doc_id", "text"), enumerate(texts[:2]))
    assert_columns_untouched(docs_df, filtered_df)


def test_detects_toxicity_at_any_position_and_in_unseen_variants(spark):
    model = fit_classifier(spark, fit_toxicity_model, rude, 1)
    long_text = prose(50_000, 500)
    texts = [
        prose(90, 501),
        long_text,
        f"{long_text} {rude(20, 502)}",
        "Ba ce GRELKWI, di grelkxo!",
    ]
    scores = score_texts(spark, score_toxicity, model, texts)
    assert max(scores[:2]) < 0.3 and min(scores[2:]) > 0.7


@pytest.mark.parametrize(("fit", "score"), CLASSIFIERS)
def test_handles_insufficient_labels(spark, fit, score):
    empty_df = create_documents_df(spark, [])
    docs_df = create_documents_df(spark, [(1, "some text"), (2, None)])
    untrained_model = fit(empty_df, create_labels_df(spark, []))
    assert score(empty_df, untrained_model).isEmpty()
    assert_rows(score(docs_df, untrained_model), [(1, 0.5), (2, 0.5)])
    single_class_model = fit(docs_df, create_labels_df(spark, [(1, 1), (2, 1)]))
    assert single_class_model.score([b"", b"more"]) == pytest.approx([0.75, 0.75])
    assert np.isfinite(
        fit(docs_df, create_labels_df(spark, [(1, 0), (2, 1)])).score([b"", b"more"])
    ).all()


def test_training_sample_is_bounded_and_deterministic(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, prose(doc_id % 90, doc_id % 90)) for doc_id in range(270)]
    )
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 90 < 20)) for doc_id in range(270)]
    )
    limit = SampleLimit(texts=12, total_bytes=1500, text_bytes=300)
    texts, labels = sample_labelled_texts(docs_df, labels_df, limit)
    assert texts == sample_labelled_texts(docs_df.repartition(5), labels_df, limit)[0]
    assert (
        len(set(texts)) == len(texts)
        and max(map(len, texts)) <= 300
        and labels.sum() == 12
    )
    assert (
        1200 < sum(len(text) for text, label in zip(texts, labels) if not label) <= 1500
    )


def test_windows_overlap_and_cover_every_word():
    windows = SlidingWindows([b"a b c d e f g h", b"", b"A, b"], size=4, stride=3)
    decoded = [
        b"".join(windows.words[word_id] for word_id in window)
        for window in windows.ids.T
    ]
    assert decoded == [b"abcd", b"defg", b"gh", b"", b"ab"]
    assert windows.highest(np.array([1, 5, 2, 0, 0])).tolist() == [1, 3, 4]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = initialize_weights(3, 4, rng)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    d_outputs = np.array([1.0, -2.0])
    gradients, d_inputs = forward_pass(weights, inputs, mask, learning=True)[1](
        d_outputs
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(forward_pass(weights, inputs, mask)[0] @ d_outputs)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )
