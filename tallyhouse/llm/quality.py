"""Compression-based quality scoring: good text compresses better with a good-text dictionary."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from tallyhouse.llm.documents import doc_id
from tallyhouse.llm.tasks import limit_arrow_batch_size, score_texts
from tallyhouse.llm.training import (
    SampleLimit,
    sample_labelled_texts,
    prior_log_odds,
    sigmoid,
)

COMPRESSION_LEVEL = 3
NUM_FOLDS = 4

# A long frame matches against its own history, not the dictionary, so compress texts in chunks.
TEXT_CHUNK_BYTES = 1024

# The difference in compressed size is normalised by the text length plus each of these. Using both
# lets the calibration learn how much to discount the same saving in a short text versus a long one.
SHORT_TEXT_BYTES, LONG_TEXT_BYTES = 64, 1024
NUM_FEATURES = 4

NEWTON_STEPS, RIDGE = 30, 0.05


@dataclass(frozen=True)
class QualityModel:
    """Zstandard dictionaries trained on bad and good text, and the score calibration weights."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is good."""
        return sigmoid(
            (_extract_features(texts, self.dictionaries) * self.weights).sum(axis=1)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    dictionary_bytes: int = 1 << 20,
) -> QualityModel:
    """Fit a model on a sample of the documents that have a ``label``: 1 for good and 0 for bad.

    Calibration uses out-of-fold features, so each text is compressed with dictionaries trained
    without it. If either class is missing, every text scores the smoothed positive rate, which is
    0.5 when there are no labels.
    """
    texts, targets = sample_labelled_texts(docs, labels, limit)
    if len(set(targets)) < 2:
        return QualityModel((b"", b""), np.array([0, 0, 0, prior_log_odds(targets)]))

    def train_dictionaries(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        texts_by_class = (
            compress(texts, train_mask & (targets == label)) for label in (0, 1)
        )
        return tuple(
            _train_dictionary(list(class_texts), dictionary_bytes)
            for class_texts in texts_by_class
        )

    folds = np.where(targets, targets.cumsum(), (1 - targets).cumsum()) % NUM_FOLDS
    features = np.zeros((len(texts), NUM_FEATURES))
    for fold in np.unique(folds):
        held_out = folds == fold
        features[held_out] = _extract_features(
            list(compress(texts, held_out)), train_dictionaries(~held_out)
        )
    return QualityModel(
        train_dictionaries(folds < NUM_FOLDS), _calibrate(features, targets)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 for its full text, without a shuffle.

    A null or empty text has no compression signal and scores like the shortest labelled texts.
    Duplicate rows and rows without an id are scored like any other.
    """
    return limit_arrow_batch_size(docs).select(
        doc_id(), score_texts(model.score).alias("score")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep the rows that ``score_quality`` scores at least ``threshold``, preserving all columns."""
    return limit_arrow_batch_size(docs).where(score_texts(model.score) >= threshold)


def _split_text(text: bytes) -> list[bytes]:
    num_chunks = -(-len(text) // TEXT_CHUNK_BYTES)
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little data."""
    chunks = [chunk for text in texts for chunk in _split_text(text)]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[:size]


def _extract_features(texts: list[bytes], dictionaries: Sequence[bytes]) -> np.ndarray:
    """Build the feature matrix, with one row per text.

    The columns are the percentage saved by the good dictionary under each of the two length
    normalisations, an inverse length term, and the intercept.
    """
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        for dictionary in dictionaries
    )
    bytes_saved = [
        sum(
            len(compress_bad(chunk)) - len(compress_good(chunk))
            for chunk in _split_text(text)
        )
        for text in texts
    ]
    scaled_savings = 100 * np.array(bytes_saved)
    lengths = np.array([len(text) for text in texts])
    short_norm = lengths + SHORT_TEXT_BYTES
    long_norm = lengths + LONG_TEXT_BYTES
    columns = (
        scaled_savings / short_norm,
        scaled_savings / long_norm,
        SHORT_TEXT_BYTES / short_norm,
        np.ones(len(texts)),
    )
    return np.column_stack(columns)


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression using Newton's method.

    The ridge penalty keeps the weights finite when the classes are linearly separable.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + RIDGE * weights
        hessian = (features.T * probs * (1 - probs)) @ features + RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
    return weights
