"""Size-limited sampling of labelled text for classifier training."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from tallyhouse.llm.documents import doc_id, text_bytes
from tallyhouse.llm.steps import stored


@dataclass(frozen=True)
class SampleLimit:
    """Per-class limits on the size of a binary classifier's training sample.

    Texts are never truncated. Those over ``text_bytes`` are skipped so they don't dominate.
    """

    texts: int = 4000
    total_bytes: int = 8 << 20
    text_bytes: int = 256 << 10


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> tuple[list[bytes], np.ndarray]:
    """Sample distinct texts and their labels deterministically by text hash.

    ``labels`` has ``doc_id`` and ``label``. Only labels of 0 or 1 that match a document are used.
    """
    texts = docs.select(doc_id(), text_bytes()).withColumn("draw", xxhash64("text"))
    valid_labels = (
        labels.select(doc_id(), col("label").cast("int"))
        .where("label IN (0, 1)")
        .distinct()
    )
    candidates = stored(
        texts.select("doc_id", "draw", length("text").alias("bytes"))
        .where(col("bytes") <= limit.text_bytes)
        .join(valid_labels, "doc_id")
        .groupBy("label", "draw", "bytes")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    selected = candidates.where(
        _build_sample_filter(candidates, 0, limit)
        | _build_sample_filter(candidates, 1, limit)
    )
    sample = texts.join(broadcast(selected), ["doc_id", "draw"]).select(
        "draw", "label", "text"
    )
    rows = sorted(sample.distinct().collect())
    return [bytes(row.text) for row in rows], np.array([row.label for row in rows], int)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of label 1, Laplace-smoothed to stay finite; zero for empty input."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _build_sample_filter(
    candidates: DataFrame, label: int, limit: SampleLimit
) -> Column:
    """Build a predicate that selects one class's candidates in hash order, up to ``limit``."""
    in_class = col("label") == label
    rows = candidates.where(in_class).orderBy("draw").limit(limit.texts).collect()
    cumulative_bytes = accumulate(row.bytes for row in rows)
    hashes = [
        row.draw
        for row, total in zip(rows, cumulative_bytes)
        if total <= limit.total_bytes
    ]
    return in_class & (col("draw") <= hashes[-1]) if hashes else lit(False)
