"""A toxicity score from a bidirectional recurrent network that reads every window of a text.

A word enters the network as its own embedding beside the sum of those of its character n-grams, so
unseen forms of a known stem still count. A text is as toxic as its worst window. Labels belong to
whole texts, so training keeps picking each text's worst window and learning from those.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.documents import doc_id
from tallyhouse.llm.hashing import RunHashes
from tallyhouse.llm.recurrent import Adam, Weights, initial_weights, run_network
from tallyhouse.llm.tasks import in_small_batches, text_scores
from tallyhouse.llm.training import (
    SampleLimit,
    labelled_sample,
    prior_log_odds,
    sigmoid,
)
from tallyhouse.llm.word_features import (
    Windows,
    known_features,
    texts_per_feature,
    words_of,
)

WINDOWS_AT_ONCE = 512

# Two sample texts count as copies if they share two of the lowest hashes of their word shingles.
SHINGLE_WORDS, SKETCH_SIZE = 5, 8


@dataclass(frozen=True)
class ToxicitySettings:
    """The shape of the network and the length of its training.

    A feature gets an embedding if it is one of the ``common_words``, or if it is among the
    ``telling_features`` most overrepresented in toxic texts with a G-statistic of ``significance``.
    """

    window_words: int = 48
    stride_words: int = 36
    embedding_width: int = 6
    hidden_width: int = 12
    common_words: int = 200
    telling_features: int = 20_000
    significance: float = 16.0
    passes: int = 6
    steps_per_pass: int = 60
    batch_windows: int = 96
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the known features, and the weights, with an embedding for each."""

    settings: ToxicitySettings
    vocabulary: np.ndarray
    weights: Weights

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is toxic."""
        windows = Windows(texts, self.settings.window_words, self.settings.stride_words)
        vectors = self.embed(
            len(windows.words), *known_features(windows.words, self.vocabulary)
        )
        worst = np.maximum.reduceat(
            self.window_log_odds(windows, vectors), windows.firsts
        )
        return sigmoid(worst.astype(float))

    def embed(self, count: int, words: np.ndarray, features: np.ndarray) -> np.ndarray:
        """The input vectors of ``count`` words, given which word has which feature."""
        vectors = np.zeros((count, 2, self.settings.embedding_width), np.float32)
        np.add.at(
            vectors, (words, self.halves(features)), self.weights["embedding"][features]
        )
        return vectors.reshape(count, -1)

    def halves(self, features: np.ndarray) -> np.ndarray:
        """Which half of an input vector each feature adds to: 0 for n-grams, 1 for whole words."""
        return (self.vocabulary[features] & 1).astype(int)

    def window_log_odds(self, windows: Windows, vectors: np.ndarray) -> np.ndarray:
        """The network's verdict on every window."""
        log_odds = np.empty(len(windows.texts), np.float32)
        for start in range(0, len(log_odds), WINDOWS_AT_ONCE):
            part = slice(start, start + WINDOWS_AT_ONCE)
            inputs = vectors[windows.ids[:, part]].mT
            log_odds[part], _ = run_network(
                self.weights, inputs, windows.present[:, part]
            )
        return log_odds


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Learn from a sample of the documents that have a ``label``: 1 for toxic and 0 for clean.

    Unless both classes occur, every text gets the smoothed share of toxic ones; without labels
    that is 0.5.
    """
    return train(*labelled_sample(docs, labels, limit), settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row's ``doc_id`` and the ``score`` from 0 to 1 of its worst window, without a shuffle.

    A null or empty text is one blank window. Repeated rows and rows without an id are scored like
    any other.
    """
    return in_small_batches(docs).select(
        doc_id(), text_scores(model.score).alias("score")
    )


def train(
    texts: list[bytes], toxic: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Fit the network to labelled texts."""
    original = _originals(texts, toxic)
    texts, toxic = list(compress(texts, original)), toxic[original]
    random = np.random.default_rng(settings.seed)
    width = settings.embedding_width
    weights = initial_weights(2 * width, settings.hidden_width, random)
    if len(set(toxic)) < 2:
        weights["output"][:], weights["output_bias"][:] = 0, prior_log_odds(toxic)
        weights["embedding"] = np.empty((0, width), np.float32)
        return ToxicityModel(settings, np.empty(0, np.uint64), weights)

    vocabulary, leaning = _choose_vocabulary(texts, toxic, settings)
    weights["embedding"] = random.normal(0, 0.01, (len(vocabulary), width)).astype(
        np.float32
    )
    weights["embedding"][:, 0] = leaning
    model = ToxicityModel(settings, vocabulary, weights)
    optimizer = Adam(weights)
    windows = Windows(texts, settings.window_words, settings.stride_words)
    features = known_features(windows.words, vocabulary)
    classes = [np.flatnonzero(toxic == label) for label in (0, 1)]
    for done in range(settings.passes):
        vectors = model.embed(len(windows.words), *features)
        if done:
            worst = windows.highest(model.window_log_odds(windows, vectors))
        else:
            worst = windows.highest(vectors.sum(axis=1)[windows.ids].max(axis=0))
        for _ in range(settings.steps_per_pass):
            drawn = [
                random.choice(members, settings.batch_windows // 2)
                for members in classes
            ]
            batch = np.concatenate(drawn)
            gradients = _gradients(model, windows, features, worst[batch], toxic[batch])
            optimizer.step(
                gradients, settings.learning_rate * (1 - done / settings.passes)
            )
    return model


def _originals(texts: list[bytes], labels: np.ndarray) -> np.ndarray:
    """Which texts are no near copy of an earlier one. Copies would make all their words telling."""
    seen: tuple[set, set] = (set(), set())
    original = np.zeros(len(texts), bool)
    for number, (text, label) in enumerate(zip(texts, labels)):
        words = np.fromiter(map(crc32, words_of(text)), np.uint64)
        sketch = set(
            np.sort(RunHashes(words).everywhere(SHINGLE_WORDS))[:SKETCH_SIZE].tolist()
        )
        original[number] = len(sketch & seen[label]) < 2
        seen[label].update(sketch)
    return original


def _choose_vocabulary(
    texts: list[bytes], toxic: np.ndarray, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted features that get an embedding, and how far each leans to toxic, from 0 to 1."""
    features, total = texts_per_feature(texts)
    in_toxic, counts = texts_per_feature(list(compress(texts, toxic)))
    share = np.zeros(len(features))
    expected = toxic.mean()
    share[np.searchsorted(features, in_toxic)] = counts
    share = np.clip(share / total, 1e-9, 1 - 1e-9)
    divergence = share * np.log(share / expected)
    divergence += (1 - share) * np.log((1 - share) / (1 - expected))
    statistic = 2 * total * divergence * (share > expected)
    telling = np.argsort(-statistic, kind="stable")[: settings.telling_features]
    telling = telling[statistic[telling] >= settings.significance]
    words = np.flatnonzero(features & 1)
    common = words[np.argsort(-total[words], kind="stable")[: settings.common_words]]
    chosen = np.union1d(telling, common)
    leaning = (
        statistic
        / (statistic + settings.significance)
        * (divergence / -np.log(expected))
    )
    return features[chosen], leaning[chosen] ** 2


def _gradients(
    model: ToxicityModel,
    windows: Windows,
    known: tuple[np.ndarray, np.ndarray],
    batch: np.ndarray,
    labels: np.ndarray,
) -> Weights:
    """The gradient of the mean log loss on a batch of windows."""
    used, ids = np.unique(windows.ids[:, batch], return_inverse=True)
    in_batch = np.isin(known[0], used, kind="table")
    words = np.searchsorted(used, known[0][in_batch])
    features = known[1][in_batch]
    vectors = model.embed(len(used), words, features)
    log_odds, backward = run_network(
        model.weights, vectors[ids].mT, windows.present[:, batch], learning=True
    )
    gradients, d_inputs = backward(
        (sigmoid(log_odds) - labels).astype(np.float32) / len(batch)
    )
    d_vectors = np.zeros_like(vectors)
    np.add.at(d_vectors, ids, d_inputs.mT)
    d_features = d_vectors.reshape(len(used), 2, -1)[words, model.halves(features)]
    gradients["embedding"] = np.zeros_like(model.weights["embedding"])
    np.add.at(gradients["embedding"], features, d_features)
    return gradients
