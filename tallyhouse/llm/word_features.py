"""Sliding word windows and hashed word and subword features for text classification."""

from __future__ import annotations

from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa

from tallyhouse.llm.hashing import RollingHashes
from tallyhouse.llm.tasks import iter_chunks

PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))

# N-gram and word prefix lengths in bytes, including the word boundary markers.
GRAM_LENGTHS = (3, 4, 5)
STEM_LENGTHS = (6, 7, 8, 9, 10)

HASH_FILTER_BITS = 20
FEATURE_BATCH_SIZE = 1 << 21


def tokenize_words(text: bytes) -> list[bytes]:
    """Lowercase the text and split it on whitespace and ASCII punctuation."""
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(PUNCTUATION_TO_SPACE)
        .split()
    )


class SlidingWindows:
    """Windows of ``size`` words, ``stride`` apart, over each text. An empty text gets one window.

    ``words`` lists the distinct words, padding first, and ``ids`` is a (step, window) array of
    indices into it. ``texts`` maps windows to texts, and ``firsts`` holds each text's first window.
    """

    def __init__(self, texts: list[bytes], size: int, stride: int):
        tokens = [pa.array(tokenize_words(text), pa.large_binary()) for text in texts]
        lengths = np.array([len(words) for words in tokens])
        encoded = pa.concat_arrays(
            [pa.array([b""], pa.large_binary()), *tokens]
        ).dictionary_encode()
        self.words: list[bytes] = encoded.dictionary.to_pylist()

        window_counts = 1 + -(-np.maximum(lengths - size, 0) // stride)
        self.firsts = window_counts.cumsum() - window_counts
        self.texts = np.arange(len(texts)).repeat(window_counts)
        starts = (np.arange(window_counts.sum()) - self.firsts[self.texts]) * stride
        positions = starts + np.arange(size)[:, None]
        self.present = positions < lengths[self.texts]
        positions += (1 + lengths.cumsum() - lengths)[self.texts]
        self.ids = encoded.indices.to_numpy()[positions * self.present]
        self.present[0] = True

    def highest(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return np.lexsort((-scores, self.texts))[self.firsts]


def extract_word_features(
    words: list[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of word indices and feature hashes (odd for whole words, even for subwords)."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = sizes.cumsum() - sizes
    word_ids = np.arange(len(words))
    hashes = RollingHashes(
        np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8, sizes.sum())
    )
    yield word_ids, hashes.at(starts, sizes) << 1 | 1
    byte_to_word = word_ids.repeat(sizes)
    for length in GRAM_LENGTHS:
        within_word = byte_to_word[: 1 - length] == byte_to_word[length - 1 :]
        yield byte_to_word[: 1 - length][within_word], hashes.everywhere(length)[
            within_word
        ] << 1
    for length in STEM_LENGTHS:
        is_longer = sizes > length
        yield word_ids[is_longer], hashes.at(starts[is_longer], length) << 1


def lookup_features(
    words: list[bytes], vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired word and feature indices for features found in the sorted ``vocabulary``."""
    hash_filter = np.zeros(1 << HASH_FILTER_BITS, bool)
    hash_filter[vocabulary >> 64 - HASH_FILTER_BITS] = True
    matches = []
    for word_ids, hashes in extract_word_features(words):
        candidates = np.flatnonzero(
            hash_filter[(hashes >> 64 - HASH_FILTER_BITS).view(np.int64)]
        )
        indices = np.searchsorted(vocabulary[:-1], hashes[candidates])
        matches.append(
            np.stack([word_ids[candidates], indices])[
                :, vocabulary[indices] == hashes[candidates]
            ]
        )
    return tuple(np.concatenate(matches, axis=1))


def compute_document_frequencies(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted feature hashes and the number of texts that contain each."""
    partial_counts = [
        pa.table({"values": np.empty(0, np.uint64), "counts": np.empty(0, np.int64)})
    ]
    for chunk in iter_chunks(
        map(_extract_distinct_features, texts), len, FEATURE_BATCH_SIZE
    ):
        partial_counts.append(
            pa.Table.from_struct_array(pa.concat_arrays(chunk).value_counts())
        )
    grouped = pa.concat_tables(partial_counts).group_by("values", use_threads=False)
    frequencies = grouped.aggregate([("counts", "sum")]).sort_by("values")
    return frequencies["values"].to_numpy(), frequencies["counts_sum"].to_numpy()


def _extract_distinct_features(text: bytes) -> pa.Array:
    batches = extract_word_features(list(set(tokenize_words(text))))
    return pa.array(np.concatenate([hashes for _, hashes in batches])).unique()
