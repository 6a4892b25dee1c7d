"""Tokenizer loading and binary packing of token ids.

Ids are stored in a binary column as little-endian unsigned integers, as in a flat token file.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path
from string import punctuation
from struct import pack
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
WORD_CACHE_SIZE = 400_000
WORDS_PER_LINE = 100
PUNCTUATION = punctuation.encode()

# A tokenizer that encodes both alike ignores case and spacing, and splits off trailing punctuation.
PROBE_TEXTS = (
    b"It's  a\tTEST, isn't it?!\n\n12 34 o k.",
    b"it's a test , isn't it ?! 12 34 o k .",
)


def read_vocabulary(path: str) -> str:
    """Read a local tokenizer file, resolving relative paths against ``$TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class TextTokenizer:
    """A wrapper around ``tokenizers.Tokenizer`` that treats special tokens as ordinary text.

    If the tokenizer has an end-of-word suffix and ignores case and spacing, a word's ids don't
    depend on its context. Each distinct word is then tokenized once and kept in a bounded cache.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._by_word = bool(suffix) and len(set(self._encode_each(PROBE_TEXTS))) == 1
        if self._by_word:
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True

    def packed_ids(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of each text, without truncation."""
        if not self._by_word:
            return self._encode_each(texts)
        strings = pa.array(texts, pa.large_binary()).view(pa.large_string())
        word_lists = pc.ascii_split_whitespace(strings)
        words = word_lists.values.view(pa.large_binary()).dictionary_encode()
        ids = pa.array(
            self._look_up(words.dictionary.to_numpy(False).tolist()), pa.large_binary()
        )
        ids_per_text = pa.ListArray.from_arrays(
            word_lists.offsets, ids.take(words.indices)
        )
        return pc.binary_join(
            ids_per_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """Encode distinct words, caching alphabetic stems and trailing punctuation separately."""
        cache = self._known
        if len(cache) > WORD_CACHE_SIZE:
            cache.clear()
        encoded = list(map(cache.get, words))
        parts = {}
        alphabetic = set()
        other = set()
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            stem = words[i].rstrip(PUNCTUATION)
            if (
                stem.isalpha()
                or normalize("NFC", stem.decode(errors="replace")).lower().isalpha()
            ):
                alphabetic.add(stem := stem.lower())
            else:
                other.add(stem := words[i])
            other.add(suffix := words[i][len(stem) :])
            parts[i] = stem, suffix
        for pieces, encode in (
            (alphabetic, self._encode_plain),
            (other, self._encode_each),
        ):
            uncached = list(pieces.difference(cache))
            cache.update(zip(uncached, encode(uncached)))
        for i, (stem, suffix) in parts.items():
            encoded[i] = cache[words[i]] = cache[stem] + cache[suffix]
        return encoded

    def _encode_plain(self, words: list[bytes]) -> list[bytes]:
        """Encode alphabetic words in space-joined batches, then split after end-of-word tokens."""
        starts = range(0, len(words), WORDS_PER_LINE)
        lines = [b" ".join(words[start : start + WORDS_PER_LINE]) for start in starts]
        encoded = []
        for line, ids in zip(lines, self._encode_each(lines)):
            ends = (
                np.flatnonzero(self._ends_word[np.frombuffer(ids, "<u4")]) * ID_BYTES
                + ID_BYTES
            )
            if len(ends) == line.count(b" ") + 1:
                encoded += [
                    ids[start:end] for start, end in pairwise([0, *ends.tolist()])
                ]
            else:
                encoded += self._encode_each(line.split())
        return encoded

    def _encode_each(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [packed(encoding.ids) for encoding in encodings]


def packed(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned integers of ``ID_BYTES`` bytes each."""
    return pack(f"<{len(ids)}I", *ids)
