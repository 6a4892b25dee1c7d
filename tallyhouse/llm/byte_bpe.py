"""Byte-level BPE as a tree reduction: encode each half of a text, then join the encodings.

Encodings form a monoid under "encode the concatenation", and a join needs to re-encode only a
window around the split point. Tokens outside that window are provably unchanged if both its edges

* lie on a safe boundary, where the split pattern behaves the same in any context: at a guaranteed
  end of a match, or well inside a run of one character class, and
* keep their original token. Within a match, a token sequence is the BPE encoding if and only if
  every adjacent pair is the encoding of its own bytes, and the pair at the edge has not changed.

``tiktoken`` performs the BPE merges for the short leaves and windows.
"""

from __future__ import annotations

from array import array
from base64 import b64decode
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import from_arrow_schema
from tiktoken import Encoding

from tallyhouse.llm.documents import doc_id, text_bytes
from tallyhouse.llm.tasks import (
    PerWorker,
    to_record_batch,
    iter_chunks,
    limit_arrow_batch_size,
    iter_rows,
)
from tallyhouse.llm.vocabularies import ID_BYTES, read_vocabulary

ENCODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": pa.binary()})
DECODED_SCHEMA = ENCODED_SCHEMA.append(pa.field("decoded", pa.binary()))

# Pre-tokenization pattern for the GPT-2 family of vocabularies. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a SPLIT_PATTERN match always ends or always continues, regardless of context.
SAFE_BOUNDARY_PATTERN = regex.compile(
    r"""
      (?<=\p{L}) \P{L} | (?<=\p{N}) \P{N} | (?<=\S) \s
    | (?<=\p{L}{3}) \p{L}{2} | (?<=\p{N}{3}) \p{N}{2} | (?<=\s{3}) \s{2}
    | (?<=[^\s\p{L}\p{N}]{3}) [^\s\p{L}\p{N}]{2}
    """,
    regex.VERBOSE,
)

# Enough tokens to cover the three characters before a position and the two after it.
TOKENS_BEFORE, TOKENS_AFTER = 12, 8
INITIAL_SEARCH_RADIUS = 4


def encode_documents(
    docs_df: DataFrame, ranks_file: str, id_bytes: int = ID_BYTES, leaf_size: int = 512
) -> DataFrame:
    """Return each row's ``doc_id`` and its full text's token ``ids``, packed in ``id_bytes`` each.

    No special tokens are used. Null or empty text produces no ids, and invalid UTF-8 is replaced
    with U+FFFD. Duplicate rows and rows with a null id are encoded like any other.
    """
    worker_codec = _broadcast_codec(docs_df, ranks_file, id_bytes, leaf_size)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, dtype = worker_codec.get(), f"<u{id_bytes}"
        for rows in iter_chunks(iter_rows(batches), lambda row: len(row[1])):
            encoded = [
                (document_id, np.array(codec.encode(text), dtype).tobytes())
                for document_id, text in rows
            ]
            yield to_record_batch(encoded, ENCODED_SCHEMA)

    texts_df = limit_arrow_batch_size(docs_df).select(doc_id(), text_bytes())
    return texts_df.mapInArrow(encode_batches, from_arrow_schema(ENCODED_SCHEMA))


def decode_documents(
    encoded_df: DataFrame,
    ranks_file: str,
    id_bytes: int = ID_BYTES,
    leaf_size: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, packed token ``ids`` and ``decoded`` bytes.

    Null ``ids`` are treated as empty. An out-of-vocabulary id raises an error.
    """
    worker_codec = _broadcast_codec(encoded_df, ranks_file, id_bytes, leaf_size)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, dtype = worker_codec.get(), f"<u{id_bytes}"
        for rows in iter_chunks(iter_rows(batches), lambda row: len(row[1])):
            decoded = [
                (document_id, ids, codec.decode(np.frombuffer(ids, dtype)))
                for document_id, ids in rows
            ]
            yield to_record_batch(decoded, DECODED_SCHEMA)

    ids_df = limit_arrow_batch_size(encoded_df).select(
        doc_id(), coalesce("ids", lit(b"")).alias("ids")
    )
    return ids_df.mapInArrow(decode_batches, from_arrow_schema(DECODED_SCHEMA))


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file."""
    lines = map(str.split, read_vocabulary(ranks_file).splitlines())
    return {b64decode(token): int(rank) for token, rank in filter(None, lines)}


class TreeCodec:
    """BPE codec that recursively halves input into leaves of up to ``leaf_size`` characters or ids."""

    def __init__(self, ranks: dict[bytes, int], leaf_size: int):
        self._leaf_size = leaf_size
        self._leaves = Encoding(
            "leaves", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: bytes) -> array:
        """Encode UTF-8 text as token ids."""
        return self._reduce(text.decode(errors="replace"))

    def decode(self, ids: np.ndarray | array) -> bytes:
        """Decode token ids to bytes."""
        if len(ids) <= self._leaf_size:
            return self._leaves.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, left: array, right: array) -> array:
        """Merge the encodings of two texts into the encoding of their concatenation."""
        start = len(left)
        end = 0
        radius = INITIAL_SEARCH_RADIUS
        start_is_stable = end_is_stable = False
        while not (start_is_stable and end_is_stable):
            if not start_is_stable:
                start = self._firm_place(left, start - radius, -1)
            if not end_is_stable:
                end = self._firm_place(right, end + radius, 1)
            window = self._leaf(
                self._leaves.decode_bytes(left[start:] + right[:end]).decode()
            )
            start_is_stable = start == 0 or window[0] == left[start]
            end_is_stable = end == len(right) or window[-1] == right[end - 1]
            radius *= 2
        return left[:start] + window + right[end:]

    def _reduce(self, text: str) -> array:
        if len(text) <= self._leaf_size:
            return self._leaf(text)
        middle = len(text) // 2
        return self.join(self._reduce(text[:middle]), self._reduce(text[middle:]))

    def _leaf(self, text: str) -> array:
        return array("I", self._leaves.encode_ordinary(text))

    def _firm_place(self, ids: Sequence[int], index: int, step: int) -> int:
        """Return the first safe token boundary from ``index`` in the direction of ``step``.

        If there is none, return the end of ``ids`` that the scan reached: 0 or ``len(ids)``.
        """
        while 0 < index < len(ids):
            after = self._leaves.decode_bytes(ids[index : index + TOKENS_AFTER])
            is_char_boundary = after[0] & 0xC0 != 0x80
            if is_char_boundary:
                before = self._leaves.decode(
                    ids[max(index - TOKENS_BEFORE, 0) : index], "ignore"
                )
                if SAFE_BOUNDARY_PATTERN.match(
                    before + after.decode(errors="ignore"), len(before)
                ):
                    return index
            index += step
        return min(max(index, 0), len(ids))


def _broadcast_codec(
    df: DataFrame, ranks_file: str, id_bytes: int, leaf_size: int
) -> PerWorker:
    ranks = read_ranks(ranks_file)
    if max(ranks.values()) >= 256**id_bytes:
        raise ValueError(f"The ids of {ranks_file} don't fit in {id_bytes} bytes.")
    return PerWorker(df.sparkSession, TreeCodec, ranks, leaf_size)
