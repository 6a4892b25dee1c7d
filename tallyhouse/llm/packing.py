"""Pack documents into training sequences of equal length and similar compute cost."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.documents import doc_id, text_bytes
from tallyhouse.llm.tasks import (
    PerWorker,
    to_record_batch,
    iter_chunks,
    limit_arrow_batch_size,
    iter_rows,
)
from tallyhouse.llm.vocabularies import ID_BYTES, TextTokenizer, packed, read_vocabulary

INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(INTEGER_COLUMNS, pa.int64()),
        "cost": pa.float64(),
        "ids": pa.binary(),
    }
)
MAX_SEQUENCES_PER_PARTITION = 1 << 32


class Placement(NamedTuple):
    """The sequence and offset assigned to ``length`` tokens of a document, from index ``start``."""

    sequence: int
    offset: int
    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = 4096,
    model_width: int = 2048,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and pack into sequences of ``capacity`` tokens.

    Each row is a piece of a document: ``doc_id``, its ``start`` and ``length`` within the
    document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, its estimated
    ``cost`` and its packed token ``ids``. Every token belongs to exactly one piece. Sequence ids
    are unique but not consecutive.

    No shuffle is needed. Each task balances its own documents in pools of about ``pool_tokens``,
    and each pool needs less than one sequence of padding. Task retries are deterministic.

    A null or empty text produces only ``eos_token_id``. Duplicate rows and rows without an id are
    packed like any other. Among documents of equal length, the lower id is placed first.
    """
    tokenizer = PerWorker(
        docs.sparkSession, TextTokenizer, read_vocabulary(tokenizer_file)
    )
    cost_fn = partial(attention_cost, model_width=model_width)
    eos_bytes = packed([eos_token_id])

    def tokenize_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        for chunk in iter_chunks(rows, lambda row: len(row[-1])):
            partition_ids, document_ids, texts = zip(*chunk)
            ids_with_eos = [
                token_ids + eos_bytes for token_ids in tokenizer.get().packed_ids(texts)
            ]
            yield from zip(partition_ids, document_ids, ids_with_eos)

    def iter_pieces(rows: Iterable[tuple]) -> Iterator[tuple]:
        num_sequences = 0
        for pool in iter_chunks(
            tokenize_rows(rows), lambda row: len(row[-1]), pool_tokens * ID_BYTES
        ):
            lengths = [len(token_ids) // ID_BYTES for *_, token_ids in pool]
            for sequence, offset, doc_index, start, length in sorted(
                balance_sequences(lengths, capacity, cost_fn)
            ):
                partition_id, document_id, token_ids = pool[doc_index]
                sequence_id = (
                    partition_id * MAX_SEQUENCES_PER_PARTITION
                    + num_sequences
                    + sequence
                )
                piece = token_ids[start * ID_BYTES : (start + length) * ID_BYTES]
                yield document_id, start, length, lengths[
                    doc_index
                ], sequence_id, offset, cost_fn(length), piece
            num_sequences += math.ceil(sum(lengths) / capacity)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_chunks(
            iter_pieces(iter_rows(batches)), lambda row: len(row[-1])
        ):
            yield to_record_batch(rows, PIECE_SCHEMA)
        pa.default_memory_pool().release_unused()

    texts = limit_arrow_batch_size(docs).select(
        spark_partition_id(), doc_id(), text_bytes()
    )
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, from_arrow_schema(PIECE_SCHEMA)
    )


def attention_cost(length: int, model_width: int) -> float:
    """Estimate a transformer layer's cost for one piece, in units of one token's dense matmuls.

    At width d, dense matmuls take 24 d^2 operations per token, and attention 4 d per token pair.
    """
    return length + length**2 / (6 * model_width)


def balance_sequences(
    lengths: Sequence[int], capacity: int, cost_fn: Callable[[int], float]
) -> Iterator[Placement]:
    """Greedily pack documents, longest first, into the minimum number of sequences.

    Each piece goes to the lowest-cost sequence with enough free space. Documents longer than
    ``capacity`` are split. If a piece fits in no sequence, it fills the one with the most free
    space and the remainder is requeued.
    """
    pending = [
        (-min(capacity, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapify(pending)
    # Piece lengths never increase, so a sequence that fits one piece also fits any later one.
    cost_heap = [
        (0.0, sequence, capacity)
        for sequence in range(math.ceil(sum(lengths) / capacity))
    ]
    space_heap: list[tuple[int, float, int]] = []
    while pending:
        neg_length, doc_index, start = heappop(pending)
        while space_heap and (space_heap[0][0] <= neg_length or not cost_heap):
            neg_free_space, total_cost, sequence = heappop(space_heap)
            heappush(cost_heap, (total_cost, sequence, -neg_free_space))
        total_cost, sequence, free_space = heappop(cost_heap)
        length = min(-neg_length, free_space)
        yield Placement(sequence, capacity - free_space, doc_index, start, length)
        if length < free_space:
            heappush(
                space_heap,
                (length - free_space, total_cost + cost_fn(length), sequence),
            )
        if length < -neg_length:
            heappush(pending, (neg_length + length, doc_index, start + length))
