"""Tests for token encoding, packing and counting against reference tokenizers on unsplit texts."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tiktoken import Encoding
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    TreeCodec,
    decode_documents,
    encode_documents,
    read_ranks,
)
from tallyhouse.llm.packing import attention_cost, balance_sequences, pack_documents
from tallyhouse.llm.queries import BPE_RANKS_FILE, PACKING_TOKENIZER
from tallyhouse.llm.token_files import to_arrow_uri, count_tokens, write_token_files
from tallyhouse.llm.vocabularies import TextTokenizer, packed, read_vocabulary
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, prose

FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "l",
    "re",
    " ",
    "  ",
    "\n",
    " ",
    "the",
    "ing",
    "é",
    "漢",
    "🙂",
]
FRAGMENTS += [
    "0",
    "19",
    "²",
    "!",
    "...",
    "-",
    "=",
    "aaa",
    "A",
    "́",
    "\x1c",
    "\x85",
    "\t",
]
RUNS = st.builds(
    lambda text, repeats: text * repeats, st.sampled_from(FRAGMENTS), st.integers(1, 9)
)
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS) | RUNS, max_size=60).map(
    "".join
)
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, prose(40_000, 1)]),
    (None, "no id"),
    (50, "twice"),
    (50, "twice"),
]


@pytest.fixture(scope="module")
def whole() -> Encoding:
    ranks = read_ranks(BPE_RANKS_FILE)
    return Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codecs() -> list[TreeCodec]:
    return [TreeCodec(read_ranks(BPE_RANKS_FILE), leaf_size) for leaf_size in (1, 7)]


def tokenize_texts(texts, tokenizer_file: str = PACKING_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_vocabulary(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=600, deadline=None)
@given(TEXTS)
def test_tree_codec_matches_tiktoken_for_any_leaf_size(whole, codecs, text):
    for codec in codecs:
        token_ids = codec.encode(text.encode())
        assert token_ids.tolist() == whole.encode_ordinary(text)
        assert codec.decode(token_ids) == text.encode()


@pytest.mark.parametrize(
    "alphabet", ["acgt", "ab", "a", "0123", "-=", " \n", "\n", "漢字é", "🙂."]
)
def test_encodes_long_runs_of_one_character_class(whole, codecs, alphabet):
    text = "x" + "".join(random.Random(0).choices(alphabet, k=5001)) + " y"
    assert codecs[1].encode(text.encode()).tolist() == whole.encode_ordinary(text)


def test_documents_round_trip(spark, whole):
    decoded_df = decode_documents(
        encode_documents(create_documents_df(spark, ROWS), BPE_RANKS_FILE),
        BPE_RANKS_FILE,
    )
    texts = [(doc_id, text or "") for doc_id, text in ROWS]
    expected = [
        (doc_id, packed(whole.encode_ordinary(text)), text.encode())
        for doc_id, text in texts
    ]
    assert_rows(decoded_df, expected)


def test_round_trip_query_matches_reference(spark, sample, whole):
    expected = []
    for doc_id, text, *_ in queries.read_table(spark, sample, "documents").collect():
        token_ids = whole.encode_ordinary(text)
        digests = (
            sha256(content).hexdigest()
            for content in (packed(token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows(queries.byte_pair_round_trip(spark, sample), expected)


@pytest.mark.parametrize("file", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(file):
    rng = random.Random(5)
    texts = [text or "" for _, text in ROWS]
    texts += [
        "".join(rng.choices([*FRAGMENTS, "İ", "J", "\u030c"], k=12))
        for _ in range(5000)
    ]
    tokenizer = TextTokenizer(read_vocabulary(file))
    expected = tokenize_texts(texts, file)
    for _ in range(2):
        actual = tokenizer.packed_ids([text.encode() for text in texts])
        assert actual == list(map(packed, expected))


@given(st.lists(st.integers(1, 40), max_size=30))
def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity(lengths):
    num_sequences = math.ceil(sum(lengths) / 16)
    sequence_lengths = [0] * num_sequences
    costs = [0] * num_sequences
    tokens = []
    previous_length = 16
    for sequence, offset, document, start, length in balance_sequences(
        lengths, 16, lambda n: n + n * n
    ):
        assert offset == sequence_lengths[sequence] and 0 < length <= min(
            16 - offset, previous_length
        )
        assert costs[sequence] == min(
            costs[i] for i in range(num_sequences) if sequence_lengths[i] + length <= 16
        )
        sequence_lengths[sequence] += length
        costs[sequence] += length + length**2
        tokens += [(document, i) for i in range(start, start + length)]
        previous_length = length
    assert sorted(tokens) == [
        (doc_index, i) for doc_index, n in enumerate(lengths) for i in range(n)
    ]


def test_long_documents_are_balanced_across_sequences():
    plan = balance_sequences(
        [8, 8, 4, 4, 4, 4], 16, lambda length: attention_cost(length, model_width=1)
    )
    assert [(chunk.sequence, chunk.length) for chunk in sorted(plan)] == [
        (sequence, length) for sequence in (0, 1) for length in (8, 4, 4)
    ]


def test_packing_preserves_all_tokens_and_fills_sequences(spark):
    rows = [*ROWS, *((100 + seed, prose(7 * seed, seed)) for seed in range(150))]
    docs_df = create_documents_df(spark, rows).repartition(3)
    chunks = pack_documents(
        docs_df, PACKING_TOKENIZER, 2, capacity=512, pool_tokens=30_000
    ).collect()
    sequences, actual = defaultdict(list), []
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
        token_ids = enumerate(np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start)
        actual += [(str(chunk.doc_id), chunk.doc_tokens, *token) for token in token_ids]
    assert sorted(actual) == sorted(
        (str(doc_id), len(token_ids) + 1, *token)
        for (doc_id, _), token_ids in zip(
            rows, tokenize_texts(text for _, text in rows)
        )
        for token in enumerate([*token_ids, 2])
    )
    for sequence_chunks in sequences.values():
        *offsets, total_length = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and total_length <= 512
    assert len(actual) > 0.98 * 512 * len(sequences)


def test_packing_query_matches_reference(spark, sample):
    texts = dict(
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    tokens_by_doc = {
        doc_id: [*token_ids, 2]
        for doc_id, token_ids in zip(texts, tokenize_texts(texts.values()))
    }
    chunks = queries.packed_sequences(spark, sample).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == crc32(
            packed(tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length])
        )
    assert (total_tokens := sum(chunk.length for chunk in chunks)) == sum(
        map(len, tokens_by_doc.values())
    )
    assert len({chunk.sequence_id for chunk in chunks}) == math.ceil(
        total_tokens / 4096
    )


@pytest.mark.parametrize(
    ("id_bytes", "small_file_bytes"), [(2, 0), (4, 100), (2, 1 << 20)]
)
def test_counts_tokens_across_block_boundaries(
    spread_out, tmp_path, id_bytes, small_file_bytes
):
    # The separator's bytes also occur across adjacent token IDs, where they must not match.
    separator = 0x0102
    content_ids = [0x0200, 0x0001]
    rng = random.Random(4)
    doc_lengths_by_file = {
        "empty": [],
        "only separators": [0, 0, 0],
        "50% open": [5, 40],
        "edges": [15, 15, 16, 0, 14, 500],
        "random": [rng.choice([0, 1, 3, 17, 90]) for _ in range(200)],
    }
    expected = []
    for file_name, lengths in doc_lengths_by_file.items():
        token_ids = [
            token
            for n in lengths
            for token in (*rng.choices(content_ids, k=n), separator)
        ]
        content = np.array(token_ids, f"<u{id_bytes}").tobytes()
        (tmp_path / file_name).write_bytes(
            content[:-1] if "open" in file_name else content
        )
        starts = accumulate((length + 1 for length in lengths), initial=0)
        for doc_index, (length, start) in enumerate(zip(lengths, starts)):
            expected.append(
                (
                    file_name,
                    doc_index,
                    start,
                    length,
                    (file_name, doc_index) != ("50% open", 1),
                )
            )
    counts_df = count_tokens(
        spread_out, str(tmp_path), separator, id_bytes, 16, small_file_bytes
    )
    actual = [(file.rpartition("/")[2], *rest) for file, *rest in counts_df.collect()]
    assert sorted(actual) == sorted(expected)


def test_writes_flat_token_files_with_matching_counts(spark, tmp_path, whole):
    output_dir = tmp_path / "tokens"
    encoded_df = encode_documents(
        create_documents_df(spark, ROWS).coalesce(1), BPE_RANKS_FILE, id_bytes=2
    )
    write_token_files(encoded_df, str(output_dir), 50_256)
    tokens_by_doc = [whole.encode_ordinary(text or "") for _, text in ROWS]
    (file,) = output_dir.glob("part-*")
    assert np.fromfile(file, "<u2").tolist() == [
        token for token_ids in tokens_by_doc for token in (*token_ids, 50_256)
    ]
    counts_df = count_tokens(spark, str(output_dir), 50_256)
    assert_rows(
        counts_df.select("number", "n_tokens"), enumerate(map(len, tokens_by_doc))
    )


def test_counts_tokens_in_large_files_on_spark_only_filesystem(spark, tmp_path):
    np.array([1, 2, 9, 9, 3, 4, 5, 9, 6], "<u2").tofile(tmp_path / "tokens.bin")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./flat", tmp_path.as_uri()
    )
    counts_df = count_tokens(
        spark, "viewfs://store/flat", 9, block_tokens=2, small_file_bytes=0
    )
    assert_rows(counts_df.select("number", "n_tokens"), enumerate([2, 0, 3, 1]))


def test_empty_input(spark, tmp_path):
    docs_df = create_documents_df(spark, [])
    output_dir = str(tmp_path / "tokens")
    encoded_df = encode_documents(docs_df, BPE_RANKS_FILE, id_bytes=2)
    write_token_files(encoded_df, output_dir, 50_256)
    assert count_tokens(spark, output_dir, 50_256).isEmpty()
    assert decode_documents(encoded_df, BPE_RANKS_FILE, id_bytes=2).isEmpty()
    assert pack_documents(docs_df, PACKING_TOKENIZER, 2).isEmpty()


@pytest.mark.parametrize(
    ("listed", "opened"),
    [
        ("s3a://corpus/s3a: 1.bin", "s3://corpus/s3a:%201.bin"),
        ("hdfs://names:8020/tokens/100%.bin", "hdfs://names:8020/tokens/100%25.bin"),
    ],
)
def test_converts_spark_paths_to_arrow_uris(listed, opened):
    assert to_arrow_uri(listed) == opened
