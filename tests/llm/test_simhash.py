"""Tests for SimHash clustering against reference fingerprints and brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import queries
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    find_near_duplicate_links,
    cluster_by_simhash,
    with_signatures,
)
from tests.comparison import assert_rows, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    reference_components,
    create_documents_df,
    perturb_text,
    prose,
)


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(texts: dict[int, str], max_distance: int) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    pairs = combinations(fingerprints, 2)
    links = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return [
        (doc_id, fingerprints[doc_id], cluster_id)
        for doc_id, cluster_id in reference_components(fingerprints, links).items()
    ]


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "a b c d e", "same " * 70_000], ids=range(12)
)
def test_fingerprint_matches_reference(text):
    assert compute_fingerprint(
        (text or "").encode(), 4
    ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(("distance", "block_rows"), [(4, 8), (1, 512), (7, 512)])
def test_clusters_match_brute_force(spread_out, distance, block_rows):
    spread_out.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "997")
    originals = [prose(200, seed) for seed in range(12)]
    near_duplicates = [
        perturb_text(originals[seed % 12 if seed % 3 else 0], 90, seed)
        for seed in range(300)
    ]
    texts = dict(
        enumerate([*near_duplicates, *originals, *originals, *EDGE_CASE_TEXTS])
    )
    clusters_df = cluster_by_simhash(
        create_documents_df(spread_out, texts.items()), 4, distance, block_rows
    )
    actual = sorted(
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in clusters_df.collect()
    )
    assert actual == reference_groups(texts, distance)


def test_striped_signatures_find_all_near_duplicate_links(spark):
    rng, rows, expected = random.Random(6), [], set()
    for doc_id in range(0, 1200, 2):
        fingerprint, flipped_bits = rng.getrandbits(64), rng.sample(
            range(64), rng.choice([1, 3, 4, 4, 4, 5])
        )
        rows += [
            (fingerprint - 2**63, doc_id),
            ((fingerprint ^ sum(1 << bit for bit in flipped_bits)) - 2**63, doc_id + 1),
        ]
        if len(flipped_bits) <= 4:
            expected.add((doc_id, doc_id + 1))
    links_df = find_near_duplicate_links(
        create_df(spark, "fingerprint long, first_id long", rows), 4, 512, striped=True
    )
    assert {tuple(sorted(link)) for link in links_df.collect()} == expected


def test_striped_signatures_prune_most_false_candidate_pairs(spark):
    # These fingerprints share their first segment, simulating one bucket of a very large corpus.
    fingerprints_df = spark.range(1000).selectExpr(
        "shiftleft(xxhash64(id), 21) AS fingerprint"
    )

    def count_candidate_pairs(striped: bool) -> int:
        bucket_sizes_df = (
            with_signatures(fingerprints_df, 4, striped).groupBy("signature").count()
        )
        return bucket_sizes_df.selectExpr("sum(count * (count - 1))").first()[0]

    assert (
        count_candidate_pairs(striped=True) < count_candidate_pairs(striped=False) / 50
    )


def test_simhash_query_matches_reference_on_sample_documents(spark, sample):
    texts = dict(
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in reference_groups(texts, 4)
    ]
    assert_rows(queries.simhash_near_duplicates(spark, sample), expected)


def test_deduplication_keeps_one_document_per_cluster(spark):
    first_text = prose(80, 1)
    second_text = prose(80, 2)
    duplicates = [
        (5, first_text),
        (3, first_text.upper().replace("É", "é").replace("Ñ", "ñ")),
        (None, first_text),
    ]
    docs_df = create_documents_df(
        spark,
        [*duplicates, (7, second_text), (7, second_text), (8, None), (9, ""), (9, "")],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [*duplicates[1:], (7, second_text), (8, None)],
    )
    assert_columns_untouched(docs_df, deduplicated_df)


@pytest.mark.parametrize("sources", ["abc", "cba"])
def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark, sources):
    rows = [(1, "same text", source) for source in sources]
    docs_df = create_df(spark, "doc_id long, text string, source string", rows)
    assert_rows(drop_near_duplicates(docs_df), [(1, "same text", "a")])


def test_empty_input(spark):
    assert cluster_by_simhash(create_documents_df(spark, [])).isEmpty()
