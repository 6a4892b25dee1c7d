"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import create_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo yu zé ñu".split()

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "block count cuts dimension draw fingerprint first_id ids kept key label length n_links "
    "partition passages rank rest scan score seed start tile vector component_id _entry_0 word bits"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉCOLE Straße İstanbul ΟΔΟΣ é no break   wide　gap \x1c \x85",
    "漢字かな交じり文。句読点、あり。" * 40,
    "🙂🙃" * 300,
    "it's we'll they've 'tis ''s 12,345.67 <|endoftext|> \x00 end \n\n\n  ",
    "a" * 5000,
]


def prose(words: int, seed: int) -> str:
    """Generate punctuated text with the given number of synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        + rng.choice([""] * 9 + [".", ","])
        for _ in range(words)
    )


def perturb_text(text: str, interval: int, seed: int = 0) -> str:
    """Apply a random word substitution, deletion or insertion every ``interval`` words."""
    rng, words = random.Random(seed), text.split()
    for pos in range(rng.randrange(interval // 2, interval), len(words), interval):
        new_word = f"new{rng.randrange(10**6)}"
        words[pos] = rng.choice([new_word, "", f"{words[pos]} {new_word}"])
    return " ".join(filter(None, words))


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def create_embeddings_df(
    spark: SparkSession, rows, element_type: str = "double"
) -> DataFrame:
    """Create a (vec_id, embedding) DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_df(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each conflicting name, plus one with a dot in its name."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")}
    )


def assert_columns_untouched(input_df: DataFrame, result_df: DataFrame) -> None:
    """Assert that column names and types match and the conflicting columns keep their values."""
    assert result_df.dtypes == input_df.dtypes
    assert set(map(tuple, result_df.select(*CONFLICTING_COLUMN_NAMES).collect())) <= {
        tuple(CONFLICTING_COLUMN_NAMES)
    }


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
