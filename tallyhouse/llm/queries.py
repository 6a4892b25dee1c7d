"""Corpus operators run with their production parameters on a directory of Parquet tables.

The directory contains ``documents``, ``embeddings`` and ``labels``. The ``labels`` table has
``doc_id``, ``quality`` and ``toxic`` for a subset of the documents.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, crc32, lower, lpad

from tallyhouse.llm.byte_bpe import decode_documents, encode_documents
from tallyhouse.llm.embedding_dedup import cluster_embeddings
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.passages import remove_repeated_passages
from tallyhouse.llm.quality import fit_quality_model, score_quality
from tallyhouse.llm.secret_scan import fit_secret_forest, redact_secrets
from tallyhouse.llm.simhash import cluster_by_simhash
from tallyhouse.llm.starter_findings import generate_synthetic_findings
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyhouse.llm.vocabularies import ID_BYTES
from tallyhouse.storage.paths import StoragePath

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
QUERY_STRIDE = 50

# DuckDB reference query for ``embedding_near_duplicates``. Not intended to scale.
EMBEDDING_NEAR_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other_id FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other_id) AS component_id,
       min(other_id) = vec_id AS kept
FROM reached GROUP BY vec_id
"""


class LabelTask(NamedTuple):
    """A binary classification task: its label column, holdout fold and decision threshold."""

    column: str
    folds: int
    held_out_fold: int
    threshold: float

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the task's labels, excluding the holdout fold."""
        labels = read_table(spark, data_dir, "labels").where(~self._held_out())
        return labels.select("doc_id", col(self.column).alias("label"))

    def predictions(self, scores: DataFrame) -> DataFrame:
        """Return each score with its holdout flag and predicted label."""
        predicted = (col("score") >= self.threshold).cast("int").alias("predicted")
        return scores.select(
            "doc_id", self._held_out().alias("held_out"), "score", predicted
        )

    def _held_out(self) -> Column:
        checksum = crc32(col("doc_id").cast("string").cast("binary"))
        return checksum % self.folds == self.held_out_fold


QUALITY_TASK = LabelTask("quality", folds=5, held_out_fold=0, threshold=0.3)
TOXICITY_TASK = LabelTask("toxic", folds=3, held_out_fold=1, threshold=0.7)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(
        (StoragePath(spark, data_dir) / f"{name}.parquet").pattern
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, cluster and ``kept`` flag at cosine similarity >= 0.95."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, PACKING_TOKENIZER, END_OF_DOCUMENT, capacity=4096
    ).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "cost"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(queries, embeddings, count=5)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and cluster at Hamming distance <= 4."""
    docs = read_table(spark, data_dir, "documents")
    clusters = cluster_by_simhash(docs, shingle_words=4, max_distance=4)
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 50 words from each text and report what was removed."""
    docs = read_table(spark, data_dir, "documents")
    texts = docs.select("doc_id", "text", char_length("text").alias("length"))
    return remove_repeated_passages(texts, report="passages").selectExpr(
        "doc_id",
        "text",
        "bigint(coalesce(length - char_length(text), 0)) AS removed_chars",
        "bigint(size(passages)) AS n_passages",
        "passages",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity network with a third of the labels held out, then score all documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, TOXICITY_TASK.training_labels(spark, data_dir))
    return TOXICITY_TASK.predictions(score_toxicity(docs, model))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quality dictionaries with a fifth of the labels held out, then score all documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, QUALITY_TASK.training_labels(spark, data_dir))
    return QUALITY_TASK.predictions(score_quality(docs, model))


def redacted_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact secrets from each text and count its secrets and classified candidates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    return redact_secrets(docs, forest, path="source", report="findings").selectExpr(
        "doc_id",
        "text",
        "bigint(size(filter(findings, finding -> finding.is_secret))) AS n_secrets",
        "bigint(size(findings)) AS n_candidates",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and hashes of its ids and decoded text."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), BPE_RANKS_FILE)
    return decode_documents(encoded, BPE_RANKS_FILE).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
