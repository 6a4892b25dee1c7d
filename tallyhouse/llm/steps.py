"""Materialization and id filtering helpers for jobs that shuffle a corpus more than once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tallyhouse.operators.combine import lookup_join, get_unique_column_name
from tallyhouse.session import return_freed_memory, setting
from tallyhouse.storage.scratch import Materializer, materialize, passing_tables

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maximum number of ids to broadcast. A hash table of this size takes about 130 MB.
BROADCAST_IDS = 2_000_000

# Roughly BROADCAST_IDS 64-bit words. The size is prime so that evenly spaced ids use all the bits.
BITMAP_BITS = 134_217_689


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage and let Spark clean up upstream shuffle files.

    Later steps recover from the table, so a job needs local disk only for its largest step. Freed
    native memory is also returned to the OS so that it doesn't accumulate over the job.
    """
    with setting(rows.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        return _materialize_step(materialize, rows)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`stored` whose tables are deleted when the context exits."""
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"), passing_tables(
        spark
    ) as store:
        yield partial(_materialize_step, store)


def _materialize_step(store: Materializer, rows: DataFrame) -> DataFrame:
    materialized_df = store(rows)
    return_freed_memory(rows.sparkSession)
    return materialized_df


def split_by_candidate_ids(
    docs: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches for ``ids`` and definite non-matches, by ``doc_id``.

    Only possible matches need to be shuffled for a join. The ids are broadcast as a bitmap of at
    most ``BITMAP_BITS`` bits, regardless of their count. Collisions only add false positives.
    """
    word_col = get_unique_column_name("word", docs)
    bits_col = get_unique_column_name("bits", docs)
    bit_pos = f"pmod(bigint(doc_id), {BITMAP_BITS})"
    bitmap = broadcast(
        ids.groupBy(expr(f"{bit_pos} DIV 64").alias(word_col)).agg(
            expr(f"bit_or(shiftleft(1L, int({bit_pos} % 64)))").alias(bits_col)
        )
    )
    is_set = expr(
        f"{word_col} = {bit_pos} DIV 64 AND getbit({bits_col}, int({bit_pos} % 64)) = 1"
    )
    return docs.join(bitmap, is_set, "semi"), docs.join(bitmap, is_set, "anti")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``ids`` on ``doc_id``.

    If there are too many ids to broadcast, only documents that pass a bitmap filter are shuffled.
    """
    if ids.count() <= BROADCAST_IDS:
        return lookup_join(docs, broadcast(ids), "doc_id", how="anti")
    candidates_df, unmatched_df = split_by_candidate_ids(docs, ids)
    return unmatched_df.union(lookup_join(candidates_df, ids, "doc_id", how="anti"))
