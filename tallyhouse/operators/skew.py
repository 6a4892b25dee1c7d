"""Data skew handling: isolate hot keys so that all other rows are shuffled only once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

PROBE_BUCKETS = 1_024
# A key with up to this many rows fits easily in one task, so it is never hot, even in small tables.
SKEW_ROW_THRESHOLD = 1_000


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys that have more rows than an average shuffle partition.

    There are always fewer such keys than partitions. Rows are first counted in a fixed number of
    hash buckets, where a hot key shows up as an oversized bucket. Exact counts are computed only
    for the keys in those buckets, and usually there are none.
    """
    bucket = pmod(xxhash64(key), lit(PROBE_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = max(sum(bucket_sizes.values()) // num_partitions, SKEW_ROW_THRESHOLD)
    min_size = min(bucket_sizes.get(bucket_id, 0) for bucket_id in range(PROBE_BUCKETS))
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size - min_size > threshold
    ]
    if not hot_buckets:
        return []
    key_counts = df.where(bucket.isin(hot_buckets)).groupBy(key).count()
    return [value for value, _ in key_counts.where(col("count") > threshold).collect()]


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark estimates ``df`` is small enough to broadcast, making skew harmless."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame split into two parts by key frequency.

    The ``ordinary`` rows are partitioned by the key, so subsequent joins, windows and aggregations
    that include it need no further shuffle. Rows for ``hot_keys`` stay spread across partitions.
    """

    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_keys: Sequence = ()

    @classmethod
    def by_key(cls, df: DataFrame, key: str) -> SkewSplit:
        """Split by ``key``, dropping null keys. Scans the column unless ``df`` is broadcastable."""
        non_null = df.where(col(key).isNotNull())
        hot_keys = [] if is_broadcastable(df) else find_hot_keys(non_null, key)
        if not hot_keys:
            return cls(non_null.repartition(key))
        is_hot = col(key).isin(hot_keys)
        return cls(
            non_null.where(~is_hot).repartition(key), non_null.where(is_hot), hot_keys
        )

    def transform(self, func: Callable[..., DataFrame], *args) -> SkewSplit:
        """Apply ``func`` to both parts. It must not combine rows with different keys."""
        hot = func(self.hot, *args) if self.hot_keys else None
        return SkewSplit(func(self.ordinary, *args), hot, self.hot_keys)

    def join(self, lookup_df: DataFrame, key: str, how: str = "inner") -> SkewSplit:
        """Join a ``lookup_df`` that has one row per key, broadcasting only its hot-key rows."""
        hot = None
        if self.hot_keys:
            hot_lookup_df = lookup_df.where(col(key).isin(self.hot_keys))
            hot = self.hot.join(broadcast(hot_lookup_df), key, how)
        return SkewSplit(self.ordinary.join(lookup_df, key, how), hot, self.hot_keys)

    def rows(self) -> DataFrame:
        """Return the union of both parts."""
        return self.ordinary.unionByName(self.hot) if self.hot_keys else self.ordinary
