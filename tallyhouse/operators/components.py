"""Connected components of nodes linked by shared keys.

The contraction follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.operators.combine import lookup_join
from tallyhouse.storage.scratch import materialize_and_count


def find_connected_components(
    df: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Group nodes that are linked by shared keys, directly or transitively.

    ``df`` has one row per node and key; null keys create no edges. The result has one row per
    node that is linked to another: ``group_id`` is the lowest node ID in its component and
    ``group_size`` is the number of nodes in that component.

    Each node is linked only to the lowest node with the same key, rather than pairwise, so a key
    shared by n nodes produces n - 1 edges.
    """
    min_nodes = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("low"), F.max(node_col).alias("highest"))
        .where("low < highest")
        .drop("highest")
    )
    edges = lookup_join(df, min_nodes, *keys, how="inner").select(
        col(node_col).alias("high"), "low"
    )
    stars = contract_to_stars(edges.where("high > low"))
    sizes = stars.groupBy("low").agg((count("*") + 1).alias("group_size"))
    leaves = lookup_join(stars, sizes, "low", how="inner").select(
        "high", "low", "group_size"
    )
    roots = sizes.select("low", "low", "group_size")
    return leaves.union(roots).toDF(node_col, "group_id", "group_size")


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract the graph until each node points to the lowest node in its component.

    Edges are directed from ``high`` to ``low``. The edge count never grows, and each iteration
    roughly halves the length of long paths.
    """
    edges, changed_count = materialize_and_count(edges.distinct())
    while changed_count:
        contracted = _apply_small_star(_shortcut_edges(edges))
        deduplicated = contracted.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        materialized, changed_count = materialize_and_count(deduplicated, col("moved"))
        edges = materialized.drop("moved")
    return edges


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's lowest neighbour (pointer jumping)."""
    next_hops = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("onward")
    )
    return lookup_join(edges, next_hops, "low").selectExpr(
        "high", "coalesce(onward, low) AS low", "onward IS NOT NULL AS moved"
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other lower neighbours to its lowest neighbour (small-star step)."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return lookup_join(edges, min_neighbours, "high", how="inner").selectExpr(
        "IF(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low > lowest AS moved",
    )
