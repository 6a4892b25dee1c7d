"""Traversal of parent-child hierarchies of any depth, including those with orphans or cycles.

Both operators take one row per ``node`` with its ``parent`` (null for a root). Each iteration
doubles the path length covered, so the number of iterations is logarithmic in the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.combine import lookup_join
from tallyhouse.storage.scratch import materialize_and_count


def resolve_root_paths(nodes: DataFrame) -> DataFrame:
    """Resolve each node's path to its root. ``nodes`` must also have a ``label`` column.

    ``status`` is ``rooted``, ``orphan`` (some ancestor's parent is missing) or ``cycle``. Rooted
    nodes also get their ``root`` and the ``labels`` along the path from the root to the node.
    """
    paths, resolved_count = materialize_and_count(
        nodes.selectExpr(
            "node",
            "parent",
            "node AS root",
            "array(label) AS labels",
            "IF(parent IS NULL, 'rooted', NULL) AS status",
        )
    )
    while resolved_count:
        paths, resolved_count = materialize_and_count(
            _double_paths(paths), col("just_settled")
        )
    # Unresolved paths lead to cycles: any other would have resolved a node in the last iteration.
    return paths.selectExpr(
        "node",
        "element_at(labels, -1) AS label",
        "coalesce(status, 'cycle') AS status",
        "IF(status = 'rooted', root, NULL) AS root",
        "IF(status = 'rooted', labels, NULL) AS labels",
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path of its next ancestor (pointer jumping)."""
    parent_paths = paths.selectExpr(
        "node AS parent", "struct(parent, root, labels, status) AS above"
    )
    return lookup_join(paths, parent_paths, "parent").selectExpr(
        "node",
        "above.parent AS parent",
        "coalesce(above.root, root) AS root",
        "coalesce(concat(above.labels, labels), labels) AS labels",
        "coalesce(status, IF(above IS NULL, 'orphan', above.status)) AS status",
        "status IS NULL AND (above IS NULL OR above.status IS NOT NULL) AS just_settled",
    )


def build_transitive_closure(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and reachable ``ancestor``, including itself. Handles cycles."""
    node_ids = nodes.selectExpr("node AS parent")
    edges = lookup_join(nodes, node_ids, "parent", how="semi").selectExpr(
        "node", "parent", "1L"
    )
    pairs = nodes.selectExpr("node", "node AS ancestor", "0L AS steps").union(edges)
    max_steps = 1
    while True:
        shortest_paths = pairs.groupBy("node", "ancestor").agg(
            F.min("steps").alias("steps")
        )
        pairs, frontier_count = materialize_and_count(
            shortest_paths, col("steps") == max_steps
        )
        if not frontier_count:
            return pairs.drop("steps")
        frontier = pairs.where(col("steps") == max_steps).selectExpr(
            "node", "ancestor AS via"
        )
        extended = lookup_join(
            frontier, pairs.withColumnRenamed("node", "via"), "via", how="inner"
        )
        pairs = pairs.union(
            extended.selectExpr("node", "ancestor", f"steps + {max_steps}")
        )
        max_steps *= 2
