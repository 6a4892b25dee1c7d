"""Tiled all-pairs comparison of large groups, without materializing the matching pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.operators.combine import lookup_join
from tallyhouse.operators.components import contract_to_stars


def replicate_to_tiles(df: DataFrame, key: str, num_blocks: Column) -> DataFrame:
    """Hash each row into one of ``num_blocks`` blocks and replicate it to every pair with that block.

    Adds the row's ``block`` and the block pair's id, ``tile``. A single-block group has one tile.
    """
    low = least("block", "partner")
    high = greatest("block", "partner")
    return (
        df.withColumn("block", pmod(xxhash64(key), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn("tile", low * num_blocks + high)
        .drop("partner")
    )


class UnionFind:
    """Disjoint sets over one task's rows. ``roots`` maps each row to the lowest index in its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the set of each row in ``left`` with that of the corresponding row in ``right``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_connected_components(
    df: DataFrame, node_col: str, links: DataFrame
) -> DataFrame:
    """Add ``component_id``, the lowest id reachable from each node via the id pairs in ``links``."""
    edges = links.select(
        greatest(*links.columns).alias("high"), least(*links.columns).alias("low")
    )
    components = contract_to_stars(edges.where("high > low")).toDF(
        node_col, "component_id"
    )
    return lookup_join(df, components, node_col).withColumn(
        "component_id", coalesce("component_id", node_col)
    )
