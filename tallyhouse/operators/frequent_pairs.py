"""Exact co-occurrence counts for item pairs that meet a minimum support threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    expr,
    size,
)

from tallyhouse.operators.combine import lookup_join
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.storage.scratch import materialize, materialize_and_count

BLOCK_SIZE = 256


def frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find frequent pairs in a materialized table of distinct ``basket`` and ``item`` rows.

    Returns ``item_a`` < ``item_b``, their co-occurrence count ``baskets``, and the per-item counts
    ``baskets_a`` and ``baskets_b``. Three optimizations reduce the work without losing any pairs:

    * Items in fewer than ``min_support`` baskets cannot be in a frequent pair and are pruned.
    * A basket is large if it has more than ``block_size`` items. Candidate generation skips each
      item's ``min_support - 1`` largest such baskets, since a frequent pair must also occur in a
      smaller one (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Skipped baskets are only
      probed for candidates generated elsewhere, so their cost is linear in their size.
    * The remaining items of a large basket are split into blocks, counted by separate tasks.
    """
    support = materialize(
        basket_items.groupBy("item").count().where(col("count") >= min_support)
    )
    frequent_items = lookup_join(basket_items, support, "item", how="semi")
    large_baskets, large_basket_count = materialize_and_count(
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .where(f"size > {block_size}")
    )
    items_with_size = lookup_join(frequent_items, large_baskets, "basket")
    if large_basket_count:
        large_basket_items = materialize(
            lookup_join(frequent_items, large_baskets, "basket", how="inner")
        )
        largest_first = [desc("size"), "basket"]
        skipped_items = materialize(
            top_n_per_key(
                large_basket_items, ["item"], largest_first, min_support - 1, "_rank"
            )
        )
        prefix_items = lookup_join(
            items_with_size, skipped_items, "basket", "item", how="anti"
        )
        pairs = _add_skipped_basket_counts(
            _count_in_blocks(prefix_items, block_size),
            skipped_items,
            large_basket_items,
            min_support,
        )
    else:
        pairs = _count_in_blocks(items_with_size, block_size)
    pairs = pairs.where(col("baskets") >= min_support)
    for side in "ab":
        pairs = lookup_join(
            pairs, support.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    return pairs


def _count_in_blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count item pairs one block pair at a time. Only large baskets have multiple blocks."""
    num_blocks_sql = f"coalesce(ceil(size / {block_size}), 1)"
    block_pairs = (
        basket_items.selectExpr(
            "basket",
            "item",
            f"pmod(xxhash64(item), {num_blocks_sql}) AS block",
            f"explode(sequence(0, {num_blocks_sql} - 1)) AS other",
        )
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .groupBy("basket", "low", "high")
        .agg(
            expr("collect_list(IF(block = low, item, NULL)) AS lows"),
            expr("collect_list(IF(block = high, item, NULL)) AS highs"),
        )
    )
    return (
        block_pairs.selectExpr(
            "low < high AS two_blocks", "explode(lows) AS one", "highs"
        )
        .selectExpr("two_blocks", "one", "explode(highs) AS another")
        .where("two_blocks OR one < another")
        .selectExpr("least(one, another) AS item_a", "greatest(one, another) AS item_b")
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("baskets"))
    )


def _add_skipped_basket_counts(
    pairs: DataFrame,
    skipped_items: DataFrame,
    large_basket_items: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add co-occurrences from baskets where prefix filtering skipped either item of a pair."""
    skipped_baskets = skipped_items.groupBy("item").agg(collect_list("basket"))
    for side in "ab":
        pairs = lookup_join(
            pairs,
            skipped_baskets.toDF(f"item_{side}", f"silent_{side}"),
            f"item_{side}",
        )
    uncounted = expr(
        "array_union(coalesce(silent_a, array()), coalesce(silent_b, array()))"
    )
    probes = pairs.where(col("baskets") + size(uncounted) >= min_support).select(
        "item_a", "item_b", "baskets", explode_outer(uncounted).alias("basket")
    )
    for side in "ab":
        membership = large_basket_items.selectExpr(
            "basket", f"item AS item_{side}", f"TRUE AS has_{side}"
        )
        probes = lookup_join(probes, membership, "basket", f"item_{side}")
    return probes.groupBy("item_a", "item_b").agg(
        expr("max(baskets) + count_if(has_a AND has_b) AS baskets")
    )
