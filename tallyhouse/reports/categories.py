"""Reports on the product category hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tallyhouse.functions.money import zero_if_null, total_money
from tallyhouse.operators.combine import lookup_join
from tallyhouse.operators.hierarchy import build_transitive_closure, resolve_root_paths
from tallyhouse.plans.model import SalesModel, open_model
from tallyhouse.storage.scratch import materialize


def _get_category_tree(model: SalesModel) -> DataFrame:
    return model.categories("parent_product_category_id").toDF(
        "node", "label", "parent"
    )


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the category tree into root, depth and path, and flag orphans and cycles."""
    return resolve_root_paths(
        _get_category_tree(open_model(spark, data_dir))
    ).selectExpr(
        "node AS product_category_id",
        "label AS product_category",
        "status AS tree_status",
        "root AS root_category_id",
        "array_size(labels) - 1 AS depth",
        "array_join(labels, ' > ') AS path",
    )


def category_tree_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales through the category tree so that each category includes its descendants."""
    model = open_model(spark, data_dir)
    tree = _get_category_tree(model)
    ancestors = build_transitive_closure(tree)
    product_nodes = model.product_labels.selectExpr(
        "product_id", "product_category_id AS node"
    )
    lines = lookup_join(
        model.sales_lines,
        product_nodes.where("node IS NOT NULL"),
        "product_id",
        how="inner",
    )
    lines = materialize(
        lines.select("sales_order_id", "node", "net_sales_amount"), compressed=True
    )
    # Sales are additive, so pre-aggregate per node. Only distinct order counts need a line-level join.
    node_sales = lines.groupBy("node").agg(F.sum("net_sales_amount").alias("net"))
    metrics = {
        "own_net_sales": total_money(expr("IF(node = ancestor, net, NULL)")),
        "subtree_net_sales": total_money("net"),
    }
    subtree_sales = (
        lookup_join(node_sales, ancestors, "node", how="inner")
        .groupBy("ancestor")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    order_counts = (
        lookup_join(lines, ancestors, "node", how="inner")
        .groupBy("ancestor")
        .agg(count_distinct("sales_order_id").alias("subtree_orders"))
    )
    subtree_sizes = ancestors.groupBy("ancestor").agg(
        count("*").alias("subtree_categories")
    )
    return (
        tree.selectExpr("node AS ancestor", "label AS product_category")
        .join(subtree_sizes, "ancestor")
        .join(subtree_sales, "ancestor", "left")
        .join(order_counts, "ancestor", "left")
        .withColumns(
            {name: zero_if_null(name) for name in (*metrics, "subtree_orders")}
        )
        .withColumnRenamed("ancestor", "product_category_id")
    )
