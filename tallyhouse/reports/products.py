"""Product performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, desc, expr, isnull

from tallyhouse.functions.money import safe_divide, total_money
from tallyhouse.functions.text import or_unknown
from tallyhouse.operators.combine import lookup_join
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.frequent_pairs import frequent_pairs
from tallyhouse.operators.series import Series
from tallyhouse.plans.model import open_model
from tallyhouse.plans.summaries import aggregate_by_product
from tallyhouse.storage.scratch import materialize

# ABC thresholds: exclusive upper bounds on the cumulative sales share of higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_products_by_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products in each category by net sales."""
    products = open_model(spark, data_dir).product_sales_summary.withColumn(
        "product_category", or_unknown("product_category")
    )
    sort_order = [desc("net_sales"), "product_id"]
    return top_n_per_key(
        products, ["product_category"], sort_order, count, "sales_rank"
    ).select(
        "product_category",
        "sales_rank",
        "product_id",
        "product_name",
        "units_sold",
        "net_sales",
    )


def product_catalog_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize product counts, price range and unsold products by category.

    The median is exact. For an even number of prices, it is the lower of the two middle values.
    """
    model = open_model(spark, data_dir)
    category_columns = ("product_category_id", "product_category")
    sold_products = model.ordered_products.selectExpr(
        "product_id", "TRUE AS sold"
    ).distinct()
    products = materialize(
        model.dim_product.join(sold_products, "product_id", "left").select(
            *category_columns, "product_model_id", "list_price", "sold"
        )
    )
    counts = {
        "product_count": F.count("*"),
        "model_count": count_distinct("product_model_id"),
        "unsold_products": count_if(isnull("sold")),
        "unpriced_products": count_if(isnull("list_price")),
    }
    overview = products.groupBy(*category_columns).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min("list_price").alias("min_list_price"),
        F.max("list_price").alias("max_list_price"),
    )
    overview = lookup_join(
        overview,
        _compute_median_prices(products),
        "product_category_id",
        match_nulls=True,
    )
    return overview.select(
        *category_columns,
        *counts,
        "min_list_price",
        "median_list_price",
        "max_list_price",
    )


def _compute_median_prices(products: DataFrame) -> DataFrame:
    price_groups = products.where("list_price IS NOT NULL").groupBy(
        "product_category_id", "list_price"
    )
    return (
        Series.arrange(
            price_groups.count(), ["list_price"], keys=["product_category_id"]
        )
        .with_running_sum("at_or_below", "count")
        .with_total("priced", "count")
        .rows()
        .where("2 * at_or_below >= priced")
        .groupBy("product_category_id")
        .agg(F.min("list_price").alias("median_list_price"))
    )


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin over standard cost per product and year; null where the cost is unknown."""
    model = open_model(spark, data_dir)
    net_sales = col("net_sales_amount")
    cost = col("order_qty") * col("standard_cost")
    totals = (
        lookup_join(model.sales_lines, model.products("standard_cost"), "product_id")
        .groupBy("product_id", "order_year")
        .agg(
            total_money(net_sales).alias("net_sales"),
            total_money(cost).alias("total_cost"),
            total_money(net_sales - cost).alias("margin"),
            F.sum((net_sales < cost).cast("int")).alias("lines_below_cost"),
        )
    )
    return totals.select(
        "product_id",
        "order_year",
        "net_sales",
        "total_cost",
        "margin",
        safe_divide(col("margin"), col("net_sales")).alias("margin_rate"),
        "lines_below_cost",
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with positive net sales and assign ABC classes by cumulative sales share.

    Products are class A until 80% of sales is covered, then class B until 95%, then class C.
    """
    products = (
        aggregate_by_product(open_model(spark, data_dir).sales_lines)
        .where("net_sales > 0")
        .selectExpr("product_id", "net_sales", "-net_sales AS best_first")
    )
    ranked = (
        Series.arrange(products, ["best_first", "product_id"])
        .with_position("sales_rank")
        .with_running_sum("so_far", "net_sales")
        .with_total("total", "net_sales")
        .rows()
    )
    abc_class = expr(
        f"""CASE WHEN (so_far - net_sales) * 100 < total * {CLASS_A_PERCENT} THEN 'A'
                 WHEN (so_far - net_sales) * 100 < total * {CLASS_B_PERCENT} THEN 'B'
                 ELSE 'C' END"""
    )
    return ranked.select(
        "product_id",
        "net_sales",
        "sales_rank",
        safe_divide(col("so_far"), col("total")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders.

    Confidence is the share of one product's orders that also contain the other. Lift is the ratio
    of the pair's order count to the count expected if purchases were independent.
    """
    lines = open_model(spark, data_dir).ordered_products
    basket_items = materialize(
        lines.selectExpr("sales_order_id AS basket", "product_id AS item").distinct()
    )
    total_orders = basket_items.select("basket").distinct().count()
    return frequent_pairs(basket_items, min_orders).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "baskets / baskets_a AS confidence_a_to_b",
        "baskets / baskets_b AS confidence_b_to_a",
        f"double(baskets) * {total_orders} / (double(baskets_a) * baskets_b) AS lift",
    )
