"""Recommend products to each customer using association rules mined from past orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from tallyhouse.functions.dates import to_calendar_date
from tallyhouse.operators.combine import lookup_join, union_all
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.frequent_pairs import frequent_pairs
from tallyhouse.operators.series import Series
from tallyhouse.plans.model import open_model
from tallyhouse.storage.scratch import materialize

HOLDOUT_START_DATE = date(2024, 7, 1)

PLACES_PER_PAGE = 10_000


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    first_unseen_day: date = HOLDOUT_START_DATE,
    offers: int = 5,
    min_shared_orders: int = 2,
    min_confidence: float = 0.05,
) -> DataFrame:
    """Recommend products that each known customer hasn't bought, based on earlier purchases.

    All products in an order count as co-occurring, regardless of its size or line sequence.
    A rule A -> B requires the products to co-occur in at least ``min_shared_orders`` orders, and
    in at least a ``min_confidence`` fraction of the orders containing A.
    """
    model = open_model(spark, data_dir)
    order_items_df = (
        model.ordered_products.where(to_calendar_date("order_date") < first_unseen_day)
        .groupBy("sales_order_id", "customer_id", "product_id")
        .agg(F.min("sales_order_detail_id").alias("line"))
    )
    order_items_df = lookup_join(
        order_items_df, model.products(), "product_id", how="semi"
    )
    order_items_df = materialize(
        lookup_join(order_items_df, model.customers(), "customer_id", how="semi")
    )
    return recommend(
        order_items_df,
        _mine_association_rules(
            order_items_df, offers, min_shared_orders, min_confidence
        ),
        offers,
    )


def recommend(order_items_df: DataFrame, rules_df: DataFrame, offers: int) -> DataFrame:
    """Rank recommendations per customer from rows of ``customer_id`` and ``product_id``.

    A product's score is the summed confidence of all rules that lead to it from the customer's
    purchases. Best sellers fill any remaining slots with negative scores, so a customer gets fewer
    than ``offers`` recommendations only when no candidate products remain.
    """
    purchases_df = materialize(
        order_items_df.select("customer_id", "product_id").distinct()
    )
    candidates_df = lookup_join(
        purchases_df, rules_df, "product_id", how="inner"
    ).selectExpr("customer_id", "suggestion AS product_id", "confidence")
    owned_df = purchases_df.withColumn("owned", lit(True))
    # The join with the rules fans out each task's rows, so repartition before aggregating.
    scores_df = (
        union_all([candidates_df, _get_best_sellers(purchases_df, offers), owned_df])
        .repartition("customer_id", "product_id")
        .groupBy("customer_id", "product_id")
        .agg(
            expr("double(coalesce(sum(confidence), -min(place))) AS score"),
            count("owned").alias("owned"),
        )
        .where("owned = 0")
    )
    order_by = [desc("score"), "product_id"]
    return top_n_per_key(
        scores_df, ["customer_id"], order_by, offers, "offer_rank"
    ).select("customer_id", "offer_rank", "product_id", "score")


def _mine_association_rules(
    order_items_df: DataFrame, offers: int, min_orders: int, min_confidence: float
) -> DataFrame:
    """Return ``product_id`` -> ``suggestion`` rules, with decimal confidence for deterministic sums.

    Products that appear in exactly the same orders form a bundle, so a customer has bought either
    all of them or none. The lowest product id represents the bundle as the antecedent, with the
    summed confidence of its members. As consequents the members tie, so only the ``offers`` lowest
    ids can be recommended.
    """
    products_df = materialize(
        order_items_df.groupBy("product_id").agg(
            count("*").alias("orders"),
            expr("bit_xor(xxhash64(sales_order_id)) AS hash"),
            expr("bit_xor(xxhash64(1, sales_order_id)) AS other_hash"),
        )
    )
    bundle_key = ["orders", "hash", "other_hash"]
    bundles_df = materialize(
        products_df.groupBy(bundle_key).agg(
            F.min("product_id").alias("item"), count("*").alias("products")
        )
    )
    basket_items_df = order_items_df.selectExpr(
        "sales_order_id AS basket", "product_id AS item"
    )
    pairs_df = frequent_pairs(
        materialize(lookup_join(basket_items_df, bundles_df, "item", how="semi")),
        min_orders,
    )
    both_directions_expr = "stack(2, item_a, item_b, item_b, item_a) AS (item, other)"
    directed_pairs_df = pairs_df.selectExpr(both_directions_expr, "baskets")
    confidence = col("baskets") / col("orders")
    rules_df = (
        lookup_join(directed_pairs_df, bundles_df, "item", how="inner")
        .where(confidence >= min_confidence)
        .withColumn("confidence", confidence.cast("decimal(7,6)") * col("products"))
        .selectExpr("item AS product_id", "other", "confidence")
    )
    top_members_df = top_n_per_key(
        products_df, bundle_key, ["product_id"], offers, "place"
    )
    consequents_df = lookup_join(
        top_members_df, bundles_df, *bundle_key, how="inner"
    ).selectExpr("item AS other", "product_id AS suggestion")
    return lookup_join(rules_df, consequents_df, "other", how="inner").drop("other")


def _get_best_sellers(purchases_df: DataFrame, offers: int) -> DataFrame:
    """Return enough best sellers per customer to leave ``offers`` after excluding their purchases.

    Ranks are generated in pages so that a very large account is spread across several tasks.
    """
    popularity_df = purchases_df.groupBy("product_id").agg(
        (-count("*")).alias("most_first")
    )
    ranked_df = (
        Series.arrange(popularity_df, ["most_first", "product_id"])
        .with_position("place")
        .rows()
    )
    required_ranks_df = (
        purchases_df.groupBy("customer_id")
        .agg((count("*") + offers).alias("last_place"))
        .selectExpr("*", f"explode(sequence(1, last_place, {PLACES_PER_PAGE})) AS top")
        .repartition("customer_id", "top")
        .selectExpr(
            "customer_id",
            f"explode(sequence(top, least(top + {PLACES_PER_PAGE} - 1, last_place))) AS place",
        )
    )
    return lookup_join(required_ranks_df, ranked_df, "place", how="inner").select(
        "customer_id", "product_id", "place"
    )
