"""Aggregations for the sales dashboard."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    sqrt,
    struct,
    when,
    year,
)

from tallyhouse.functions.money import zero_if_null, safe_divide, total_money
from tallyhouse.functions.text import UNKNOWN, or_unknown
from tallyhouse.operators.combine import lookup_join, union_all
from tallyhouse.plans.dimensions import PLACE_COLUMNS
from tallyhouse.plans.model import open_model
from tallyhouse.storage.scratch import materialize

Selection = Mapping[str, Collection[str]]

FILTER_COLUMNS = ("title", "gender", "product_category")
DEFAULT_SELECTION: Selection = {
    "title": ("Ms.", "Dr."),
    "gender": ("F", UNKNOWN),
    "product_category": ("Tents", "Lanterns", "Kayaks"),
}


def sales_overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total net sales and the order, product, category and customer counts."""
    model = open_model(spark, data_dir)
    kpis = union_all(
        [
            model.order_sales.agg(
                zero_if_null(total_money("net_sales_amount")).alias("total_net_sales"),
                count("*").alias("total_orders"),
            ),
            model.product_labels.agg(
                count("*").alias("product_count"),
                count_distinct("product_category_id").alias("category_count"),
            ),
            model.customers().agg(count("*").alias("customer_count")),
        ]
    )
    return kpis.agg(*(F.max(name).alias(name) for name in kpis.columns))


def customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of customers by title, by gender and by country."""
    counts = (
        open_model(spark, data_dir)
        .customer_profiles.unpivot(
            [], ["title", "gender", "country_region"], "attribute", "value"
        )
        .groupBy("attribute", or_unknown("value").alias("attribute_value"))
        .agg(count("*").alias("customers"))
    )
    total_customers = F.sum("customers").over(Window.partitionBy("attribute"))
    return counts.withColumn("share", safe_divide(col("customers"), total_customers))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate products sold, orders, units and net sales by category name."""
    model = open_model(spark, data_dir)
    id_columns = ("product_id", "sales_order_id")
    subtotals = (
        model.with_category_label(model.sales_lines)
        .groupingSets(
            [["product_category", name] for name in id_columns],
            "product_category",
            *id_columns,
        )
        .agg(*_build_sales_aggregates())
    )
    is_product = col("product_id").isNotNull()
    return subtotals.groupBy("product_category").agg(
        count("product_id").alias("products_sold"),
        count("sales_order_id").alias("order_count"),
        F.sum(when(is_product, col("order_qty"))).alias("units_sold"),
        total_money(when(is_product, col("net_sales_amount"))).alias("net_sales"),
    )


def sales_slice(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    by: Sequence[str] = FILTER_COLUMNS,
) -> DataFrame:
    """Filter sales by a dashboard selection and aggregate them by the ``by`` columns.

    ``selection`` maps any of ``FILTER_COLUMNS`` to the values to keep. Missing values are treated
    as ``Unknown``.
    """
    if invalid_columns := set(selection) - set(FILTER_COLUMNS):
        raise ValueError(
            f"Cannot select by {sorted(invalid_columns)}; the filters are {FILTER_COLUMNS}."
        )
    model = open_model(spark, data_dir)
    categories = model.product_labels.select("product_id", "product_category")
    lines = _filter_by_dimension(model.sales_lines, categories, "product_id", selection)
    lines = _filter_by_dimension(
        lines, model.customers("title", "gender"), "customer_id", selection
    )
    per_order = lines.groupBy("sales_order_id", "customer_id", *by).agg(
        *_build_sales_aggregates()
    )
    order_count = count("*").alias("orders")
    per_customer = per_order.groupBy("customer_id", *by).agg(
        order_count, *_build_sales_aggregates()
    )
    return per_customer.groupBy(*by).agg(
        zero_if_null(F.sum("orders")).alias("order_count"),
        count("customer_id").alias("customer_count"),
        F.sum("order_qty").alias("units_sold"),
        total_money("net_sales_amount").alias("net_sales"),
    )


def _build_sales_aggregates() -> list[Column]:
    """Sum units and unrounded net sales, keeping the column names for re-aggregation."""
    return [F.sum(name).alias(name) for name in ("order_qty", "net_sales_amount")]


def _filter_by_dimension(
    lines: DataFrame, dimension: DataFrame, join_key: str, selection: Selection
) -> DataFrame:
    """Join a dimension to the sales lines and filter on the selected attribute values."""
    attributes = {
        name: or_unknown(name) for name in dimension.columns if name != join_key
    }
    filters = {name: list(selection[name]) for name in attributes if name in selection}
    # If unmatched lines cannot qualify, an inner join lets Spark filter the dimension first.
    join_type = (
        "left" if all(UNKNOWN in values for values in filters.values()) else "inner"
    )
    lines = lookup_join(lines, dimension, join_key, how=join_type).withColumns(
        attributes
    )
    for name, values in filters.items():
        lines = lines.where(col(name).isin(values))
    return lines


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over the dashboard's three filter columns, with all subtotals.

    A rolled-up column is null, and adds 4 (title), 2 (gender) or 1 (category) to
    ``grouping_level``.

    Each order has one customer and each customer has one title and gender, so distinct counts are
    additive across those two columns. Sales lines are therefore only aggregated with and without
    category, and the other subtotals are rolled up from those base aggregates.
    """
    model = open_model(spark, data_dir)
    measures = _build_sales_aggregates()
    order_keys = ["sales_order_id", "customer_id"]
    per_customer = (
        model.with_category_label(model.sales_lines)
        .groupingSets(
            [[*order_keys, "product_category"], order_keys],
            *order_keys,
            "product_category",
        )
        .agg(*measures)
        .groupBy("customer_id", "product_category")
        .agg(count("*").alias("orders"), *measures)
    )
    base_totals = (
        lookup_join(per_customer, model.customers("title", "gender"), "customer_id")
        .withColumns({"title": or_unknown("title"), "gender": or_unknown("gender")})
        .groupBy(*FILTER_COLUMNS)
        .agg(
            F.sum("orders").alias("orders"),
            count("customer_id").alias("customers"),
            *measures,
        )
    )
    grouping_sets = (["title", "gender"], ["title"], ["gender"], [])
    cube = base_totals.groupingSets(
        [[*names, "product_category"] for names in grouping_sets], *FILTER_COLUMNS
    ).agg(
        F.sum("orders").alias("order_count"),
        F.sum("customers").alias("customer_count"),
        F.sum("order_qty").alias("units_sold"),
        total_money("net_sales_amount").alias("net_sales"),
    )
    level_sql = "4 * int(title IS NULL) + 2 * int(gender IS NULL) + int(product_category IS NULL)"
    return cube.selectExpr(f"{level_sql} AS grouping_level", "*")


def category_gender_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gender's likelihood of buying from a category with that of other customers.

    ``reach`` is the share of a gender's customers who have bought from the category, and ``lift``
    is its ratio to that share among all other customers. A ``z_score`` between -2 and 2 means the
    difference is not statistically significant. Each customer is counted once, so large accounts
    cannot bias the result. Every category with a known buyer has a row for every gender, including
    genders with no buyers.
    """
    model = open_model(spark, data_dir)
    customers = model.customers("gender").withColumn("gender", or_unknown("gender"))
    gender_counts = materialize(
        customers.groupBy("gender").agg(count("*").alias("customers"))
    )
    total_customers = gender_counts.agg(F.sum("customers")).first()[0] or 0

    lines = model.with_category_label(model.ordered_products)
    customer_categories = lines.select("customer_id", "product_category").distinct()
    buyer_counts = materialize(
        lookup_join(customer_categories, customers, "customer_id", how="inner")
        .groupBy("product_category", "gender")
        .agg(count("*").alias("buyers"))
    )
    all_pairs = (
        buyer_counts.groupBy("product_category")
        .agg(F.sum("buyers").alias("all_buyers"))
        .select("*", inline(gender_counts.agg(collect_list(struct("*"))).scalar()))
    )
    dense_counts = all_pairs.join(
        buyer_counts, ["product_category", "gender"], "left"
    ).fillna({"buyers": 0})

    group_size = col("customers")
    others_size = total_customers - col("customers")
    reach = safe_divide(col("buyers"), group_size)
    reach_of_others = safe_divide(col("all_buyers") - col("buyers"), others_size)
    pooled_reach = safe_divide(col("all_buyers"), lit(total_customers))
    standard_error = sqrt(
        safe_divide(
            pooled_reach * (1 - pooled_reach) * total_customers / group_size,
            others_size,
        )
    )
    return dense_counts.select(
        *buyer_counts.columns,
        "customers",
        reach.alias("reach"),
        safe_divide(reach, reach_of_others).alias("lift"),
        safe_divide(reach - reach_of_others, standard_error).alias("z_score"),
    )


def sales_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up customers, orders and net sales by country, state and city, with a grand total."""
    model = open_model(spark, data_dir)
    per_customer = model.order_sales.groupBy("customer_id").agg(
        count("*").alias("orders"), F.sum("net_sales_amount").alias("net_sales_amount")
    )
    geo_rollup = (
        per_customer.join(model.dim_customer, "customer_id", "left")
        .withColumns({name: or_unknown(name) for name in PLACE_COLUMNS})
        .rollup("country_region", "state_province", "city")
        .agg(
            count("customer_id").alias("customer_count"),
            F.sum("orders").alias("order_count"),
            total_money("net_sales_amount").alias("net_sales"),
        )
    )
    return geo_rollup.selectExpr(
        """CASE WHEN city IS NOT NULL THEN 'city'
                WHEN state_province IS NOT NULL THEN 'state'
                WHEN country_region IS NOT NULL THEN 'country'
                ELSE 'total' END AS geo_level""",
        "*",
    )


def sales_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, net sales and billed totals by seller and year.

    Online orders have no seller and form one row per year. Orders without lines are included.
    """
    model = open_model(spark, data_dir)
    measures = {
        "order_count": count("*"),
        "customer_count": count_distinct("customer_id"),
        "net_sales": total_money("net_sales_amount"),
        "freight": total_money("freight"),
        "total_due": total_money("total_due"),
    }
    totals = (
        model.orders("customer_id", "seller_id", "order_date", "freight", "total_due")
        .groupBy("seller_id", year("order_date").alias("order_year"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return totals.join(model.dim_seller, "seller_id", "left").select(
        "seller_id", "order_year", "seller_name", "country_region", *measures
    )
