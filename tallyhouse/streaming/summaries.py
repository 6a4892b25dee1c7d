"""Streams that maintain monthly aggregates, retracting values superseded by corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import month_index
from tallyhouse.functions.money import UNROUNDED_MONEY_TYPE, round_money, total_money
from tallyhouse.functions.text import or_unknown, snake_case
from tallyhouse.incremental.upsert import SilverTable, note_affected
from tallyhouse.operators.combine import lookup_join
from tallyhouse.operators.standardize import with_snake_case_names
from tallyhouse.plans.cleaning import prune_columns, valid_rows
from tallyhouse.plans.facts import LINE_KEY, with_order_periods, with_sales_fields
from tallyhouse.plans.specs import get_table_spec
from tallyhouse.plans.summaries import MONTH_KEY
from tallyhouse.sources.catalog import ORDER_DETAIL, ORDER_HEADER
from tallyhouse.storage.keyed import DEFAULT_RANGES, Changes, IdRanges, KeyedTable
from tallyhouse.storage.lake import Lake
from tallyhouse.storage.table import Table
from tallyhouse.streaming.feeds import start_batches

MONTHLY_ORDERS_TABLE = "monthly_orders"
CATEGORY_SALES_TABLE = "category_monthly_sales"

CATEGORY_MONTH_KEY = ("product_category", *MONTH_KEY)
CATEGORY_SALES_INPUT_COLUMNS = (*CATEGORY_MONTH_KEY, "order_qty", "net_sales_amount")


def start_monthly_orders_stream(
    headers_df: DataFrame,
    lake: Lake,
    interval: str | None = None,
    ranges: IdRanges = DEFAULT_RANGES,
) -> StreamingQuery:
    """Maintain order counts, distinct customer counts and billed totals by month and status.

    Each micro-batch is upserted into a table of current orders. The previous and new months of its
    orders are then recomputed, because a distinct count cannot be updated by subtraction.
    Orders are stored with their month so file statistics can be used to skip unaffected months.
    """
    state_path = lake.state(MONTHLY_ORDERS_TABLE)
    summary_table = lake.gold_table(MONTHLY_ORDERS_TABLE)
    spec = get_table_spec(ORDER_HEADER.table)
    orders_table = KeyedTable(Table(state_path / "orders"), spec.key, ranges)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scope = orders_table.scope_of(batch_df)
        versions_df = orders_table.read(scope, like=batch_df).unionByName(batch_df)
        affected_df = note_affected(state_path, batch_id, versions_df.select("month"))
        affected_months = [row.month for row in affected_df.collect()]
        orders_table.upsert(batch_df, spec.version, scope)

        totals_df = _aggregate_monthly_orders(
            orders_table.table.read().where(col("month").isin(affected_months))
        )
        summary_table.settle()
        if summary_table.exists():
            is_unaffected = ~expr("order_year * 12 + order_month").isin(affected_months)
            totals_df = totals_df.unionByName(summary_table.read().where(is_unaffected))
        summary_table.replace(totals_df)

    required_cols = ("CustomerID", "OrderDate", "Status", "TotalDue")
    valid_df = prune_columns(valid_rows(headers_df, spec), spec, required_cols)
    orders_df = valid_df.withColumn("month", month_index("OrderDate"))
    return start_batches(orders_df, process_batch, state_path, interval)


def _aggregate_monthly_orders(orders_df: DataFrame) -> DataFrame:
    return (
        with_order_periods(with_snake_case_names(orders_df))
        .groupBy(*MONTH_KEY, "status")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("unique_customers"),
            total_money("total_due").alias("total_due"),
        )
    )


def start_category_sales_stream(
    lines_df: DataFrame,
    lake: Lake,
    interval: str | None = None,
    ranges: IdRanges = DEFAULT_RANGES,
) -> StreamingQuery:
    """Maintain line counts, units and net sales by category and month from streaming order lines.

    Silver orders and ``dim_product`` must be fully loaded first: lines with no matching order are
    dropped for good. Each micro-batch looks up only its own orders, products and previous lines.
    Its changes are added to the running totals, and the superseded lines' values are subtracted.
    """
    state_path = lake.state(CATEGORY_SALES_TABLE)
    spec = get_table_spec(ORDER_DETAIL.table)
    orders_table = SilverTable(lake, ORDER_HEADER, ranges).rows
    products_table = KeyedTable(lake.gold_table("dim_product"), ["product_id"], ranges)
    lines_table = KeyedTable(
        Table(state_path / "lines"),
        LINE_KEY,
        ranges,
        remembered=CATEGORY_SALES_INPUT_COLUMNS,
    )
    totals_table = Table(state_path / "totals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scope = lines_table.scope_of(batch_df)
        dates_df = with_snake_case_names(
            orders_table.read(scope).select("SalesOrderID", "OrderDate")
        )
        categories_df = products_table.read(products_table.scope_of(batch_df)).select(
            "product_id", "product_category"
        )
        sales_df = lookup_join(
            lookup_join(batch_df, dates_df, "sales_order_id", how="inner"),
            categories_df,
            "product_id",
        )
        sales_df = with_sales_fields(sales_df).withColumn(
            CATEGORY_MONTH_KEY[0], or_unknown(CATEGORY_MONTH_KEY[0])
        )
        incoming_df = sales_df.select(
            *batch_df.columns, *CATEGORY_MONTH_KEY, "net_sales_amount"
        )
        changes = lines_table.improvements(incoming_df, snake_case(spec.version), scope)
        _apply_batch_idempotently(totals_table, changes, batch_id)
        lines_table.write(changes)
        net_sales = round_money("net_sales_amount").alias("net_sales")
        summary_df = totals_table.read().select(
            *CATEGORY_MONTH_KEY, "line_count", "units_sold", net_sales
        )
        lake.gold_table(CATEGORY_SALES_TABLE).replace(summary_df)

    valid_df = with_snake_case_names(valid_rows(lines_df, spec))
    return start_batches(valid_df, process_batch, state_path, interval)


def _apply_batch_idempotently(
    totals_table: Table, changes: Changes, batch_id: int
) -> None:
    """Apply a micro-batch's changes to the unrounded totals, unless they were already applied."""

    def to_signed_deltas(lines_df: DataFrame, sign: int) -> DataFrame:
        return lines_df.selectExpr(
            *CATEGORY_MONTH_KEY,
            f"{sign}L AS line_count",
            f"{sign}L * order_qty AS units_sold",
            f"{'-' if sign < 0 else ''}net_sales_amount AS net_sales_amount",
        )

    superseded_df = changes.rows.where("old IS NOT NULL").select("old.*")
    combined_df = to_signed_deltas(changes.rows, 1).union(
        to_signed_deltas(superseded_df, -1)
    )
    totals_table.settle()
    if totals_table.exists():
        if not totals_table.read().where(col("batch") >= batch_id).isEmpty():
            return
        combined_df = combined_df.unionByName(totals_table.read().drop("batch"))
    totals_df = combined_df.groupBy(*CATEGORY_MONTH_KEY).agg(
        F.sum("line_count").alias("line_count"),
        F.sum("units_sold").alias("units_sold"),
        F.sum("net_sales_amount").cast(UNROUNDED_MONEY_TYPE).alias("net_sales_amount"),
    )
    totals_table.store(
        totals_df.where("line_count > 0").withColumn("batch", lit(batch_id))
    )
