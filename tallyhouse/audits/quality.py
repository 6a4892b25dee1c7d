"""Audits of data rejected by quality rules and date parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    trim,
    when,
)

from tallyhouse.audits.keys import get_key_acceptance
from tallyhouse.functions.dates import parse_timestamp
from tallyhouse.functions.text import quoted
from tallyhouse.operators.combine import union_all
from tallyhouse.operators.dedup import flag_first_per_key, build_dedup_order
from tallyhouse.operators.rules import Rule, all_pass, any_fails
from tallyhouse.operators.skew import SkewSplit
from tallyhouse.operators.standardize import get_date_string_columns
from tallyhouse.plans.cleaning import standardize, valid_rows
from tallyhouse.plans.specs import (
    SILVER_SCHEMAS,
    TABLE_SPECS,
    TableSpec,
    get_table_spec,
)
from tallyhouse.session import map_concurrently
from tallyhouse.sources.catalog import (
    EVENT_LOG,
    ORDER_DETAIL,
    ORDER_HEADER,
    SALES_SCHEMA,
    TableName,
)
from tallyhouse.sources.extracts import open_source
from tallyhouse.storage.lake import Lake

# Rejection reason for an order line, keyed by the column that failed validation.
LINE_REJECTION_REASONS = {
    "SalesOrderID": "null_order_id",
    "SalesOrderDetailID": "null_detail_id",
    "ProductID": "null_product_id",
    "OrderQty": "bad_quantity",
    "UnitPrice": "bad_price",
    "UnitPriceDiscount": "bad_discount",
}


def count_rule_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count failing rows per rule in one pass. A row is counted under every rule it fails."""
    rule_counts = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.kind).alias("rule"),
            expr("count(*) AS checked_rows"),
            count_if(rule.fails()).alias("failed_rows"),
        )
        for rule in rules
    ]
    return df.agg(array(*rule_counts).alias("counts")).select(inline("counts"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that fail each quality rule."""
    source = open_source(spark, data_dir)

    def build_table_report(table: str) -> DataFrame:
        spec = get_table_spec(table)
        standardized_df = standardize(source.read(TableName(SALES_SCHEMA, table)), spec)
        failures_df = count_rule_failures(
            standardized_df, spec.narrowed_to(standardized_df.columns).rules
        )
        return failures_df.select(lit(table).alias("table_name"), "*")

    tables_with_rules = [table for table, spec in TABLE_SPECS.items() if spec.rules]
    return union_all(map_concurrently(spark, build_table_report, tables_with_rules))


def count_cleaning_outcomes(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a single row with a table's source, rejected, duplicate and silver row counts."""
    effective_spec = spec.narrowed_to(raw_df.columns)
    key_columns = raw_df.columns if effective_spec.key is None else effective_spec.key
    key_counts_df = (
        standardize(raw_df, spec)
        .groupBy(*map(quoted, key_columns))
        .agg(
            count("*").alias("_rows"),
            count_if(all_pass(effective_spec.rules)).alias("_valid"),
        )
    )
    retained_count_sql = "least(_valid, 1)" if key_columns else "_valid"
    return key_counts_df.selectExpr(
        "sum(_rows) AS source_rows",
        "sum(_rows - _valid) AS rejected_rows",
        f"sum(_valid - {retained_count_sql}) AS duplicate_rows",
        f"sum({retained_count_sql}) AS silver_rows",
    ).fillna(0)


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows cleaning would drop from each table and why, without writing data."""
    source = open_source(spark, data_dir)

    def audit_table(name: TableName) -> DataFrame:
        return count_cleaning_outcomes(
            source.read(name), get_table_spec(name.table)
        ).select(
            lit(name.schema).alias("schema_name"),
            lit(name.table).alias("table_name"),
            "*",
        )

    return union_all(
        map_concurrently(spark, audit_table, source.tables(SILVER_SCHEMAS))
    )


def audit_date_parsing(raw_df: DataFrame) -> DataFrame:
    """Count null, parsed and unparseable values in each string column with a date-like name."""
    date_strings = {
        name: trim(quoted(name)) for name in get_date_string_columns(raw_df)
    }
    parsed_df = raw_df.select(
        *(text.alias(f"text_{i}") for i, text in enumerate(date_strings.values())),
        *(
            parse_timestamp(text).alias(f"parsed_{i}")
            for i, text in enumerate(date_strings.values())
        ),
    )
    parse_stats = [
        struct(
            lit(name).alias("column_name"),
            expr(f"count(*) - count(text_{i}) AS null_rows"),
            expr(f"count(parsed_{i}) AS parsed_rows"),
            expr(f"count(text_{i}) - count(parsed_{i}) AS failed_rows"),
            expr(f"min(parsed_{i}) AS min_value"),
            expr(f"max(parsed_{i}) AS max_value"),
        )
        for i, name in enumerate(date_strings)
    ]
    return parsed_df.agg(array(*parse_stats).alias("outcomes")).select(
        inline("outcomes")
    )


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timestamp parsing results for the order header and event log date columns."""
    source = open_source(spark, data_dir)
    return union_all(
        audit_date_parsing(source.read(name)).select(
            lit(name.table).alias("table_name"), "*"
        )
        for name in (ORDER_HEADER, EVENT_LOG)
    )


def quarantine_order_lines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine raw order lines excluded from the sales fact, with their first rejection reason.

    The quarantine and fact row counts add up exactly to the raw row count.
    """
    source = open_source(spark, data_dir)
    spec = get_table_spec(ORDER_DETAIL.table)
    raw_df = source.read(ORDER_DETAIL)
    rejection_reason = coalesce(
        *(
            when(rule.fails(), LINE_REJECTION_REASONS[rule.column])
            for rule in spec.rules
        )
    )
    invalid_df = raw_df.where(any_fails(spec.rules)).withColumn(
        "reason", rejection_reason
    )

    dedup_order = build_dedup_order(raw_df, spec.key, spec.version)
    valid_split = (
        SkewSplit.by_key(raw_df, "SalesOrderID")
        .transform(valid_rows, spec)
        .transform(flag_first_per_key, spec.key, dedup_order, "kept")
        .join(get_key_acceptance(source, ORDER_HEADER), "SalesOrderID", "left")
    )
    classified_df = valid_split.rows().selectExpr(
        *raw_df.columns,
        """CASE WHEN NOT kept THEN 'duplicate'
                WHEN accepted IS NULL THEN 'missing_order'
                WHEN NOT accepted THEN 'rejected_order' END AS reason""",
    )
    quarantine_df = invalid_df.unionByName(classified_df.where("reason IS NOT NULL"))
    return Lake(spark, root).quarantine.table(ORDER_DETAIL).store(quarantine_df)
