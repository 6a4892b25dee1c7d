"""Key integrity and skew audits for the raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit

from tallyhouse.operators.combine import lookup_join, union_all
from tallyhouse.operators.compare import concat_matching_names
from tallyhouse.operators.rules import any_fails
from tallyhouse.operators.sketches import limit_sketch_partitions
from tallyhouse.plans.cleaning import standardize
from tallyhouse.plans.specs import TABLE_SPECS, get_table_spec
from tallyhouse.session import map_concurrently
from tallyhouse.sources import catalog
from tallyhouse.sources.catalog import SALES_SCHEMA, Source, TableName
from tallyhouse.sources.extracts import open_source

# (child table, foreign key column, parent table). The parent's key column has the same name.
FOREIGN_KEYS = (
    ("CustomerAddress", "CustomerID", "Customer"),
    ("CustomerAddress", "AddressID", "Address"),
    ("Product", "ProductCategoryID", "ProductCategory"),
    ("Product", "ProductModelID", "ProductModel"),
    ("SalesOrderHeader", "CustomerID", "Customer"),
    ("SalesOrderDetail", "SalesOrderID", "SalesOrderHeader"),
    ("SalesOrderDetail", "ProductID", "Product"),
)

# Index of each foreign key among those that reference the same parent table.
FOREIGN_KEY_INDEXES = {
    foreign_key: fk_index
    for parent in TABLE_SPECS
    for fk_index, foreign_key in enumerate(
        key for key in FOREIGN_KEYS if key[-1] == parent
    )
}

SKEW_PRONE_COLUMNS = (
    (catalog.ORDER_DETAIL, "ProductID"),
    (catalog.ORDER_HEADER, "CustomerID"),
    (catalog.CUSTOMER_ADDRESS, "CustomerID"),
)
# The sketch error is under 0.04% of the row count, so this threshold separates keys above 1% from
# those below 0.5%, and fewer than MAX_HOT_KEYS keys can reach it.
HOT_KEY_MIN_SHARE = 0.0075
MAX_HOT_KEYS = 200
MAX_TRACKED_KEYS = 10_000


def get_key_acceptance(source: Source, table_name: TableName) -> DataFrame:
    """Return each raw key, flagged ``accepted`` if any of its rows passes the quality rules."""
    spec = get_table_spec(table_name.table)
    standardized_df = standardize(source.read(table_name), spec)
    return standardized_df.groupBy(*spec.key).agg(
        bool_or(~any_fails(spec.rules)).alias("accepted")
    )


def validate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and orphaned keys in the raw sales tables.

    Each table is read once. A single shuffle then groups the rows for each primary key value with
    the rows that reference it through a foreign key.
    """
    source = open_source(spark, data_dir)
    references_df = union_all(
        map_concurrently(spark, partial(_extract_key_references, source), TABLE_SPECS)
    )
    key_counts_df = references_df.groupBy(
        "owner", "first_id", "second_id", "complete"
    ).agg(
        expr("count_if(link IS NULL) AS holders"),
        *(
            expr(f"count_if(link = {fk_index}) AS uses_{fk_index}")
            for fk_index in set(FOREIGN_KEY_INDEXES.values())
        ),
    )
    checks = []
    for table in TABLE_SPECS:
        checks.append((table, "null_key", table, "NOT complete", "holders"))
        checks.append(
            (table, "duplicate_key", table, "complete AND holders > 1", "holders - 1")
        )
    for (table, column, parent), fk_index in FOREIGN_KEY_INDEXES.items():
        checks.append(
            (
                table,
                f"orphan_{column}",
                parent,
                "complete AND holders = 0",
                f"uses_{fk_index}",
            )
        )
    stack_args = ", ".join(
        f"'{table}', '{check}', sum(IF(owner = {_get_table_index(key_table)} AND {condition}, {count_sql}, 0))"
        for table, check, key_table, condition, count_sql in checks
    )
    report_sql = (
        f"stack({len(checks)}, {stack_args}) AS (table_name, check_name, violations)"
    )
    return key_counts_df.selectExpr(report_sql).fillna({"violations": 0})


def _extract_key_references(source: Source, table: str) -> DataFrame:
    """Unpivot each row into one row for its primary key and one per foreign key.

    ``owner`` is the index of the table that defines the key. ``link`` is the foreign key index,
    or null for the primary key.
    """

    def build_key_sql(key_table: str, fk_index: int | str, *columns: str) -> str:
        not_null_sql = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        first_id, second_id, *_ = *columns, "0"
        return f"{_get_table_index(key_table)}, int({fk_index}), bigint({first_id}), bigint({second_id}), {not_null_sql}"

    key_exprs = [build_key_sql(table, "NULL", *TABLE_SPECS[table].key)] + [
        build_key_sql(parent, fk_index, column)
        for (child, column, parent), fk_index in FOREIGN_KEY_INDEXES.items()
        if child == table
    ]
    output_columns = "owner, link, first_id, second_id, complete"
    raw_df = source.read(TableName(SALES_SCHEMA, table))
    return raw_df.selectExpr(
        f"stack({len(key_exprs)}, {', '.join(key_exprs)}) AS ({output_columns})"
    )


def _get_table_index(table: str) -> int:
    return list(TABLE_SPECS).index(table)


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with conflicting raw rows, where deduplication discards information.

    ``latest_is_tied`` flags orders whose current row cannot be determined by modification time.
    """
    spec = get_table_spec(catalog.ORDER_HEADER.table)
    raw_df = open_source(spark, data_dir).read(catalog.ORDER_HEADER)
    duplicate_keys_df = raw_df.groupBy("SalesOrderID").count().where("count > 1")
    duplicates_df = standardize(
        lookup_join(raw_df, duplicate_keys_df, "SalesOrderID", how="semi"), spec
    )
    value_columns = [
        name
        for name in duplicates_df.columns
        if name not in ("SalesOrderID", "ModifiedDate")
    ]
    versions_df = duplicates_df.groupBy(*duplicates_df.columns).count()
    conflict_flags = {
        name: expr(
            f"min({name}) < max({name}) OR count({name}) BETWEEN 1 AND count(*) - 1"
        )
        for name in value_columns
    }
    # Detect ties by comparing the max and min value structs at the latest modification time.
    values_sql = f"struct({', '.join(value_columns)}) AS values"
    age_sql = "TIMESTAMP_NTZ '1970-01-01' - ModifiedDate"
    max_latest_sql = f"max(struct(ModifiedDate, {values_sql})).values"
    min_latest_sql = (
        f"min(struct(ModifiedDate IS NULL, {age_sql}, {values_sql})).values"
    )
    is_tied = expr(f"max(ModifiedDate) IS NULL OR {max_latest_sql} <> {min_latest_sql}")
    return (
        versions_df.groupBy(col("SalesOrderID").alias("sales_order_id"))
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("version_count"),
            concat_matching_names(conflict_flags).alias("differing_columns"),
            is_tied.alias("latest_is_tied"),
        )
        .where("differing_columns <> ''")
    )


def hot_keys(df: DataFrame, column: str) -> DataFrame:
    """Find values in about 1% or more of non-null rows, in one pass without shuffling by key."""
    return (
        limit_sketch_partitions(df.where(col(column).isNotNull()))
        .selectExpr(
            f"approx_top_k({column}, {MAX_HOT_KEYS}, {MAX_TRACKED_KEYS}) AS frequent",
            "count(*) AS total_rows",
        )
        .selectExpr("inline(frequent) AS (key_value, approx_rows)", "total_rows")
        .where(f"approx_rows >= total_rows * {HOT_KEY_MIN_SHARE}")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed product and customer keys in the large raw tables."""
    source = open_source(spark, data_dir)
    return union_all(
        hot_keys(source.read(name), column).select(
            lit(name.table).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for name, column in SKEW_PRONE_COLUMNS
    )
