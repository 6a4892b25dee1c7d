"""Insert a batch of products into the source and propagate them to the product view.

Extracts are read-only, so these jobs insert into a copy under ``<root>/source``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, localtimestamp

from tallyhouse.jobs.refresh import refresh
from tallyhouse.operators.series import Series
from tallyhouse.session import map_concurrently
from tallyhouse.sources.catalog import (
    PRODUCT,
    PRODUCT_CATEGORY,
    PRODUCT_MODEL,
    TableName,
)
from tallyhouse.sources.database import DatabaseTable
from tallyhouse.sources.extracts import ExtractFolder
from tallyhouse.storage.lake import Lake, Layer
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.table import Table

REQUESTS_FILE = "new_product.parquet"


def insert_products(
    product_table: Table | DatabaseTable, requests_df: DataFrame
) -> DataFrame:
    """Append one product per request, without validation, and return the new rows as stored.

    Ids continue from the current maximum in ``RequestID`` order. Each row gets a new GUID and
    the insert timestamp. Columns are matched by name, and missing columns are set to null.
    """
    existing_df = product_table.read()
    max_id = existing_df.agg(F.max("ProductID")).first()[0] or 0
    numbered_df = (
        Series.arrange(requests_df, ["RequestID"]).with_position("position").rows()
    )
    generated_columns = {
        "ProductID": col("position") + max_id,
        "rowguid": expr("uuid()"),
        "ModifiedDate": localtimestamp(),
    }
    product_table.append(
        numbered_df.withColumns(generated_columns).to(existing_df.schema)
    )
    return product_table.read().where(col("ProductID") > max_id)


def append_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert the pending products, generating their ids, GUIDs and modification timestamps."""
    extracts = ExtractFolder(spark, data_dir)
    source = _create_writable_copy(extracts, Lake(spark, root), PRODUCT)
    return insert_products(source.table(PRODUCT), extracts.read_file(REQUESTS_FILE))


def new_product_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the product view before and after inserting products, and flag the new ones."""
    extracts = ExtractFolder(spark, data_dir)
    lake = Lake(spark, root)
    source = _create_writable_copy(
        extracts, lake, PRODUCT, PRODUCT_CATEGORY, PRODUCT_MODEL
    )

    def refresh_product_view() -> DataFrame:
        refresh(source, lake, gold_tables=["dim_product"])
        return spark.table("dim_product").drop("gold_processed_at")

    existing_df = materialize(
        refresh_product_view().selectExpr("product_id", "FALSE AS is_new")
    )
    insert_products(source.table(PRODUCT), extracts.read_file(REQUESTS_FILE))
    return (
        refresh_product_view()
        .join(existing_df, "product_id", "left")
        .fillna({"is_new": True})
    )


def _create_writable_copy(
    extracts: ExtractFolder, lake: Lake, *names: TableName
) -> Layer:
    layer = Layer(lake.root / "source")
    map_concurrently(
        lake.spark, lambda name: layer.table(name).replace(extracts.read(name)), names
    )
    return layer
