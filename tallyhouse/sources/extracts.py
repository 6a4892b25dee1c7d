"""Read Parquet extracts of the sales database, stored as one file or folder per table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import configure_task_sizes
from tallyhouse.sources import catalog
from tallyhouse.sources.catalog import Source, TableName
from tallyhouse.storage.lake import Lake
from tallyhouse.storage.paths import StoragePath

EXTRACT_FILES = {
    catalog.CUSTOMER: "raw_customer.parquet",
    catalog.ADDRESS: "raw_address.parquet",
    catalog.CUSTOMER_ADDRESS: "raw_customer_address.parquet",
    catalog.PRODUCT: "raw_product.parquet",
    catalog.PRODUCT_CATEGORY: "raw_product_category.parquet",
    catalog.PRODUCT_MODEL: "raw_product_model.parquet",
    catalog.ORDER_HEADER: "raw_order_header.parquet",
    catalog.ORDER_DETAIL: "raw_order_detail.parquet",
    catalog.EVENT_LOG: "raw_event_log.parquet",
    catalog.SELLER: "raw_seller.parquet",
}


class ExtractFolder:
    """A read-only source backed by the files listed in ``EXTRACT_FILES``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = StoragePath(spark, folder)
        extract_paths = (
            self.folder / file_name for file_name in EXTRACT_FILES.values()
        )
        configure_task_sizes(spark, sum(path.usage().bytes for path in extract_paths))

    def tables(self, schemas: Collection[str] | None = None) -> list[TableName]:
        """List tables that have an extract, optionally filtered by schema."""
        existing_files = set(self.folder.names())
        if existing_files.isdisjoint(EXTRACT_FILES.values()):
            raise FileNotFoundError(f"There are no extracts in {self.folder}.")
        return [
            name
            for name, file_name in EXTRACT_FILES.items()
            if file_name in existing_files
            and (schemas is None or name.schema in schemas)
        ]

    def read(self, name: TableName) -> DataFrame:
        """Read a full table."""
        return self.read_file(EXTRACT_FILES[name])

    def read_file(self, file_name: str) -> DataFrame:
        """Read any Parquet file or folder in the extract folder."""
        return self.spark.read.parquet((self.folder / file_name).pattern)


def open_source(spark: SparkSession, data_dir: str) -> Source:
    """Return a source for the raw tables in ``data_dir``, an extract folder or a data lake root."""
    bronze = Lake(spark, data_dir).bronze
    if not bronze.path.exists():
        return ExtractFolder(spark, data_dir)
    configure_task_sizes(spark, bronze.size())
    return bronze
