"""Schemas and readers for the loader's Parquet tables: three exports, two change feeds and raw branch CSV records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    RECEIVED_AT,
    ROW_NO,
    UPDATE_NO,
    UPDATED_AT,
    Exports,
)

# Run date for the built-in queries: the day after the last order date in the loader's tables.
SNAPSHOT_DATE = date(2024, 1, 2)

SCHEMAS = {
    "raw_customers": f"{ROW_NO} bigint, {CUSTOMERS.ddl}",
    "raw_products": f"{ROW_NO} bigint, {PRODUCTS.ddl}",
    "raw_orders": f"{ROW_NO} bigint, {ORDERS.ddl}, {RECEIVED_AT} timestamp_ntz",
    "customer_updates": f"{UPDATE_NO} bigint, {CUSTOMERS.ddl}, {UPDATED_AT} timestamp_ntz",
    "order_updates": f"{UPDATE_NO} bigint, {ORDERS.ddl}, {UPDATED_AT} timestamp_ntz",
    "csv_records": "record_no bigint, folder string, file_name string, record_text string",
}


def read_as(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or directory using the declared schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_as(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_exports(spark: SparkSession, data_dir: str) -> Exports:
    return Exports(
        *(read_table(spark, data_dir, f"raw_{name}") for name in Exports._fields)
    )
