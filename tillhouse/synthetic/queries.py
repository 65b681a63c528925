"""Generate test data modelled on the loader's Parquet tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.numbers import nan_to_null
from tillhouse.schemas import CUSTOMERS, ORDERS, PRODUCTS, ROW_NO, Layout
from tillhouse.sources.csv_sinks import read_csv, write_new_csv
from tillhouse.sources.scratch import new_output_folder
from tillhouse.sources.tables import read_exports, read_table
from tillhouse.synthetic import exports, faults
from tillhouse.synthetic.exports import SEED


def _write_and_read_back(
    df: DataFrame, layout: Layout, output_dir: str | None
) -> DataFrame:
    spark = df.sparkSession
    path = write_new_csv(
        df, output_dir or new_output_folder(spark, "synthetic"), layout.file_name
    )
    return read_csv(spark, path, df.schema)


def _raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "raw_orders")
    return orders.withColumns(
        {column: nan_to_null(column) for column in ("discount", "revenue")}
    )


def generate_customers(
    spark: SparkSession, data_dir: str, seed: int = SEED, output_dir: str | None = None
) -> DataFrame:
    """Write a synthetic customer export sized to match ``raw_customers``, and return its rows."""
    row_count = read_table(spark, data_dir, "raw_customers").count()
    return _write_and_read_back(
        exports.generate_customers(spark, row_count, seed), CUSTOMERS, output_dir
    )


def generate_products(
    spark: SparkSession, data_dir: str, seed: int = SEED, output_dir: str | None = None
) -> DataFrame:
    """Write a synthetic product export sized to match ``raw_products``, and return its rows."""
    row_count = read_table(spark, data_dir, "raw_products").count()
    return _write_and_read_back(
        exports.generate_products(spark, row_count, seed), PRODUCTS, output_dir
    )


def generate_orders(
    spark: SparkSession, data_dir: str, seed: int = SEED, output_dir: str | None = None
) -> DataFrame:
    """Write and return synthetic orders for the real customers and products, sized to match ``raw_orders``."""
    raw = read_exports(spark, data_dir)
    return _write_and_read_back(
        exports.generate_orders(raw.customers, raw.products, raw.orders.count(), seed),
        ORDERS,
        output_dir,
    )


def inject_values(
    spark: SparkSession, data_dir: str, rate: float = 0.004, seed: int = SEED
) -> DataFrame:
    """Return the raw order discounts, with a random sample overwritten by an invalid 200% discount."""
    orders = _raw_orders(spark, data_dir)
    corrupted_orders = faults.inject_values(
        orders, "discount", 2.0, rate, seed, identity=ROW_NO, flag="injected"
    )
    return corrupted_orders.select(ROW_NO, "order_id", "discount", "injected")


def inject_duplicates(
    spark: SparkSession, data_dir: str, rate: float = 0.01, seed: int = SEED
) -> DataFrame:
    """Return the raw orders plus exact duplicates of a random sample."""
    orders_with_duplicates = faults.inject_duplicates(
        _raw_orders(spark, data_dir), rate, seed, identity=ROW_NO
    )
    return orders_with_duplicates.select(ROW_NO, "is_copy", *ORDERS.columns)
