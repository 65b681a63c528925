"""Entry points that run the analyses and approximate aggregations on the loader's Parquet tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.insights import customers, estimates, merchandise
from tillhouse.plans.star import Star
from tillhouse.sources.scratch import new_output_folder
from tillhouse.sources.stored_table import StoredTable
from tillhouse.sources.tables import read_table


def discount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discounts by category and channel."""
    return merchandise.discount_summary(
        Star.from_tables(spark, data_dir).sales("category")
    )


def brand_gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin after discounts by category and brand."""
    star = Star.from_tables(spark, data_dir)
    return merchandise.brand_gross_margin(star.orders, star.products)


def category_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly revenue per category and the change from its previous week with sales."""
    return merchandise.category_weekly_growth(
        Star.from_tables(spark, data_dir).sales("category")
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each category and year."""
    return merchandise.top_products_per_category(
        Star.from_tables(spark, data_dir).sales("category")
    )


def signup_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly active customers and revenue for each signup-year cohort."""
    star = Star.from_tables(spark, data_dir)
    return customers.signup_cohort_revenue(star.sales(), star.customers)


def customer_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, spend, recency and spend rank for every customer."""
    star = Star.from_tables(spark, data_dir)
    return customers.customer_value_profile(star.orders, star.customers, star.run_date)


def approx_total_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall KPIs with approximate distinct counts."""
    return estimates.approx_total_kpis(Star.from_tables(spark, data_dir).sales())


def approx_active_customers(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Write monthly customer sketches, then use the stored sketches to estimate active customers per period."""
    sketch_table = StoredTable(
        spark, table_dir or new_output_folder(spark, "customer-sketches")
    )
    sketch_table.replace(
        estimates.monthly_customer_sketches(Star.from_tables(spark, data_dir).orders),
        key="month",
    )
    return estimates.active_customers(sketch_table.read())


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent customer and product IDs (heavy hitters) in the raw order export."""
    return estimates.frequent_keys(
        read_table(spark, data_dir, "raw_orders"), ["customer_id", "product_id"]
    )
