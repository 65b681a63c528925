"""The retail model's tables and reports, computed directly from the loader's Parquet tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import aggregates, dashboard, reports
from tillhouse.plans.measures import customer_totals, product_totals
from tillhouse.plans.star import Star


def _load_product_totals(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    star = Star.from_tables(spark, data_dir)
    return product_totals(star.orders, star.dim_products, *attributes)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated customers with median-imputed ages, malformed emails nulled and text normalized."""
    return Star.from_tables(spark, data_dir).clean_customers


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a brand and margin, excluding those with zero or negative prices."""
    return Star.from_tables(spark, data_dir).clean_products


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, cleaned orders with revenue outliers flagged."""
    return Star.from_tables(spark, data_dir).clean_orders


def build_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension."""
    return Star.from_tables(spark, data_dir).dim_customers


def build_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension."""
    return Star.from_tables(spark, data_dir).dim_products


def build_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table."""
    return Star.from_tables(spark, data_dir).fact_orders


def agg_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered orders and unrounded revenue by month."""
    return aggregates.monthly_revenue(Star.from_tables(spark, data_dir).sales())


def agg_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered units and unrounded revenue by category."""
    return aggregates.category_revenue(
        _load_product_totals(spark, data_dir, "category")
    )


def agg_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by delivered spend, including their ids."""
    star = Star.from_tables(spark, data_dir)
    return aggregates.top_customers(star.sales(), star.customers)


def agg_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product listings by delivered revenue, including their ids."""
    star = Star.from_tables(spark, data_dir)
    return aggregates.top_products(star.sales(), star.dim_products)


def agg_quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered revenue by quarter, with the quarter-over-quarter change."""
    return aggregates.quarterly_growth(Star.from_tables(spark, data_dir).sales())


def agg_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unrounded delivered revenue by customer segment."""
    star = Star.from_tables(spark, data_dir)
    return aggregates.segment_revenue(
        customer_totals(star.sales(), star.customers, "segment")
    )


def total_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall KPIs for delivered orders."""
    return reports.total_kpis(Star.from_tables(spark, data_dir).sales())


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders and revenue by month."""
    return reports.monthly_revenue(Star.from_tables(spark, data_dir).sales())


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by delivered spend."""
    star = Star.from_tables(spark, data_dir)
    return reports.top_customers(star.sales(), star.customers)


def best_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by delivered revenue."""
    star = Star.from_tables(spark, data_dir)
    return reports.best_selling_products(star.sales(), star.dim_products)


def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders, units, revenue and average order value by category."""
    return reports.category_analysis(_load_product_totals(spark, data_dir, "category"))


def quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered revenue by year and quarter."""
    return reports.quarterly_growth(Star.from_tables(spark, data_dir).sales())


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue by status."""
    return reports.status_breakdown(Star.from_tables(spark, data_dir).sales())


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders and revenue by sales channel."""
    return reports.channel_performance(Star.from_tables(spark, data_dir).sales())


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of buying customers and delivered revenue by segment."""
    star = Star.from_tables(spark, data_dir)
    return reports.customer_segments(star.sales(), star.customers)


def price_tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders and revenue by price tier."""
    star = Star.from_tables(spark, data_dir)
    return reports.price_tier_revenue(star.sales(), star.dim_products)


def payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders and revenue by payment method."""
    return dashboard.payment_breakdown(Star.from_tables(spark, data_dir).sales())


def weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered revenue by weekday and month of the year."""
    return dashboard.weekday_heatmap(Star.from_tables(spark, data_dir).sales())


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of delivered revenue."""
    return dashboard.category_share(_load_product_totals(spark, data_dir, "category"))


def category_tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered revenue by category and price tier, with subtotals."""
    return dashboard.category_tier_revenue(
        _load_product_totals(spark, data_dir, "category", "price_tier")
    )


def age_group_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of buying customers and delivered revenue by age group."""
    star = Star.from_tables(spark, data_dir)
    return dashboard.age_group_revenue(star.sales(), star.dim_customers)


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customer cities by delivered revenue."""
    star = Star.from_tables(spark, data_dir)
    return dashboard.top_cities(star.sales(), star.customers)


def paginate_fact_orders(
    spark: SparkSession, data_dir: str, page: int = 20, page_size: int = 50
) -> DataFrame:
    """Return one page of the fact table, newest orders first."""
    return dashboard.paginate_latest_facts_from_star(
        Star.from_tables(spark, data_dir), page, page_size
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered order metrics for every combination of year, category, segment and channel."""
    return dashboard.revenue_cube(
        Star.from_tables(spark, data_dir).sales("category", "segment")
    )
