"""The six pre-aggregated tables over delivered orders.

They resemble some of the reports but are intended for downstream computation rather than display: null groups are
excluded, sums are unrounded, and a sum with no values is 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import null_to_zero
from tillhouse.operators.ordering import period_delta, top_k
from tillhouse.plans.measures import delivered_totals


def _totals(facts: DataFrame, *keys: str) -> DataFrame:
    totals = delivered_totals(facts, *keys).dropna(subset=keys)
    return totals.withColumns(
        {"units": null_to_zero("units"), "revenue": null_to_zero("total")}
    )


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by month, excluding facts without a date."""
    return _totals(facts, "year_month").select("year_month", "orders", "revenue")


def category_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate revenue and units by category, excluding unknown and dropped products."""
    return _totals(facts, "category").select("category", "revenue", "units")


def segment_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate revenue by the segment stored in the fact table, excluding unknown customers."""
    return _totals(facts, "segment").selectExpr("segment", "revenue AS net_revenue")


def top_customers(facts: DataFrame, customers: DataFrame, count: int = 10) -> DataFrame:
    """Return the top customers by spend. IDs missing from ``customers`` are excluded before ranking."""
    spend = _totals(facts, "customer_id").selectExpr(
        "customer_id", "revenue AS total_spent"
    )
    matched_spend = spend.join(
        customers.select("customer_id", "name", "city", "segment"), "customer_id"
    )
    return top_k(matched_spend, "total_spent", count, ["customer_id"])


def top_products(facts: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Return the top product listings by revenue. Each listing of a duplicated ID counts towards the limit."""
    sales = _totals(facts, "product_id").select("product_id", "units", "revenue")
    matched_sales = sales.join(products.select("product_id").distinct(), "product_id")
    top_sellers = F.broadcast(top_k(matched_sales, "revenue", count, ["product_id"]))
    listings = top_sellers.join(
        products.select("product_id", "product_name", "category"), "product_id"
    )
    return top_k(listings, "revenue", count, ["product_id", "product_name", "category"])


def quarterly_growth(facts: DataFrame) -> DataFrame:
    """Return revenue per quarter and its change, as an amount, from the previous quarter with sales."""
    quarter_cols = ["order_year", "order_quarter"]
    delta = F.bround(period_delta("revenue", quarter_cols), 2)
    return _totals(facts, *quarter_cols).select(
        *quarter_cols, F.col("revenue").alias("quarterly_revenue"), delta.alias("delta")
    )


def build_aggregations(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Return all six aggregate tables by name. Each one rescans ``facts``, so it should be materialized first."""
    return {
        "monthly_revenue": monthly_revenue(facts),
        "category_revenue": category_revenue(facts),
        "top_customers": top_customers(facts, customers),
        "top_products": top_products(facts, products),
        "quarterly_growth": quarterly_growth(facts),
        "segment_revenue": segment_revenue(facts),
    }
