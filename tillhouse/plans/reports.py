"""The ten sales reports.

All except the status breakdown cover delivered orders only. Null keys form their own group, a sum over no values is
null, amounts are rounded to cents, and ties are broken by the grouping key so that results are deterministic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import round_to_cents, rounded_mean
from tillhouse.functions.numbers import null_to_zero
from tillhouse.operators.ordering import top_k
from tillhouse.plans import measures
from tillhouse.plans.measures import delivered_totals, sold, with_row_weight


def total_kpis(facts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute distinct order and customer counts, revenue, average order value and units, overall or per group.

    Each order has one customer, so distinct order counts are additive across customers. This gives both exact counts
    without the threefold Expand of the facts that Spark plans for two distinct aggregates.
    """
    per_customer = (
        sold(facts)
        .groupBy(*group_cols, "customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            measures.units(),
            measures.exact_revenue().alias("total"),
            measures.non_null_revenue_count().alias("values"),
        )
    )
    return per_customer.groupBy(*group_cols).agg(
        null_to_zero(F.sum("orders")).alias("total_orders"),
        F.count("customer_id").alias("total_customers"),
        measures.summed_totals("total_revenue"),
        rounded_mean(measures.total_of_totals(), F.sum("values")).alias(
            "avg_order_value"
        ),
        F.sum("units").alias("total_units"),
    )


def stored_total_kpis(facts: DataFrame) -> DataFrame:
    """Compute the overall ``total_kpis`` for facts that are cheap to scan three times. Only ids are shuffled."""
    sales = sold(facts)
    orders, customers = (
        sales.agg(F.count_distinct(f"{entity}_id").alias(f"total_{entity}s"))
        for entity in ("order", "customer")
    )
    totals = sales.agg(
        measures.revenue("total_revenue"),
        measures.avg_order_value(),
        measures.units("total_units"),
    )
    kpis = orders.unionByName(customers, allowMissingColumns=True).unionByName(
        totals, allowMissingColumns=True
    )
    return kpis.agg(*(F.max(name).alias(name) for name in kpis.columns))


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by month. Facts without a date are grouped under a null month, which sorts first."""
    return (
        sold(facts)
        .groupBy("year_month")
        .agg(measures.orders(), measures.revenue())
        .orderBy("year_month")
    )


def top_customers(facts: DataFrame, customers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top matched customers by spend. Rows are grouped by id, not name, although the id is not returned."""
    spend = delivered_totals(facts, "customer_id").select(
        "customer_id", round_to_cents("total").alias("total_spent")
    )
    matched = spend.join(
        customers.select("customer_id", "name", "city", "segment"), "customer_id"
    )
    return top_k(matched, "total_spent", limit, ["customer_id"]).select(
        "name", "city", "segment", "total_spent"
    )


def _totals_over_listings(facts: DataFrame, listings: DataFrame) -> DataFrame:
    """Scale product totals by listing count, giving the totals of a fact-to-listing join without the fan-out."""
    joined = delivered_totals(facts, "product_id").join(listings, "product_id")
    return measures.scale_totals(joined, F.col("listings"))


def best_selling_products(
    facts: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue, each with the name and category of its first listing in sort order."""
    label = F.min(F.struct("product_name", "category")).alias("label")
    listings = products.groupBy("product_id").agg(F.count("*").alias("listings"), label)
    totals = _totals_over_listings(facts, listings).withColumn(
        "revenue", round_to_cents("total")
    )
    return top_k(totals, "revenue", limit, ["product_id"]).selectExpr(
        "label.*", "units AS units_sold", "revenue"
    )


def category_analysis(facts: DataFrame) -> DataFrame:
    """Aggregate sales by category. The null category covers unknown products and those dropped for invalid prices."""
    mean = rounded_mean(F.col("total"), F.col("values"))
    return (
        delivered_totals(facts, "category")
        .select(
            "category",
            "orders",
            "units",
            round_to_cents("total").alias("revenue"),
            mean.alias("avg_order_value"),
        )
        .orderBy(F.desc("revenue"), "category")
    )


def quarterly_growth(facts: DataFrame) -> DataFrame:
    """Return quarterly revenue in chronological order. ``aggregates.quarterly_growth`` also includes the change."""
    quarter_cols = ["order_year", "order_quarter"]
    return (
        sold(facts)
        .groupBy(*quarter_cols)
        .agg(measures.revenue("quarterly_revenue"))
        .orderBy(*quarter_cols)
    )


def status_breakdown(facts: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by status, most frequent first."""
    by_status = (
        with_row_weight(facts)
        .groupBy("status")
        .agg(measures.orders(), measures.revenue())
    )
    return by_status.orderBy(F.desc("orders"), "status")


def channel_performance(facts: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by raw channel value. This is the only report that requires that column."""
    by_channel = (
        sold(facts).groupBy("channel").agg(measures.orders(), measures.revenue())
    )
    return by_channel.orderBy(F.desc("revenue"), "channel")


def customer_segments(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate buying customers and revenue by the segment in the customer dimension."""
    return measures.revenue_by_customer_attribute(facts, customers, "segment").orderBy(
        "segment"
    )


def price_tier_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by price tier. A fact row counts once for each listing of its product."""
    listings = products.groupBy("product_id", "price_tier").agg(
        F.count("*").alias("listings")
    )
    return (
        _totals_over_listings(facts, listings)
        .groupBy("price_tier")
        .agg(F.sum("orders").alias("orders"), measures.summed_totals())
        .orderBy(F.desc("revenue"), "price_tier")
    )


Report = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]

# Maps each output file name to a function that builds the report from the facts, customers and products.
REPORTS: dict[str, Report] = {
    "01_total_kpis": lambda facts, customers, products: stored_total_kpis(facts),
    "02_monthly_revenue": lambda facts, customers, products: monthly_revenue(facts),
    "03_top_10_customers": lambda facts, customers, products: top_customers(
        facts, customers
    ),
    "04_best_selling_products": lambda facts, customers, products: best_selling_products(
        facts, products
    ),
    "05_category_analysis": lambda facts, customers, products: category_analysis(facts),
    "06_quarterly_growth": lambda facts, customers, products: quarterly_growth(facts),
    "07_status_breakdown": lambda facts, customers, products: status_breakdown(facts),
    "08_channel_performance": lambda facts, customers, products: channel_performance(
        facts
    ),
    "09_customer_segments": lambda facts, customers, products: customer_segments(
        facts, customers
    ),
    "10_price_tier_revenue": lambda facts, customers, products: price_tier_revenue(
        facts, products
    ),
}
