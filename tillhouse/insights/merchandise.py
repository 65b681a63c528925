"""Product sales, discount and margin analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import iso_week, week_start
from tillhouse.functions.money import exact_difference, exact_sum, round_to_cents
from tillhouse.functions.numbers import null_to_zero, percent
from tillhouse.operators.dedup import dedup_keep_first, top_per_key
from tillhouse.operators.ordering import period_delta
from tillhouse.plans import measures
from tillhouse.plans.measures import delivered_totals
from tillhouse.plans.star import delivered
from tillhouse.schemas import COPIES, ROW_NO


def discount_summary(facts: DataFrame) -> DataFrame:
    """Summarize discounts by category and channel.

    A discount clamped to 1 produces a meaningless, inflated amount, so those rows are counted but not summed.
    """
    is_valid_discount = F.col("discount") < 1
    net_revenue = null_to_zero(
        exact_sum(F.when(is_valid_discount, F.col("net_revenue")), F.col(COPIES))
    )
    discount_amount = null_to_zero(
        exact_sum(F.when(is_valid_discount, F.col("discount_amount")), F.col(COPIES))
    )
    return (
        measures.sold(facts)
        .groupBy("category", "channel")
        .agg(
            measures.fact_rows().alias("fact_rows"),
            measures.fact_rows("discount = 1").alias("full_discount_rows"),
            measures.fact_rows("discount > 0 AND discount < 1").alias(
                "discounted_rows"
            ),
            net_revenue.alias("net_revenue"),
            discount_amount.alias("discount_amount"),
            percent(discount_amount, net_revenue + discount_amount).alias(
                "discount_pct"
            ),
        )
    )


def brand_gross_margin(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute gross margin after discounts by category and brand.

    Each order is costed once, using its product's first cleaned record, so ``products`` must include ``row_no``.
    """
    product_sales = (
        delivered(orders)
        .dropna(subset=["revenue", "quantity"])
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"), exact_sum(F.col("revenue")).alias("total")
        )
    )
    product_costs = dedup_keep_first(products, ["product_id"], [ROW_NO]).filter(
        "cost_price IS NOT NULL"
    )
    revenue = exact_sum("total")
    cost = null_to_zero(exact_sum("cost_price", F.col("units")))
    return (
        product_sales.join(product_costs, "product_id")
        .groupBy("category", "brand")
        .agg(
            F.sum("units").alias("units"),
            revenue.alias("revenue"),
            cost.alias("cost"),
            percent(exact_difference(revenue, cost), revenue).alias("margin_pct"),
        )
    )


def category_weekly_growth(facts: DataFrame) -> DataFrame:
    """Compute delivered revenue per category and ISO week, and the change from its previous week with sales."""
    facts_with_week = facts.withColumn("week_start", week_start(F.col("order_date")))
    weekly_totals = delivered_totals(facts_with_week, "category", "week_start").filter(
        "week_start IS NOT NULL"
    )
    return weekly_totals.withColumn("total", null_to_zero("total")).select(
        "category",
        "week_start",
        iso_week(F.col("week_start")).alias("order_week"),
        round_to_cents("total").alias("revenue"),
        round_to_cents(period_delta("total", ["week_start"], by=["category"])).alias(
            "delta"
        ),
    )


def top_products_per_category(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by delivered revenue for each category and year."""
    keys = ["category", "order_year", "product_id"]
    sales = delivered_totals(facts, *keys).dropna(subset=keys)
    sales = sales.select(
        *keys,
        null_to_zero("units").alias("units"),
        round_to_cents(null_to_zero("total")).alias("revenue")
    )
    ranked = top_per_key(
        sales,
        ["category", "order_year"],
        [F.desc("revenue"), "product_id"],
        top_n,
        "position",
    )
    return ranked.select(
        "category",
        "order_year",
        F.col("position").cast("bigint"),
        "product_id",
        "units",
        "revenue",
    )
