"""Queries for the dashboard panels not covered by an existing report. They follow the reports' conventions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import exact_sum, round_to_cents
from tillhouse.functions.numbers import null_to_zero, percent
from tillhouse.operators.ordering import paginate, top_k
from tillhouse.plans import measures
from tillhouse.plans.measures import sold
from tillhouse.plans.reports import REPORTS, Report
from tillhouse.plans.star import Star, build_fact_orders
from tillhouse.schemas import COPIES
from tillhouse.sources.scratch import materialize

EXPLORER_PAGE, PAGE_SIZE = 20, 50

# Maps each cube dimension to the grouping bit that is set when a row aggregates over it.
CUBE_BITS = {"order_year": 8, "category": 4, "segment": 2, "channel": 1}

# Limits task memory, since each sale expands to as many as eight rolled-up cells.
CUBE_SALES_PER_TASK = 100_000


def payment_breakdown(facts: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by the raw payment method value."""
    return (
        sold(facts).groupBy("payment_method").agg(measures.orders(), measures.revenue())
    )


def weekday_heatmap(facts: DataFrame) -> DataFrame:
    """Aggregate revenue by weekday and month across all years."""
    return sold(facts).groupBy("day_of_week", "order_month").agg(measures.revenue())


def category_share(facts: DataFrame) -> DataFrame:
    """Return each category's revenue and its percentage of total revenue."""
    categories = measures.delivered_totals(facts, "category").select(
        "category", round_to_cents("total").alias("revenue")
    )
    return categories.withColumn(
        "share_pct",
        percent(F.col("revenue"), categories.agg(exact_sum("revenue")).scalar()),
    )


def category_tier_revenue(facts: DataFrame) -> DataFrame:
    """Roll up revenue for the treemap: ``level`` 0 is a category's price tier, 1 its subtotal and 2 the grand total."""
    tier_totals = measures.delivered_totals(facts, "category", "price_tier")
    level = F.bit_count(F.grouping_id()).alias("level")
    return tier_totals.rollup("category", "price_tier").agg(
        level, measures.summed_totals()
    )


def age_group_revenue(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the purchasing customer count and revenue per age group. Implausible ages fall in the null group."""
    return measures.revenue_by_customer_attribute(facts, customers, "age_group")


def top_cities(facts: DataFrame, customers: DataFrame, count: int = 10) -> DataFrame:
    """Return the top cities by revenue, using the customer's home city rather than the shipping city."""
    cities = measures.revenue_by_customer_attribute(facts, customers, "city").select(
        "city", "revenue"
    )
    return top_k(cities, "revenue", count, ["city"])


def _newest_first_order() -> list[Column | str]:
    return [F.desc("order_date"), "order_id"]


def paginate_latest_facts(
    facts: DataFrame, page: int = EXPLORER_PAGE, size: int = PAGE_SIZE
) -> DataFrame:
    """Return one data explorer page, newest first. Rows with equal sort keys are identical, so pages never overlap."""
    return paginate(
        facts, [*_newest_first_order(), "category", "price_tier"], page, size
    )


def paginate_latest_facts_from_star(
    star: Star, page: int = EXPLORER_PAGE, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the same page as ``paginate_latest_facts`` without building the full fact table.

    Each order produces at least one fact row, so the first n rows require only the first n orders.
    """
    latest_orders = paginate(
        star.clean_orders, _newest_first_order(), 0, max((page + 1) * size, 1)
    )
    orders = materialize(latest_orders.drop("position"))

    def prune_dimension(dimension: DataFrame, join_key: str) -> DataFrame:
        return dimension.join(
            orders.selectExpr(f"{join_key} AS _wanted"),
            F.expr(f"{join_key} <=> _wanted"),
            "left_semi",
        )

    customers = prune_dimension(star.customers, "customer_id")
    products = prune_dimension(star.dim_products, "product_id")
    return paginate_latest_facts(
        build_fact_orders(orders, customers, products), page, size
    )


# Maps each panel to a function of (facts, customers, products) that returns its rows in display order.
PANELS: dict[str, Report] = {
    "r01_total_kpis": REPORTS["01_total_kpis"],
    "r02_monthly_revenue": REPORTS["02_monthly_revenue"],
    "r03_top_10_customers": REPORTS["03_top_10_customers"],
    "r04_best_selling_products": REPORTS["04_best_selling_products"],
    "r05_category_analysis": REPORTS["05_category_analysis"],
    "r06_quarterly_growth": REPORTS["06_quarterly_growth"],
    "r07_status_breakdown": REPORTS["07_status_breakdown"],
    "r09_customer_segments": REPORTS["09_customer_segments"],
    "payment_breakdown": lambda facts, *_: payment_breakdown(facts).orderBy(
        "payment_method"
    ),
    "weekday_heatmap": lambda facts, *_: weekday_heatmap(facts).orderBy(
        "day_of_week", "order_month"
    ),
    "category_share": lambda facts, *_: category_share(facts).orderBy("category"),
    "category_tier_revenue": lambda facts, *_: category_tier_revenue(facts).orderBy(
        "level", "category", "price_tier"
    ),
    "age_group_revenue": lambda facts, customers, _: age_group_revenue(
        facts, customers
    ).orderBy("age_group"),
    "top_cities": lambda facts, customers, _: top_cities(facts, customers),
    "paginate_fact_orders": lambda facts, *_: paginate_latest_facts(facts),
}


def _roll_up(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Replicate each row for every subset of ``dimensions``, nulling that subset and setting its ``rolled_up`` bits.

    Unlike ``cube``, this preserves the input partitioning, so a subsequent aggregation may avoid a shuffle.
    """
    for dimension in dimensions:
        bit = CUBE_BITS[dimension]
        df = df.withColumn(
            "rolled_up", F.expr(f"explode(array(rolled_up, rolled_up + {bit}))")
        )
        df = df.withColumn(
            dimension, F.expr(f"IF(rolled_up & {bit} = 0, {dimension}, NULL)")
        )
    return df


def revenue_cube(facts: DataFrame) -> DataFrame:
    """Aggregate orders, distinct customers and revenue for every combination of dashboard filters.

    Orders and revenue are additive, so they are rolled up from the finest grain. Distinct customer counts are not, so
    the cells are partitioned by customer and rolled up locally, which avoids shuffling sixteen copies of them. Each
    customer belongs to one segment, so distinct counts are additive across segments. The partition count is derived
    from the number of sales, because Spark would size partitions by the small shuffle rather than the exploded rows.
    """
    group_cols = ["rolled_up", *CUBE_BITS]
    non_segment_dims = [dimension for dimension in CUBE_BITS if dimension != "segment"]
    measure_inputs = [
        "customer_id",
        "order_id IS NOT NULL AS has_id",
        "net_revenue",
        COPIES,
    ]
    sales = materialize(
        sold(facts).selectExpr("0 AS rolled_up", *CUBE_BITS, *measure_inputs)
    )
    order_count = measures.fact_rows("has_id").alias("orders")
    base_totals = sales.groupBy(*group_cols).agg(
        order_count, measures.exact_revenue().alias("total")
    )
    num_partitions = max(
        facts.sparkSession.sparkContext.defaultParallelism,
        -(-sales.count() // CUBE_SALES_PER_TASK),
    )
    customer_cells = (
        sales.filter("customer_id IS NOT NULL")
        .select("customer_id", *group_cols)
        .distinct()
    )
    customer_cells = customer_cells.repartition(num_partitions, "customer_id")
    customer_counts = (
        _roll_up(customer_cells, non_segment_dims)
        .distinct()
        .groupBy(*group_cols)
        .agg(F.count("*").alias("customers"))
    )
    by_segment = _roll_up(base_totals, non_segment_dims).unionByName(
        customer_counts, allowMissingColumns=True
    )
    return (
        _roll_up(by_segment, ["segment"])
        .groupBy(*group_cols)
        .agg(
            F.sum("orders").alias("orders"),
            null_to_zero(F.sum("customers")).alias("customers"),
            measures.summed_totals(),
        )
    )
