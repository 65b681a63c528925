"""Customer value analysis, per customer and by signup-year cohort."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    cast_to_date,
    days_before,
    tenure_days,
    extract_year,
)
from tillhouse.functions.money import exact_sum, round_to_cents
from tillhouse.functions.numbers import null_to_zero, percent
from tillhouse.operators.ordering import rank_descending
from tillhouse.plans.measures import delivered_totals
from tillhouse.schemas import DELIVERED, RETURNED
from tillhouse.sources.scratch import materialize


def signup_cohort_revenue(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers and delivered revenue per signup-year cohort and order quarter."""
    cohort_col = "customer_since_year"
    quarter_cols = ["order_year", "order_quarter"]
    cohort_members = customers.select(
        "customer_id", extract_year(F.col("signup_date")).alias(cohort_col)
    ).dropna()
    cohort_sizes = cohort_members.groupBy(cohort_col).agg(
        F.count("*").alias("cohort_customers")
    )
    cohort_activity = (
        delivered_totals(facts, "customer_id", *quarter_cols)
        .dropna(subset=quarter_cols)
        .join(cohort_members, "customer_id")
        .groupBy(cohort_col, *quarter_cols)
        .agg(
            F.count("*").alias("active_customers"),
            null_to_zero(exact_sum("total")).alias("revenue"),
        )
    )
    active_pct = percent(F.col("active_customers"), F.col("cohort_customers")).alias(
        "active_pct"
    )
    metrics = ["cohort_customers", "active_customers", active_pct, "revenue"]
    return cohort_activity.join(cohort_sizes, cohort_col).select(
        cohort_col, *quarter_cols, *metrics
    )


def customer_value_profile(
    orders: DataFrame, customers: DataFrame, run_date: date
) -> DataFrame:
    """Return order counts, delivered spend, recency and spend rank per customer, including those with no orders."""
    is_delivered = F.col("status") == DELIVERED
    order_stats = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count_if(is_delivered).alias("delivered_orders"),
        F.count_if(F.col("status") == RETURNED).alias("returned_orders"),
        round_to_cents(exact_sum(F.when(is_delivered, F.col("revenue")))).alias(
            "total_spent"
        ),
        F.max(F.when(is_delivered, cast_to_date(F.col("order_date")))).alias(
            "last_order_day"
        ),
    )
    profiles = (
        customers.filter("customer_id IS NOT NULL")
        .join(order_stats, "customer_id", "left")
        .select(
            "customer_id",
            "segment",
            tenure_days(F.col("signup_date"), run_date).alias("tenure_days"),
            *(
                null_to_zero(name).alias(name)
                for name in (
                    "orders",
                    "delivered_orders",
                    "returned_orders",
                    "total_spent",
                )
            ),
            "last_order_day",
            days_before(F.col("last_order_day"), run_date).alias("recency_days"),
        )
    )
    return rank_descending(
        materialize(profiles), "total_spent", "spend_rank", spread_by="customer_id"
    )
