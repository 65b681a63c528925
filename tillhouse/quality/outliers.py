"""Diagnostics for the revenue outlier flag: its fences, its impact on metrics and the outliers it misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import count_amounts, exact_sum
from tillhouse.operators.literals import literal_rows
from tillhouse.operators.lookup import lookup
from tillhouse.operators.outliers import QUARTILES, Fences, trim_until_stable
from tillhouse.operators.quantiles import exact_quantiles, grouped_quantiles
from tillhouse.plans.measures import fact_rows, sold, with_row_weight
from tillhouse.schemas import COPIES
from tillhouse.sources.scratch import materialize

# The rank error of an approximate quartile is at most the value count divided by this accuracy.
QUARTILE_ACCURACY = 10_000


def _literal_columns(**values: float | None) -> list[Column]:
    return [F.lit(value).cast("double").alias(name) for name, value in values.items()]


def revenue_outlier_fences(orders: DataFrame) -> DataFrame:
    """Return one row with the exact revenue quartiles, the fences and the number of values outside each fence."""
    orders = materialize(orders.select("revenue"))
    revenue = F.col("revenue")
    q1, median, q3 = exact_quantiles(orders, revenue, [0.25, 0.5, 0.75])
    lower, upper = Fences.around(q1, q3)
    return orders.agg(
        F.count(revenue).alias("value_count"),
        *_literal_columns(
            q1=q1, median_revenue=median, q3=q3, lower_fence=lower, upper_fence=upper
        ),
        F.count_if(revenue < F.lit(lower)).alias("below_count"),
        F.count_if(revenue > F.lit(upper)).alias("above_count"),
    )


def approx_outlier_fences(
    orders: DataFrame, accuracy: int = QUARTILE_ACCURACY
) -> DataFrame:
    """Return one row with quartiles from a mergeable sketch, their fences and the exact count outside the fences."""
    orders = materialize(orders.select("revenue"))
    (quartiles,) = orders.agg(
        F.percentile_approx("revenue", list(QUARTILES.values()), accuracy)
    ).first()
    q1, q3 = quartiles or (None, None)
    fences = Fences.around(q1, q3)
    return orders.agg(
        F.count("revenue").alias("value_count"),
        *_literal_columns(
            q1=q1, q3=q3, lower_fence=fences.lower, upper_fence=fences.upper
        ),
        F.count_if(fences.excludes(F.col("revenue"))).alias("outlier_count"),
    )


def iterated_outlier_fences(orders: DataFrame) -> DataFrame:
    """Trim revenue outliers iteratively to find those masked by larger ones, returning one row per iteration."""
    iterations = enumerate(trim_until_stable(orders, F.col("revenue")), start=1)
    return literal_rows(
        orders.sparkSession,
        [(round_no, *stats) for round_no, stats in iterations],
        "round_no int, value_count bigint, q1 double, q3 double, lower_fence double, upper_fence double, "
        "removed_count bigint",
    )


def category_outliers(facts: DataFrame) -> DataFrame:
    """Compare outlier counts based on per-category quartiles with those from the global flag."""
    counts = materialize(
        with_row_weight(facts)
        .filter("revenue IS NOT NULL")
        .groupBy("category", "revenue")
        .agg(fact_rows().alias("count"), fact_rows("is_outlier = 1").alias("flagged"))
    )
    quartiles = materialize(
        grouped_quantiles(counts, ["category"], "revenue", QUARTILES)
    )
    is_category_outlier = Fences.around(F.col("q1"), F.col("q3")).flag(F.col("revenue"))
    return (
        lookup(
            counts, quartiles, ["category"], spread_by="revenue", null_matches_null=True
        )
        .groupBy("category")
        .agg(
            F.sum("count").alias("value_count"),
            F.max("q1").alias("q1"),
            F.max("q3").alias("q3"),
            F.sum(is_category_outlier * F.col("count")).alias("own_outliers"),
            F.sum("flagged").alias("global_outliers"),
            F.sum(is_category_outlier * F.col("flagged")).alias("both_outliers"),
        )
    )


def outlier_impact(facts: DataFrame) -> DataFrame:
    """Return monthly delivered revenue and average order value, with and without the flagged outliers."""

    def build_metrics(amount: Column, prefix: str) -> list[Column]:
        total = exact_sum(amount, F.col(COPIES))
        mean = F.try_divide(total, count_amounts(amount, F.col(COPIES)))
        return [total.alias(f"{prefix}revenue"), mean.alias(f"{prefix}avg_order_value")]

    return (
        sold(facts)
        .groupBy("year_month")
        .agg(
            fact_rows().alias("fact_rows"),
            fact_rows("is_outlier = 1").alias("outlier_rows"),
            *build_metrics(F.col("net_revenue"), ""),
            *build_metrics(F.expr("IF(is_outlier = 0, net_revenue, NULL)"), "regular_"),
        )
    )
