"""Forecast daily revenue per category as level * weekday factor * seasonal factor.

All three components are recency-weighted means over the full history.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_before
from tillhouse.functions.numbers import null_to_zero
from tillhouse.plans.measures import delivered_totals
from tillhouse.sources.scratch import materialize

# Age in days at which an observation has half weight, for the level and for weekly/yearly seasonality respectively.
LEVEL_DAYS, PATTERN_DAYS = 42, 728

# Exactly 52 weeks, so year-over-year comparisons fall on the same weekday.
YEAR_DAYS = 364

# Orders per day added to a factor's numerator and denominator, shrinking it towards 1 when history is sparse.
SMOOTHING = 1.0


def _recency_weight(
    age: np.ndarray | Column, half_weight_age: int
) -> np.ndarray | Column:
    """Return a weight that is close to 1 for recent days and decays with age without ever reaching 0."""
    return 1 / (1 + (age / half_weight_age) ** 4)


def _recency_weighted_mean(
    counts: np.ndarray, half_weight_age: int, step: int = 1
) -> float:
    """Compute the smoothed, recency-weighted mean of counts spaced ``step`` days apart and ordered newest first."""
    weights = _recency_weight(np.arange(len(counts)) * step, half_weight_age)
    return counts @ weights / max(weights.sum(), 1) + SMOOTHING


def _weekday_factors(counts: np.ndarray, horizon: int) -> list[float]:
    """Compute level multipliers for the first seven forecast days from daily order counts, ordered newest first.

    Order counts across all categories are far less sensitive than revenue to long-tailed amounts and small categories.
    The seasonal factor averages each prior year's ratio of horizon mean to level, so it includes the trend. It
    defaults to 1 when the history is too short.
    """
    weekday_means = np.array(
        [
            _recency_weighted_mean(counts[6 - day :: 7], PATTERN_DAYS, step=7)
            for day in range(7)
        ]
    )
    yearly_lags = np.arange(YEAR_DAYS, len(counts) - LEVEL_DAYS, YEAR_DAYS)
    ratios = [
        (counts[max(lag - horizon, 0) : lag].mean() + SMOOTHING)
        / _recency_weighted_mean(counts[lag:], LEVEL_DAYS)
        for lag in yearly_lags
    ]
    seasonal_factor = (
        np.average(ratios, weights=_recency_weight(yearly_lags, PATTERN_DAYS))
        if ratios
        else 1.0
    )
    return (weekday_means / weekday_means.mean() * seasonal_factor).tolist()


def daily_revenue_forecast(
    facts: DataFrame, start_date: date, horizon: int = 28
) -> DataFrame:
    """Return forecast and actual delivered revenue per horizon day for each category with prior sales."""
    with_day_offset = facts.withColumn(
        "day", -days_before(F.col("order_date"), start_date)
    )
    daily_totals = materialize(
        delivered_totals(with_day_offset, "category", "day").filter(
            F.col("day") < horizon
        )
    )
    history = daily_totals.filter("day < 0").withColumn("age", F.expr("-1 - day"))
    counts_by_age = dict(history.groupBy("age").agg(F.sum("orders")).collect())
    order_counts = np.array(
        [counts_by_age.get(age, 0) for age in range(max(counts_by_age, default=0) + 1)]
    )
    factors = F.lit(_weekday_factors(order_counts, horizon))

    finite_total = F.when(F.abs("total") < float("inf"), F.col("total"))
    total_weight = float(
        _recency_weight(np.arange(len(order_counts)), LEVEL_DAYS).sum()
    )
    level = (
        null_to_zero(F.sum(finite_total * _recency_weight(F.col("age"), LEVEL_DAYS)))
        / total_weight
    )
    levels = history.groupBy("category").agg(level.alias("level"))
    grid = levels.withColumn("ahead", F.expr(f"explode(sequence(0, {horizon - 1}))"))
    actuals = daily_totals.filter("day >= 0").selectExpr(
        "category AS sold_category", "day", "total"
    )
    return grid.join(
        actuals, F.expr("category <=> sold_category AND ahead = day"), "left"
    ).select(
        "category",
        F.date_add(F.lit(start_date.isoformat()).cast("date"), "ahead").alias(
            "order_day"
        ),
        null_to_zero("total").alias("actual_revenue"),
        F.round(F.col("level") * F.get(factors, F.col("ahead") % 7), 2).alias(
            "forecast_revenue"
        ),
    )
