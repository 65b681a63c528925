"""Impute missing customer ages from segment and order channels."""

import logging
from typing import NamedTuple

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import cast_to_date
from tillhouse.functions.numbers import clip, null_to_zero, round_even
from tillhouse.models.features import (
    feature_vector,
    linear_score,
    fit_target_encoding,
    with_target_encoding,
)
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_PLAUSIBLE_AGE = 120.0

# Customers who signed up on or before this day of the month are held out for evaluation.
LAST_HELD_OUT_DAY = 6

# Order count at which a customer's channels carry the same weight as their segment.
PRIOR_ORDERS = 2.0


class AgeImputation(NamedTuple):
    """Customer ages and mean absolute errors on the holdout set. The errors are None if that set is empty."""

    rows: DataFrame
    model_error: float | None
    median_error: float | None


def _with_target_encodings(
    customers: DataFrame, train_df: DataFrame, orders: DataFrame
) -> DataFrame:
    """Add each customer's segment target encoding, ``orders`` count and summed channel target encodings.

    Customers are weighted roughly equally in the channel encoding, so no single high-volume account dominates it.
    """
    deviation = F.col("known_age") - train_df.agg(F.avg("known_age")).first()[0]
    channel_counts = materialize(orders.groupBy("customer_id", "channel").count())
    order_counts = channel_counts.groupBy("customer_id").agg(
        F.sum("count").alias("orders")
    )
    examples = channel_counts.join(order_counts, "customer_id").join(
        train_df, "customer_id"
    )
    channel_encoding = fit_target_encoding(
        examples,
        "channel",
        deviation,
        F.col("count") / (F.col("orders") + PRIOR_ORDERS),
    )
    aggs = F.sum("count").alias("orders"), F.expr(
        "sum(channel_effect * count) AS channel_effects"
    )
    buyers = (
        with_target_encoding(channel_counts, channel_encoding, "customer_id")
        .groupBy("customer_id")
        .agg(*aggs)
    )
    segment_encoding = fit_target_encoding(train_df, "segment", deviation)
    return materialize(
        with_target_encoding(customers, segment_encoding, "customer_id").join(
            buyers, "customer_id", "left"
        )
    )


def _feature_columns() -> list[Column]:
    """Build the channel and segment features. The segment's weight decays as the customer's order count grows."""
    smoothed_orders = null_to_zero("orders") + PRIOR_ORDERS
    prior_weight = PRIOR_ORDERS / smoothed_orders
    segment = F.col("segment_effect")
    channels = null_to_zero("channel_effects") / smoothed_orders
    return [
        prior_weight,
        segment,
        segment * prior_weight,
        channels,
        channels * prior_weight,
    ]


def _label_customers(customers: DataFrame) -> DataFrame:
    known_age = F.expr(f"IF(age > 0 AND age <= {MAX_PLAUSIBLE_AGE}, age, NULL)")
    is_holdout_day = F.coalesce(
        F.dayofmonth(cast_to_date(F.col("signup_date"))) <= LAST_HELD_OUT_DAY,
        F.lit(False),
    )
    labels = known_age.alias("known_age"), (
        known_age.isNotNull() & is_holdout_day
    ).alias("held_out")
    return customers.filter("customer_id IS NOT NULL").select(
        "customer_id", "segment", *labels
    )


def impute_ages(customers: DataFrame, orders: DataFrame) -> AgeImputation:
    """Compute ``predicted_age`` for every customer and use it to fill missing or implausible ages.

    ``customers`` must already be cleaned, apart from missing ages. Fits a ridge regression in a single pass and logs
    its holdout error alongside that of a median baseline.
    """
    examples = materialize(_label_customers(customers))
    is_train = F.expr("known_age IS NOT NULL AND NOT held_out")

    min_age, median, max_age = exact_quantiles(
        examples.filter(is_train), F.col("known_age"), [0, 0.5, 1]
    )
    if min_age == max_age:
        prediction = F.lit(median).cast("double")
    else:
        examples = _with_target_encodings(examples, examples.filter(is_train), orders)
        features = _feature_columns()
        regression = LinearRegression(
            labelCol="known_age", solver="normal", regParam=0.01
        )
        model = regression.fit(
            examples.filter(is_train).select("known_age", feature_vector(features))
        )
        prediction = clip(round_even(linear_score(model, features)), min_age, max_age)
    predictions = examples.select(
        "customer_id", "known_age", "held_out", prediction.alias("predicted_age")
    )

    errors = (
        F.avg(F.abs(F.col("known_age") - estimate))
        for estimate in (F.col("predicted_age"), F.lit(median))
    )
    model_error, median_error = predictions.filter("held_out").agg(*errors).first()
    log.info(
        "Mean absolute error on held-out ages: %s for the model, %s for the median",
        model_error,
        median_error,
    )
    imputed = predictions.withColumn("age", F.coalesce("known_age", "predicted_age"))
    return AgeImputation(imputed, model_error, median_error)
