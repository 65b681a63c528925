"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import logging
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_before
from tillhouse.functions.money import exact_sum
from tillhouse.functions.numbers import null_to_zero
from tillhouse.models.features import feature_vector
from tillhouse.parallel import run_concurrently
from tillhouse.plans.star import delivered
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 3


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance. Constant features cannot separate clusters and are dropped."""
    aggs = (
        F.struct(F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in features
    )
    stats = df.agg(*aggs).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(features, stats)
        if has_variance
    ]


def customer_clusters(
    orders: DataFrame, run_date: date, num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Return recency, order count, spend and a k-means ``cluster_id`` per customer with dated, delivered orders.

    Order count and spend are log-transformed so that a few very large accounts do not dominate the clustering.
    All three features are standardised.
    """
    rfm = materialize(
        delivered(orders)
        .dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            days_before(F.max("order_date"), run_date).alias("recency_days"),
            F.count("*").alias("orders"),
            null_to_zero(exact_sum("revenue")).alias("total_spent"),
        )
    )
    spend = F.greatest("total_spent", F.lit(0.0))
    scaled_features = _standardize_features(
        rfm, [F.col("recency_days"), F.log1p("orders"), F.log1p(spend)]
    )
    if not scaled_features:
        return rfm.withColumn("cluster_id", F.lit(0))

    features_df = rfm.select("*", feature_vector(scaled_features))
    estimators = (
        KMeans(
            k=num_clusters,
            seed=seed + i,
            maxIter=MAX_ITERATIONS,
            tol=0.02,
            predictionCol="cluster_id",
        )
        for i in range(NUM_INITIALIZATIONS)
    )
    models = run_concurrently(
        orders.sparkSession,
        (partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        log.warning("The clusters had not settled after %d iterations", MAX_ITERATIONS)
    return best_model.transform(features_df).drop("features")
