"""Predict the probability that an order is returned from the outcomes of earlier orders."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.numbers import null_to_zero, round_even
from tillhouse.models.features import (
    feature_vector,
    linear_score,
    fit_target_encoding,
    with_target_encoding,
)
from tillhouse.operators.dedup import dedup_keep_first
from tillhouse.operators.lookup import lookup
from tillhouse.schemas import DELIVERED, RETURNED, ROW_NO
from tillhouse.sources.scratch import materialize

log = logging.getLogger(__name__)

CATEGORICAL_FEATURES = ("category", "channel", "payment_method")


class ReturnRisk(NamedTuple):
    """Scored orders and evaluation metrics. The metrics are None if no orders could be scored."""

    rows: DataFrame
    area_under_roc: float | None
    mean_risk: float | None
    share_returned: float | None


def _count_outcomes(orders: DataFrame, *keys: str) -> DataFrame:
    return materialize(
        orders.groupBy(
            *keys, F.col("was_returned").cast("double").alias("label")
        ).count()
    )


def _fit_and_score(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    # Aggregate identical examples into weighted rows, so training iterates over a small table at any order volume.
    examples = _count_outcomes(train_df, *CATEGORICAL_FEATURES, "discount")
    (base_rate,) = examples.selectExpr("sum(label * count) / sum(count)").first()
    if base_rate in (None, 0, 1):
        return test_df.withColumn("risk", F.lit(base_rate).cast("double"))
    for encoding in [
        fit_target_encoding(
            examples, column, F.col("label") - base_rate, F.col("count")
        )
        for column in CATEGORICAL_FEATURES
    ]:
        examples = with_target_encoding(
            examples, encoding, F.struct(*CATEGORICAL_FEATURES, "discount")
        )
        test_df = with_target_encoding(test_df, encoding, "order_id")
    return_rates = (
        F.col(f"{column}_effect") + base_rate for column in CATEGORICAL_FEATURES
    )
    features = [F.col("discount"), *(F.log(rate / (1 - rate)) for rate in return_rates)]
    regression = LogisticRegression(weightCol="count", regParam=0.002)
    model = regression.fit(examples.select("label", "count", feature_vector(features)))
    return test_df.withColumn(
        "risk", round_even(1 / (1 + F.exp(-linear_score(model, features))), 6)
    )


def return_risk(orders: DataFrame, products: DataFrame, cut_off: date) -> ReturnRisk:
    """Fit a logistic regression on delivered and returned orders before ``cut_off`` and score those on or after it.

    The features are the discount and, for each categorical column, the log-odds of a return among orders with the same
    value. An order's category comes from the first record for its product. Evaluation metrics are logged.
    """
    categories = dedup_keep_first(products, ["product_id"], [ROW_NO]).select(
        "product_id", "category"
    )
    labelled = orders.filter(F.col("status").isin(DELIVERED, RETURNED)).dropna(
        subset=["order_id", "order_date"]
    )
    labelled = materialize(
        lookup(labelled, categories, ["product_id"], spread_by="order_id").select(
            "order_id",
            *CATEGORICAL_FEATURES,
            round_even(null_to_zero("discount")).alias("discount"),
            (F.col("status") == RETURNED).alias("was_returned"),
            (F.col("order_date") >= timestamp_ntz_literal(cut_off)).alias("is_later"),
        )
    )
    scored = _fit_and_score(
        labelled.filter("NOT is_later"), labelled.filter("is_later")
    ).select("order_id", "was_returned", "risk")

    outcomes = _count_outcomes(scored, "risk")
    mean_exprs = (f"sum({column} * count) / sum(count)" for column in ("risk", "label"))
    mean_risk, return_rate = outcomes.selectExpr(*mean_exprs).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count", numBins=0
    )
    auc = None if mean_risk is None else evaluator.evaluate(outcomes)
    log.info(
        "Return risk: area under ROC %s, mean risk %s, share returned %s",
        auc,
        mean_risk,
        return_rate,
    )
    return ReturnRisk(scored, auc, mean_risk, return_rate)
