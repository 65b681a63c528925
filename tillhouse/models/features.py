"""Feature engineering for categorical columns of any cardinality."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

# Smoothing to avoid overfitting rare values: a value with this many examples has its encoding halved.
PRIOR_EXAMPLES = 10


def fit_target_encoding(
    examples: DataFrame, column: str, deviation: Column, weight: Column | int = 1
) -> DataFrame:
    """Compute ``<column>_effect``, the smoothed mean label deviation, for each value of a column, including null."""
    effect = F.sum(deviation * weight) / (F.sum(F.lit(weight)) + PRIOR_EXAMPLES)
    return materialize(examples.groupBy(column).agg(effect.alias(f"{column}_effect")))


def with_target_encoding(
    df: DataFrame, encoding: DataFrame, spread_by: Column | str
) -> DataFrame:
    """Join the target encoding onto each row. Values not seen in training are encoded as 0."""
    join_key, effect_column = encoding.columns
    return lookup(
        df, encoding, [join_key], spread_by=spread_by, null_matches_null=True
    ).fillna({effect_column: 0.0})


def feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*features)).alias("features")


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return a fitted model's linear predictor as a column expression, which avoids building a vector per row."""
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray(), strict=True)
    )
    return sum(terms, F.lit(model.intercept))
