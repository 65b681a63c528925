"""Impute missing values and drop rows with invalid values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def impute_constant(
    df: DataFrame, fill_values: Mapping[str, Column | str | float | None]
) -> DataFrame:
    """Fill nulls in the given columns. Unlike ``fillna``, this also accepts column expressions and None (a no-op)."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def drop_non_positive(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is zero or negative. Rows with null or NaN are kept."""
    return df.filter((F.col(column) > 0) | F.isnull(column) | F.isnan(column))
