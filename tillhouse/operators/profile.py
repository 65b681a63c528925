"""Data profiling: table shape, null counts and control totals."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import exact_sum
from tillhouse.functions.numbers import nan_to_null, null_to_zero
from tillhouse.functions.text import quoted
from tillhouse.operators.literals import literal_rows


def union_tables(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables with the same columns, prepending the source table's name as ``label_col``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()),
    )


def null_counts(df: DataFrame) -> Column:
    """Return an aggregate expression that maps each column name to its count of nulls and NaNs."""
    values = (
        nan_to_null(quoted(name)) if dtype in ("double", "float") else quoted(name)
        for name, dtype in df.dtypes
    )
    return F.map_from_arrays(
        F.lit(df.columns), F.array(*(F.count_if(F.isnull(value)) for value in values))
    )


def _shape_columns(df: DataFrame) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).cast("bigint").alias("column_count"),
    ]


def profile_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.agg(*_shape_columns(df))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return the null count and table shape for each column with missing values, using a single scan."""
    profile = df.agg(null_counts(df).alias("nulls"), *_shape_columns(df))
    per_column = profile.select(
        F.explode("nulls").alias("column_name", "null_count"),
        "row_count",
        "column_count",
    )
    return per_column.filter("null_count > 0")


def control_totals(
    tables: Mapping[str, DataFrame], sum_cols: Mapping[str, str], label_col: str
) -> DataFrame:
    """Return each table's ``row_count`` and the ``control_total`` of its ``sum_cols`` column, even if it is empty."""
    values = {
        name: df.selectExpr("1 AS weight", f"double({sum_cols[name]}) AS value")
        for name, df in tables.items()
    }
    combined = union_tables(values, label_col)
    placeholders = literal_rows(
        combined.sparkSession,
        [(name, 0) for name in tables],
        f"{label_col} string, weight int",
    )
    return (
        combined.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(label_col)
        .agg(
            F.sum("weight").alias("row_count"),
            null_to_zero(exact_sum("value")).alias("control_total"),
        )
    )
