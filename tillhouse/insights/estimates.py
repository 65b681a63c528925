"""Approximate aggregations using mergeable sketches. Each task sketches its rows, and only sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import cast_to_date, year_month
from tillhouse.plans import measures
from tillhouse.plans.star import delivered

# 2^15 HyperLogLog registers: at most 33 kB per sketch and a standard error of 0.6%.
SKETCH_BITS = 15


def _distinct_sketch(col_name: str) -> Column:
    # Hash first: the sketch would otherwise skip empty strings, which are valid IDs.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), SKETCH_BITS
    )


def approx_total_kpis(facts: DataFrame) -> DataFrame:
    """Compute the overall KPIs without shuffling fact rows. Distinct counts are approximate; the rest are exact."""
    return measures.sold(facts).agg(
        F.hll_sketch_estimate(_distinct_sketch("order_id")).alias("total_orders"),
        F.hll_sketch_estimate(_distinct_sketch("customer_id")).alias("total_customers"),
        measures.revenue("total_revenue"),
        measures.avg_order_value(),
        measures.units("total_units"),
    )


def monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the count of delivered orders and a HyperLogLog sketch of their customers per ``month``."""
    purchases = delivered(orders).select(
        "customer_id",
        F.trunc(cast_to_date(F.col("order_date")), "month").alias("month"),
    )
    sketch = _distinct_sketch("customer_id").alias("customers")
    return purchases.dropna().groupBy("month").agg(F.count("*").alias("orders"), sketch)


def active_customers(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches to order and approximate distinct customer counts by month, quarter, year and overall."""
    month = F.col("month")
    labels = {
        "month": year_month(month),
        "quarter": F.concat(F.year(month), F.lit("-Q"), F.quarter(month)),
        "year": F.year(month).cast("string"),
        "all": F.lit("all"),
    }
    periods = sketches.withColumns(labels).unpivot(
        ["orders", "customers"], list(labels), "grain", "period_label"
    )
    return periods.groupBy("grain", "period_label").agg(
        F.sum("orders").alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
    )


def frequent_keys(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Return the values of each string column whose share of rows is at least ``min_support``, with their row counts.

    A Misra-Gries summary yields a bounded candidate set with no false negatives. A second scan counts only the
    candidates, so the long tail of rare keys is never shuffled and the counts are exact.
    """
    candidates = df.freqItems(list(columns), support=min_support / 2).first()
    candidate_cols = (
        F.when(F.col(name).isin(values), F.col(name)).alias(name)
        for name, values in zip(columns, candidates)
    )
    counts = (
        df.select(*candidate_cols)
        .unpivot([], None, "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("row_estimate"))
        .withColumn(
            "_share",
            F.expr("row_estimate / sum(row_estimate) OVER (PARTITION BY column_name)"),
        )
    )
    return counts.filter(
        F.isnotnull("key_value") & (F.col("_share") >= min_support)
    ).drop("_share")
