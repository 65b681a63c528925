"""Shared measure definitions that keep reports, pre-aggregations and analyses consistent.

The measures aggregate rows prepared by ``with_row_weight`` or ``sold``, so they work on both the stored facts and the
weighted facts from ``build_sales``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    count_amounts,
    exact_multiply,
    exact_sum,
    round_to_cents,
    rounded_mean,
)
from tillhouse.functions.reuse import built_once
from tillhouse.plans.star import delivered
from tillhouse.schemas import COPIES

# The integer columns of ``delivered_totals``.
_COUNT_COLUMNS = ("orders", "units", "values")


def with_row_weight(facts: DataFrame) -> DataFrame:
    """Add the ``COPIES`` weight column with a value of 1, unless the facts are already weighted."""
    return facts if COPIES in facts.columns else facts.withColumn(COPIES, F.lit(1))


def sold(facts: DataFrame) -> DataFrame:
    """Filter to delivered facts and ensure they have a row weight."""
    return with_row_weight(delivered(facts))


def fact_rows(condition: str = "true") -> Column:
    """Return the weighted count of fact rows that match a SQL condition."""
    return F.expr(f"coalesce(sum(IF({condition}, {COPIES}, 0)), 0)")


def orders() -> Column:
    """Count fact rows with a non-null order id. An order whose product is listed twice counts twice."""
    return fact_rows("order_id IS NOT NULL").alias("orders")


def units(name: str = "units") -> Column:
    """Return the total quantity, or null if there are no non-null values."""
    return F.expr(f"sum(quantity * {COPIES})").alias(name)


@built_once
def exact_revenue() -> Column:
    """Return the unrounded total revenue, or null if there are no non-null values."""
    return exact_sum(F.col("net_revenue"), F.col(COPIES))


def revenue(name: str = "revenue") -> Column:
    """Return the total revenue rounded to cents, or null if there are no non-null values."""
    return round_to_cents(exact_revenue()).alias(name)


def non_null_revenue_count() -> Column:
    """Count fact rows with non-null revenue."""
    return count_amounts(F.col("net_revenue"), F.col(COPIES))


@built_once
def avg_order_value() -> Column:
    """Return the mean of the non-null revenue values, rounded to cents."""
    return rounded_mean(exact_revenue(), non_null_revenue_count()).alias(
        "avg_order_value"
    )


def delivered_totals(facts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate delivered facts by key into ``orders``, ``units``, unrounded ``total`` and its count of ``values``.

    Joining these totals to a dimension instead of the facts avoids skew, because a hot key is reduced to one row.
    The totals are additive, so totals at a finer grain can be passed in place of the facts.
    """
    if {*_COUNT_COLUMNS, "total"} <= set(facts.columns):
        counts = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        return facts.groupBy(*keys).agg(*counts, total_of_totals().alias("total"))
    counts = orders(), units(), non_null_revenue_count().alias("values")
    return sold(facts).groupBy(*keys).agg(*counts, exact_revenue().alias("total"))


def scale_totals(totals: DataFrame, multiplier: Column) -> DataFrame:
    """Scale the totals as if each fact row occurred ``multiplier`` times."""
    counts = {name: F.col(name) * multiplier for name in _COUNT_COLUMNS}
    return totals.withColumns(
        counts | {"total": exact_multiply(F.col("total"), multiplier)}
    )


def _join_totals_to_dimension(
    facts: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    renamed_dim = dimension.withColumnRenamed(key, "_known")
    return (
        delivered_totals(facts, key)
        .join(renamed_dim, F.expr(f"{key} <=> _known"), "left")
        .drop("_known")
    )


def product_totals(
    clean_orders: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Compute the facts' ``delivered_totals`` by product and the given attributes, aggregating before the join."""
    listings = products.groupBy("product_id", *attributes).agg(
        F.count("*").alias("listings")
    )
    totals = _join_totals_to_dimension(
        clean_orders.withColumnRenamed("revenue", "net_revenue"), listings, "product_id"
    )
    return scale_totals(totals, F.coalesce("listings", F.lit(1)))


def customer_totals(
    facts: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Compute ``delivered_totals`` by customer with the given attributes, which are null for unmatched customers."""
    return _join_totals_to_dimension(
        facts, customers.select("customer_id", *attributes), "customer_id"
    )


@built_once
def total_of_totals() -> Column:
    """Return the unrounded sum of the ``total`` column."""
    return exact_sum("total")


def summed_totals(name: str = "revenue") -> Column:
    """Return the sum of the ``total`` column, rounded to cents."""
    return round_to_cents(total_of_totals()).alias(name)


def revenue_by_customer_attribute(
    facts: DataFrame, customers: DataFrame, attribute: str
) -> DataFrame:
    """Aggregate buying ``customers`` and delivered ``revenue`` by attribute, excluding unmatched customers."""
    buyers = delivered_totals(facts, "customer_id").join(
        customers.select("customer_id", attribute), "customer_id"
    )
    return buyers.groupBy(attribute).agg(
        F.count("*").alias("customers"), summed_totals()
    )
