"""Data cleaning rules.

The rules are split into three kinds so that batch, incremental and streaming jobs can share them: deduplication,
row-level transformations, and transformations that depend on a statistic of the whole deduplicated table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_timestamp
from tillhouse.functions.money import margin_pct
from tillhouse.functions.numbers import clip, nan_to_null
from tillhouse.functions.reuse import built_once
from tillhouse.functions.text import (
    EMAIL_PATTERN,
    null_unless_matches,
    strip_text,
    title_case,
)
from tillhouse.operators.dedup import dedup_keep_first
from tillhouse.operators.outliers import Fences, iqr_fences
from tillhouse.operators.quantiles import exact_median
from tillhouse.operators.repair import drop_non_positive, impute_constant
from tillhouse.schemas import CUSTOMERS, ORDERS, ROW_NO, STATUSES, Exports

UNKNOWN = "Unknown"


def with_iso_dates(raw: Exports, date_format: str | None) -> Exports:
    """Convert export dates from the Spark datetime pattern ``date_format`` to the ISO format that cleaning expects.

    Values that do not match the pattern are marked as unparseable, even if they are valid ISO dates.
    """

    def convert_to_iso(df: DataFrame, date_col: str) -> DataFrame:
        iso_date = F.substring(
            parse_timestamp(F.col(date_col), date_format).cast("string"), 1, 19
        )
        return df.withColumn(
            date_col,
            F.coalesce(iso_date, F.concat(date_col, F.lit(f" (not {date_format})"))),
        )

    if date_format is None:
        return raw
    return raw._replace(
        customers=convert_to_iso(raw.customers, "signup_date"),
        orders=convert_to_iso(raw.orders, "order_date"),
    )


def deduplicate_customers(
    customers: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row for each customer. IDs are unique only within ``scope_cols``, such as a branch column."""
    return dedup_keep_first(customers, [*scope_cols, CUSTOMERS.key], [ROW_NO])


def deduplicate_orders(orders: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Keep the first row for each order."""
    return dedup_keep_first(orders, [ORDERS.key, *scope_cols], [ROW_NO])


def deduplicate(raw: Exports, scope_cols: Sequence[str] = ()) -> Exports:
    """Deduplicate customers and orders, keeping the first occurrence. Duplicate product listings are preserved."""
    return Exports(
        deduplicate_customers(raw.customers, scope_cols),
        raw.products,
        deduplicate_orders(raw.orders, scope_cols),
    )


@built_once
def _customer_repairs() -> dict[str, Column]:
    return {
        "email": null_unless_matches(F.col("email"), EMAIL_PATTERN),
        "city": title_case(strip_text(F.col("city"))),
        "segment": strip_text(F.col("segment")),
        "age": nan_to_null("age"),
        "signup_date": parse_timestamp(F.col("signup_date")),
    }


def normalize_customers(customers: DataFrame) -> DataFrame:
    """Set malformed emails to null, normalize city and segment, and parse the signup date."""
    return customers.withColumns(_customer_repairs())


@built_once
def _product_repairs() -> dict[str, Column]:
    cost = nan_to_null("cost_price")
    price = nan_to_null("sell_price")
    return {
        "brand": F.coalesce("brand", F.lit(UNKNOWN)),
        "cost_price": cost,
        "sell_price": price,
        "margin_pct": margin_pct(price, cost),
    }


def tidy_products(products: DataFrame) -> DataFrame:
    """Fill missing brands, add the margin and drop products priced at 0 or less. Products without a price are kept."""
    return drop_non_positive(products, "sell_price").withColumns(_product_repairs())


@built_once
def _order_repairs() -> dict[str, Column]:
    status = F.col("status")
    return {
        "order_date": parse_timestamp(F.col("order_date")),
        "discount": clip(nan_to_null("discount"), 0.0, 1.0),
        "revenue": nan_to_null("revenue"),
        "shipping_city": F.coalesce("shipping_city", F.lit(UNKNOWN)),
        # Fast path: most statuses are already valid, and checking takes a quarter of the time of normalizing them.
        "status": F.when(status.isin(*STATUSES), status).otherwise(
            title_case(strip_text(status))
        ),
    }


def tidy_orders(orders: DataFrame) -> DataFrame:
    """Parse dates, clamp discounts, fill missing shipping cities and normalize statuses. Revenue is not recomputed."""
    return orders.withColumns(_order_repairs())


def median_age(customers: DataFrame) -> float | None:
    """Return the exact median age of deduplicated customers, including implausible ages."""
    return exact_median(customers, F.col("age"))


def fill_ages(customers: DataFrame, median: float | Column | None) -> DataFrame:
    """Impute missing ages with ``median``. Pass a column to use a separate median per branch."""
    return impute_constant(customers, {"age": median})


def revenue_fences(orders: DataFrame) -> Fences:
    """Compute exact IQR fences for revenue over deduplicated orders of all statuses."""
    return iqr_fences(orders, F.col("revenue"))


def flag_outliers(orders: DataFrame, fences: Fences) -> DataFrame:
    """Add ``is_outlier``. Outliers are only flagged and are still included in every report."""
    return orders.withColumn("is_outlier", fences.flag(F.col("revenue")))
