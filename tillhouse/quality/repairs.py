"""Audit reports for the cleaning stage: modified values and dropped rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import nan_to_null
from tillhouse.operators.lookup import lookup
from tillhouse.operators.profile import union_tables
from tillhouse.operators.sizes import materialize_for_size_stats
from tillhouse.plans import cleaning
from tillhouse.plans.star import Star
from tillhouse.schemas import CUSTOMERS, ORDERS, PRODUCTS, ROW_NO, Exports, Layout


def _with_raw_values(df: DataFrame, layout: Layout) -> DataFrame:
    raw_cols = (
        nan_to_null(name).alias(name) if dtype == "double" else name
        for name, dtype, _ in layout.fields
    )
    return df.withColumn("raw", F.struct(*raw_cols))


def _count_changed_values(cleaned_df: DataFrame, layout: Layout) -> DataFrame:
    dtypes, exprs = dict(cleaned_df.dtypes), []
    for name in layout.columns:
        # A successfully parsed date is only a type conversion, so it does not count as a change.
        clean_expr = (
            f"IF({name} IS NULL, NULL, raw.{name})"
            if dtypes[name] == "timestamp_ntz"
            else name
        )
        change_expr = f"struct(string(raw.{name}) AS raw_value, string({clean_expr}) AS clean_value)"
        exprs.append(f"IF(raw.{name} <=> {clean_expr}, NULL, {change_expr}) AS {name}")
    diff_df = (
        cleaned_df.selectExpr(*exprs)
        .unpivot([], None, "column_name", "change")
        .filter("change IS NOT NULL")
    )
    return diff_df.groupBy("column_name", "change.raw_value", "change.clean_value").agg(
        F.count("*").alias("row_count")
    )


def value_repairs(star: Star) -> DataFrame:
    """Return the raw and cleaned form of each modified value, as strings, with the count of retained rows affected.

    Helps source system owners prioritize which spellings and placeholders to fix.
    """
    customers_df = cleaning.normalize_customers(
        _with_raw_values(star.kept.customers, CUSTOMERS)
    )
    cleaned = {
        CUSTOMERS: cleaning.fill_ages(customers_df, star.median_age),
        PRODUCTS: cleaning.tidy_products(
            _with_raw_values(star.kept.products, PRODUCTS)
        ),
        ORDERS: cleaning.tidy_orders(_with_raw_values(star.kept.orders, ORDERS)),
    }
    return union_tables(
        {
            layout.name: _count_changed_values(df, layout)
            for layout, df in cleaned.items()
        },
        "table_name",
    )


def _find_dropped_duplicates(df: DataFrame, layout: Layout) -> DataFrame:
    keys_df = df.select(ROW_NO, F.col(layout.key).alias("key_value"))
    key_counts_df = keys_df.groupBy("key_value").agg(
        F.min(ROW_NO).alias("kept_row_no"), F.count("*").alias("copies")
    )
    duplicate_keys_df = materialize_for_size_stats(key_counts_df.filter("copies > 1"))
    joined_df = lookup(
        keys_df,
        duplicate_keys_df,
        ["key_value"],
        spread_by=ROW_NO,
        how="inner",
        null_matches_null=True,
    )
    dropped_df = joined_df.filter(f"{ROW_NO} > kept_row_no")
    return dropped_df.selectExpr(
        ROW_NO, "key_value", "'duplicate' AS reason", "kept_row_no"
    )


def dropped_rows(raw: Exports) -> DataFrame:
    """Return each raw row dropped by cleaning, with the ``reason`` and, for duplicates, the retained row's number."""
    invalid_price_df = raw.products.filter("sell_price <= 0").selectExpr(
        ROW_NO,
        "product_id AS key_value",
        "'non_positive_price' AS reason",
        "NULL AS kept_row_no",
    )
    dropped_by_table = {
        CUSTOMERS.name: _find_dropped_duplicates(raw.customers, CUSTOMERS),
        PRODUCTS.name: invalid_price_df,
        ORDERS.name: _find_dropped_duplicates(raw.orders, ORDERS),
    }
    return union_tables(dropped_by_table, "table_name")
