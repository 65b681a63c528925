"""Audits of the raw exports and of the changes made by cleaning and modelling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_timestamp
from tillhouse.functions.money import exact_sum
from tillhouse.functions.numbers import nan_to_null, null_to_zero
from tillhouse.operators.literals import literal_rows
from tillhouse.operators.lookup import lookup
from tillhouse.operators.profile import profile_nulls, profile_shape, union_tables
from tillhouse.operators.sizes import estimate_partition_count
from tillhouse.plans.measures import with_row_weight
from tillhouse.plans.star import Star
from tillhouse.schemas import (
    COPIES,
    DELIVERED,
    LAYOUTS,
    LOADER_COLUMNS,
    ROW_NO,
    Exports,
    Layout,
)
from tillhouse.sources.warehouse import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_ORDERS

# Reconciliation buckets for raw order revenue, in order of precedence. Join fan-out is counted on top of the others.
REVENUE_BUCKETS = (
    "duplicate",
    "not_delivered",
    "unknown_product",
    "dropped_product",
    "unknown_customer",
    "no_date",
    "complete",
    "fan_out",
)


def _drop_loader_columns(raw: Exports) -> dict[str, DataFrame]:
    return {name: df.drop(*LOADER_COLUMNS) for name, df in raw._asdict().items()}


def export_shapes(raw: Exports) -> DataFrame:
    """Return the row and column counts of each export."""
    return union_tables(
        {name: profile_shape(df) for name, df in _drop_loader_columns(raw).items()},
        "table_name",
    )


def export_nulls(raw: Exports) -> DataFrame:
    """Return the missing value count for each export column that has any."""
    return union_tables(
        {name: profile_nulls(df) for name, df in _drop_loader_columns(raw).items()},
        "table_name",
    )


def cleaning_audit(star: Star, raw_counts: Mapping[str, int | Column]) -> DataFrame:
    """Return cleaning metrics as ``table_name``, ``metric`` and ``value``, given each export's raw row count."""

    def build_metrics(
        name: str, df: DataFrame, removed_col: str, **metrics: Column
    ) -> DataFrame:
        stats = df.agg(
            F.count("*").alias("rows_out"),
            *(value.alias(metric) for metric, value in metrics.items()),
        )
        wide = stats.withColumn("rows_in", F.lit(raw_counts[name])).withColumn(
            removed_col, F.expr("rows_in - rows_out")
        )
        return wide.unpivot([], None, "metric", "value").selectExpr(
            "metric", "double(value) AS value"
        )

    metrics_by_table = {
        "customers": build_metrics(
            "customers",
            star.customers,
            "duplicates_removed",
            ages_missing=F.count_if(F.isnull("age")),
            median_age=F.lit(star.median_age),
            emails_invalid=F.count_if(F.isnull("email")),
        ),
        "products": build_metrics("products", star.products, "rows_dropped"),
        "orders": build_metrics(
            "orders",
            star.kept.orders,
            "duplicates_removed",
            discounts_clipped=F.count_if(~nan_to_null("discount").between(0, 1)),
            outliers_flagged=F.count_if(star.fences.excludes(nan_to_null("revenue"))),
            dates_invalid=F.count_if(parse_timestamp(F.col("order_date")).isNull()),
        ),
    }
    return union_tables(metrics_by_table, "table_name")


def _find_duplicate_keys(df: DataFrame, layout: Layout) -> DataFrame:
    columns = (
        nan_to_null(name).alias(name) if dtype == "double" else name
        for name, dtype, _ in layout.fields
    )
    versions = df.groupBy(*columns).agg(
        F.count("*").alias("copies"),
        F.min(ROW_NO).alias("first_row_no"),
        F.max(ROW_NO).alias("last_row_no"),
    )
    key_stats = versions.groupBy(F.col(layout.key).alias("key_value")).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first_row_no").alias("first_row_no"),
        F.max("last_row_no").alias("last_row_no"),
    )
    return key_stats.filter("copies > 1")


def duplicate_key_report(raw: Exports) -> DataFrame:
    """Report the duplicate ids in each export. Where ``versions`` exceeds 1, keeping the first row loses data."""
    return union_tables(
        {
            layout.name: _find_duplicate_keys(df, layout)
            for layout, df in zip(LAYOUTS, raw)
        },
        "table_name",
    )


def star_key_check(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Report violations of the star schema's primary and foreign keys, which are not enforced on load.

    All key occurrences are counted in one aggregation, which avoids a join and reduces hot keys before the shuffle.
    Valid order ids are nearly as numerous as the fact rows, so they are filtered out first, in tasks of bounded size.
    """
    key_cols = ["order_id", "customer_id", "product_id"]
    fact_keys = (
        with_row_weight(facts)
        .select(*key_cols, COPIES)
        .repartition(estimate_partition_count(facts), "order_id")
    )
    is_valid_id = F.expr(
        f"order_id IS NOT NULL AND sum({COPIES}) OVER (PARTITION BY order_id) = 1"
    )
    keys = fact_keys.withColumn("sound", is_valid_id).unpivot(
        [COPIES, "sound"], key_cols, "column_name", "key_value"
    )
    keys = keys.filter("column_name <> 'order_id' OR NOT sound").drop("sound")
    keys = keys.withColumn("dimension", F.lit(None).cast("string"))
    for name, dimension, key in (
        (DIM_CUSTOMERS, customers, "customer_id"),
        (DIM_PRODUCTS, products, "product_id"),
    ):
        keys = keys.union(dimension.select(F.lit(0), F.lit(key), key, F.lit(name)))
    key_counts = keys.groupBy("column_name", "key_value").agg(
        F.max("dimension").alias("dimension"),
        F.count("dimension").alias("listings"),
        F.sum(COPIES).alias("facts"),
    )

    def build_finding(table: Column, count_col: str, violation: Column) -> Column:
        problem = F.when(F.isnull("key_value"), "null_key").otherwise(violation)
        return F.struct(
            table.alias("table_name"),
            problem.alias("problem"),
            F.col(count_col).alias("row_count"),
        )

    dim_check = F.when(F.expr("listings > 1"), "repeated_key")
    fact_check = F.when(
        F.expr("column_name = 'order_id' AND facts > 1"), "repeated_key"
    ).when(F.expr("column_name <> 'order_id' AND listings = 0"), "orphan")
    findings = F.array(
        build_finding(F.col("dimension"), "listings", dim_check),
        build_finding(F.lit(FACT_ORDERS), "facts", fact_check),
    )
    return (
        key_counts.select("column_name", "key_value", F.inline(findings))
        .filter("row_count > 0 AND problem IS NOT NULL")
        .select("table_name", "column_name", "key_value", "problem", "row_count")
    )


def revenue_reconciliation(raw: Exports, star: Star) -> DataFrame:
    """Reconcile the raw export with the reported total, giving rows and revenue for each of ``REVENUE_BUCKETS``.

    Dropped duplicates are never enumerated. Their bucket is the raw totals minus the deduplicated totals.
    """
    all_listings = raw.products.selectExpr("product_id", "0 AS kept").union(
        star.products.selectExpr("product_id", "1")
    )
    listings = all_listings.groupBy("product_id").agg(F.sum("kept").alias("listings"))
    accounts = raw.customers.selectExpr("customer_id", "true AS has_account").distinct()
    orders = lookup(
        star.orders, accounts, ["customer_id"], spread_by=ROW_NO, keys_like=raw.orders
    )
    orders = lookup(
        orders,
        listings,
        ["product_id"],
        spread_by=ROW_NO,
        null_matches_null=True,
        keys_like=raw.orders,
    )
    bucket = F.expr(f"""
        CASE WHEN status IS DISTINCT FROM '{DELIVERED}' THEN 'not_delivered'
             WHEN product_id IS NULL OR listings IS NULL THEN 'unknown_product'
             WHEN listings = 0 THEN 'dropped_product'
             WHEN has_account IS NULL THEN 'unknown_customer'
             WHEN order_date IS NULL THEN 'no_date'
             ELSE 'complete' END AS bucket""")
    fan_out_count = F.expr(
        f"IF(status = '{DELIVERED}' AND listings > 1, listings - 1, 0) AS repeats"
    )
    agg_exprs = [
        F.count("*").alias("row_count"),
        exact_sum(F.col("revenue")).alias("total"),
    ]

    deduplicated_totals = orders.groupBy(bucket, fan_out_count).agg(*agg_exprs)
    stack_expr = (
        "stack(3, bucket, 1L, 'duplicate', -1L, 'fan_out', repeats) AS (bucket, times)"
    )
    entries = (
        deduplicated_totals.selectExpr(stack_expr, "row_count", "total")
        .selectExpr("bucket", "row_count * times AS row_count", "total", "times")
        .union(raw.orders.agg(F.lit("duplicate"), *agg_exprs, F.lit(1)))
    )
    revenue = null_to_zero(exact_sum("total", F.col("times")))
    all_buckets = literal_rows(
        raw.orders.sparkSession, zip(REVENUE_BUCKETS), "bucket string"
    )
    return (
        entries.unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(
            null_to_zero(F.sum("row_count")).alias("row_count"),
            revenue.alias("revenue"),
        )
    )
