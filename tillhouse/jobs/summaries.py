"""Reconciliation metrics for validating a job, computed from its outputs as read back from storage."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import exact_sum
from tillhouse.functions.numbers import null_to_zero
from tillhouse.functions.text import quoted
from tillhouse.jobs.stages import ReportOutcome
from tillhouse.operators.literals import literal_rows
from tillhouse.operators.ordering import to_single_partition, row_index_in_partition
from tillhouse.operators.profile import control_totals, union_tables
from tillhouse.operators.sizes import estimate_partition_count
from tillhouse.parallel import run_concurrently
from tillhouse.plans import measures
from tillhouse.plans.dashboard import PANELS
from tillhouse.plans.reports import Report
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_ORDERS,
    KEYS,
    Warehouse,
)

# Column summed for each output's control total. Unlisted outputs default to revenue.
REFRESH_CONTROL_COLUMNS = {
    "customers_clean": "age",
    "products_clean": "sell_price",
    DIM_CUSTOMERS: "age",
    DIM_PRODUCTS: "sell_price",
    "01_total_kpis": "total_revenue",
    "03_top_10_customers": "total_spent",
    "06_quarterly_growth": "quarterly_revenue",
}
TRANSFORM_CONTROL_COLUMNS = {
    DIM_CUSTOMERS: "tenure_days",
    DIM_PRODUCTS: "margin_pct",
    FACT_ORDERS: "discount_amount",
    "top_customers": "total_spent",
    "quarterly_growth": "quarterly_revenue",
    "segment_revenue": "net_revenue",
}

# Grouping column for each warehouse table's counts.
SLICE_COLUMNS = {
    DIM_CUSTOMERS: "age_group",
    DIM_PRODUCTS: "price_tier",
    FACT_ORDERS: "year_month",
}


def refresh_summary(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and control total of each refresh output."""
    return control_totals(
        outputs,
        {name: REFRESH_CONTROL_COLUMNS.get(name, "revenue") for name in outputs},
        "output",
    )


def transform_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, column count and control total of each transformed table."""
    totals = control_totals(
        tables,
        {name: TRANSFORM_CONTROL_COLUMNS.get(name, "revenue") for name in tables},
        "table_name",
    )
    column_counts = F.map_from_arrays(
        F.lit(list(tables)), F.lit([len(df.columns) for df in tables.values()])
    )
    column_count = (
        column_counts[F.col("table_name")].cast("bigint").alias("column_count")
    )
    return totals.select("table_name", "row_count", column_count, "control_total")


def _column_stats(col_name: str, dtype: str) -> Column:
    value = F.col(quoted(col_name))
    if dtype == "string":
        non_empty_count = F.count_if(value != "")
        total_length = null_to_zero(F.sum(F.length(value)))
    else:
        non_empty_count = F.count(value)
        total_length = F.lit(None).cast("bigint")
    return F.struct(
        F.lit(col_name).alias("column_name"),
        F.count("*").alias("row_count"),
        non_empty_count.alias("filled_count"),
        total_length.alias("text_length"),
    )


def audit_copy_summary(audit_copies: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each audit copy's columns: row count, count of non-null, non-empty values, and total string length."""

    def profile_columns(df: DataFrame) -> DataFrame:
        stats = F.array(*(_column_stats(name, dtype) for name, dtype in df.dtypes))
        return df.agg(stats.alias("figures")).select(F.inline("figures"))

    return union_tables(
        {name: profile_columns(df) for name, df in audit_copies.items()}, "output"
    )


def summarize_warehouse_slices(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct keys in the stored star schema tables, by age group, price tier and month."""
    sliced = {
        name: warehouse.read(name).select(
            F.col(column).alias("slice_value"), F.col(KEYS[name]).alias("key")
        )
        for name, column in SLICE_COLUMNS.items()
    }
    counts = F.count("*").alias("row_count"), F.count_distinct("key").alias("key_count")
    return (
        union_tables(sliced, "table_name")
        .groupBy("table_name", "slice_value")
        .agg(*counts)
    )


def facts_by_year_and_status(facts: DataFrame) -> DataFrame:
    """Compute metrics by year and status that reveal missing, duplicated or partially enriched fact rows.

    Distinct orders are counted separately, in size-bounded partitions, to avoid shuffling every sum with each ID.
    """
    keys = ("order_year", "status")
    metric_cols = ("fact_rows", "orders", "with_segment", "revenue")
    grouped = measures.with_row_weight(facts).groupBy(*keys)
    order_ids = facts.select(*keys, "order_id").repartition(
        estimate_partition_count(facts, 16 * 2**20), "order_id"
    )
    order_counts = order_ids.groupBy(*keys).agg(
        F.count_distinct("order_id").alias("orders")
    )
    sums = grouped.agg(
        measures.fact_rows().alias("fact_rows"),
        measures.fact_rows("segment IS NOT NULL").alias("with_segment"),
        measures.revenue(),
    )
    partial_metrics = sums.unionByName(order_counts, allowMissingColumns=True)
    return partial_metrics.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )


def compute_run_metrics(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row of the metrics that change between daily refreshes."""
    partial_metrics = (
        outputs[FACT_ORDERS]
        .selectExpr("count(*) AS fact_rows", "count_if(is_outlier = 1) AS outlier_rows")
        .unionByName(
            outputs["01_total_kpis"].select("total_orders", "total_revenue"),
            allowMissingColumns=True,
        )
        .unionByName(
            outputs[DIM_CUSTOMERS].selectExpr("sum(tenure_days) AS tenure_days_sum"),
            allowMissingColumns=True,
        )
    )
    return partial_metrics.agg(
        *(F.max(name).alias(name) for name in partial_metrics.columns)
    )


def _cells(df: DataFrame, position: Column) -> DataFrame:
    """Unpivot to one row per cell, with the source row's position and the value as a string or number."""
    cell_exprs = [
        (
            f"'{name}', string({name}), double(NULL)"
            if dtype in ("string", "timestamp_ntz")
            else f"'{name}', string(NULL), double({name})"
        )
        for name, dtype in df.dtypes
    ]
    stack_expr = f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS (column_name, text_value, number_value)"
    return df.withColumn("_position", position).selectExpr(
        "bigint(_position) AS position", stack_expr
    )


def report_cells(outcomes: Mapping[str, ReportOutcome]) -> DataFrame:
    """Return one row per exported report cell. Each file is read as one partition, so row indexes follow file order."""
    reports = {
        name: outcome.rows for name, outcome in outcomes.items() if not outcome.error
    }
    cells = union_tables(
        {
            name: _cells(df, row_index_in_partition() + 1)
            for name, df in reports.items()
        },
        "report",
    )
    return cells.withColumn("text_value", F.expr("nullif(text_value, '')"))


def dashboard_cells(warehouse: Warehouse) -> DataFrame:
    """Return one row per dashboard cell, using only stored tables. Each panel's rows are numbered in one partition."""
    tables = warehouse.read_star()

    def unpivot_panel(panel: Report) -> DataFrame:
        return materialize(
            _cells(to_single_partition(panel(*tables)), row_index_in_partition() + 1)
        )

    panels = run_concurrently(
        warehouse.spark, (partial(unpivot_panel, panel) for panel in PANELS.values())
    )
    return union_tables(dict(zip(PANELS, panels)), "panel")


def rows_by_day(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return daily row counts and control totals: customer tenure by signup date and fact revenue by order date."""
    columns = {
        DIM_CUSTOMERS: ("signup_date", "tenure_days"),
        FACT_ORDERS: ("order_date", "net_revenue"),
    }
    projections = {
        name: outputs[name].selectExpr(
            f"date({date_col}) AS calendar_day", f"double({value_col}) AS value"
        )
        for name, (date_col, value_col) in columns.items()
    }
    metrics = F.count("*").alias("row_count"), null_to_zero(exact_sum("value")).alias(
        "control_total"
    )
    return (
        union_tables(projections, "table_name")
        .groupBy("table_name", "calendar_day")
        .agg(*metrics)
    )


def report_outcomes(
    spark: SparkSession, outcomes: Mapping[str, ReportOutcome]
) -> DataFrame:
    """Return one row per attempted report, with its row count or error message."""
    rows = [
        (name, outcome.error is None, outcome.row_count, outcome.error)
        for name, outcome in outcomes.items()
    ]
    return literal_rows(
        spark,
        rows,
        "report string, succeeded boolean, row_count bigint, error_text string",
    )
