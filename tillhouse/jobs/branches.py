"""Ingest and refresh the exports of all branches in one job.

Each folder is an independent business: IDs, median age, quartiles and joins are all scoped to it. The folder is an
additional key column, so work is distributed evenly regardless of the number of folders or skew in their sizes.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import null_to_zero
from tillhouse.operators.lookup import lookup
from tillhouse.operators.outliers import QUARTILES, Fences
from tillhouse.operators.quantiles import grouped_quantiles
from tillhouse.parallel import run_concurrently
from tillhouse.plans import cleaning, reports
from tillhouse.plans.star import (
    build_dim_customers,
    build_dim_products,
    build_fact_orders,
)
from tillhouse.schemas import CLEANING, INGEST, LAYOUTS, REPORT, ROW_NO, Exports
from tillhouse.sources.csv_records import FILE_KEY_COLUMNS, Deliveries, per_layout
from tillhouse.sources.scratch import materialize, scratch_folder
from tillhouse.sources.warehouse import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_ORDERS,
    Warehouse,
)

log = logging.getLogger(__name__)

SCOPE = ["folder"]

INGESTION_FAILURES = "ingestion_failures"


def _find_missing_columns(*stages: str) -> Column:
    """Return the columns required by ``stages`` that are not in the header, or null if the file is missing."""
    return F.array_except(
        per_layout(
            lambda layout: F.lit(layout.needed_by(*stages)).cast("array<string>")
        ),
        "names",
    )


def _with_validation_results(headers: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Add each file's ``outcome``, the ``error`` for each folder's first failure, and a ``folder_passed`` flag."""
    missing_cols = _find_missing_columns(*stages)
    failure = F.when(F.isnull("names"), "missing_file").when(
        F.size(missing_cols) > 0, "missing_columns"
    )
    missing_cols_message = F.concat(
        F.lit("lacks the required columns "), F.array_join(missing_cols, ", ")
    )
    error = F.format_string(
        "%s/%s %s",
        "folder",
        "file_name",
        F.coalesce(missing_cols_message, F.lit("is absent")),
    )

    file_index = per_layout(lambda layout: F.lit(LAYOUTS.index(layout)))
    first_failure_index = F.min(F.when(failure.isNotNull(), file_index)).over(
        Window.partitionBy("folder")
    )
    return headers.withColumns(
        {
            "outcome": F.coalesce(
                F.when(file_index > first_failure_index, "skipped"),
                failure,
                F.lit("ok"),
            ),
            "error": F.when(file_index == first_failure_index, error),
            "folder_passed": first_failure_index.isNull(),
        }
    )


class IngestionResult:
    """Validation results for every input file, and the typed tables of the folders that pass.

    A folder's files are validated in order, and those after the first failure are skipped. A file fails if it is
    missing or lacks a column required by one of the given stages.
    """

    def __init__(self, records: DataFrame, stages: Sequence[str]):
        self.deliveries = Deliveries(records)
        self.verdicts = _with_validation_results(self.deliveries.headers, stages)

    @property
    def failures(self) -> DataFrame:
        """One row per failed folder, with an ``error`` that names the file and all of its missing columns."""
        return self.verdicts.select(*FILE_KEY_COLUMNS, "error").dropna()

    @cached_property
    def tables(self) -> Exports:
        """Rows from the folders that passed validation, with their ``folder`` and record number as ``row_no``."""
        valid_files = self.verdicts.filter("folder_passed")
        tables = (self.deliveries.read(layout, valid_files) for layout in LAYOUTS)
        return Exports(*(df.withColumnRenamed("record_no", ROW_NO) for df in tables))

    def summary(self) -> DataFrame:
        """Return each file's ``outcome``, with row, column and null-cell counts for files that are ``ok``."""
        is_ok = F.col("outcome") == "ok"
        return self.verdicts.join(
            self.deliveries.contents(), FILE_KEY_COLUMNS, "left"
        ).select(
            *FILE_KEY_COLUMNS,
            "outcome",
            F.when(is_ok, null_to_zero("row_count")).alias("row_count"),
            F.when(is_ok, F.size("names").cast("bigint")).alias("column_count"),
            F.when(is_ok, null_to_zero("null_cells")).alias("null_cells"),
        )


def ingest_folders(
    records: DataFrame, warehouse: Warehouse, stages: Sequence[str] = (INGEST,)
) -> IngestionResult:
    """Validate every folder and overwrite the ingestion failures table."""
    ingestion = IngestionResult(records, stages)
    (failure_count,) = warehouse.replace(
        {INGESTION_FAILURES: ingestion.failures}
    ).values()
    if failure_count:
        log.warning(
            "%d folders failed; %s tells why",
            failure_count,
            warehouse.table(INGESTION_FAILURES).path,
        )
    return ingestion


def _with_folder_quantiles(
    df: DataFrame, value_col: str, quantiles: Mapping[str, float], scratch: str
) -> DataFrame:
    """Add the named quantiles of ``value_col``, computed per folder, to each row."""
    df = materialize(df, scratch)
    value_counts = df.filter(F.isnotnull(value_col)).groupBy(*SCOPE, value_col).count()
    folder_quantiles = materialize(
        grouped_quantiles(value_counts, SCOPE, value_col, quantiles), scratch
    )
    return lookup(df, folder_quantiles, SCOPE, spread_by=ROW_NO).drop(ROW_NO)


def _clean_customers(deduplicated: DataFrame, scratch: str) -> DataFrame:
    normalized = cleaning.normalize_customers(deduplicated).drop("extra_columns")
    return cleaning.fill_ages(
        _with_folder_quantiles(normalized, "age", {"median": 0.5}, scratch),
        F.col("median"),
    )


def _clean_orders(deduplicated: DataFrame, scratch: str) -> DataFrame:
    orders = _with_folder_quantiles(
        cleaning.tidy_orders(deduplicated), "revenue", QUARTILES, scratch
    )
    return cleaning.flag_outliers(orders, Fences.around(F.col("q1"), F.col("q3"))).drop(
        *QUARTILES
    )


def refresh_folders(
    records: DataFrame, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Write the star schema tables for all valid folders, with a ``folder`` column, and return per-folder KPIs.

    The outcome is ``failed`` if a folder cannot be cleaned, and ``partial`` if it only lacks a column needed by a
    report. The fact table preserves undeclared order columns as strings in the ``extra_columns`` map.
    """
    ingestion = ingest_folders(records, warehouse, (INGEST, CLEANING))
    deduplicated = cleaning.deduplicate(ingestion.tables, SCOPE)
    with scratch_folder(warehouse.spark) as scratch:
        customers, orders = run_concurrently(
            warehouse.spark,
            [
                lambda: _clean_customers(deduplicated.customers, scratch),
                lambda: _clean_orders(deduplicated.orders, scratch),
            ],
        )
        dim_customers = build_dim_customers(customers, run_date, keep=SCOPE)
        dim_products = build_dim_products(
            cleaning.tidy_products(deduplicated.products), keep=SCOPE
        )
        facts = build_fact_orders(orders, dim_customers, dim_products, SCOPE)
        warehouse.replace(
            {
                DIM_CUSTOMERS: dim_customers,
                DIM_PRODUCTS: dim_products,
                FACT_ORDERS: facts,
            },
            keys={},
        )
    return _compute_folder_kpis(ingestion, warehouse.read(FACT_ORDERS))


def _compute_folder_kpis(ingestion: IngestionResult, facts: DataFrame) -> DataFrame:
    passed = F.col("folder_passed")
    lacks_report_cols = F.bool_or(F.size(_find_missing_columns(REPORT)) > 0)
    outcome = (
        F.when(~passed, "failed").when(lacks_report_cols, "partial").otherwise("ok")
    )
    folders = ingestion.verdicts.groupBy("folder", "folder_passed").agg(
        outcome.alias("outcome")
    )
    row_counts = facts.groupBy("folder").agg(
        F.count("*").alias("fact_rows"), F.sum("is_outlier").alias("outlier_rows")
    )
    count_cols = [
        F.when(passed, null_to_zero(name)).alias(name)
        for name in ("fact_rows", "outlier_rows", "total_orders", "total_customers")
    ]
    metrics = folders.join(row_counts, "folder", "left").join(
        reports.total_kpis(facts, SCOPE), "folder", "left"
    )
    return metrics.select("folder", "outcome", *count_cols, "total_revenue")
