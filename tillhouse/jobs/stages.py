"""Refresh pipeline stages. Each can run independently and overwrites its previous output when rerun."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedup import dedup_and_materialize
from tillhouse.operators.profile import null_counts, union_tables
from tillhouse.operators.sizes import fits_broadcast, materialize_for_size_stats
from tillhouse.parallel import run_concurrently
from tillhouse.plans import aggregates
from tillhouse.plans.reports import REPORTS, Report
from tillhouse.plans.star import Star
from tillhouse.quality.audits import cleaning_audit
from tillhouse.schemas import (
    CUSTOMERS,
    LAYOUTS,
    LOADER_COLUMNS,
    ORDERS,
    ROW_NO,
    Exports,
)
from tillhouse.sources.csv_exports import CsvExport
from tillhouse.sources.csv_sinks import read_csv, write_csv, write_report_csv
from tillhouse.sources.files import Files
from tillhouse.sources.scratch import in_parquet, materialize
from tillhouse.sources.warehouse import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_ORDERS,
    Warehouse,
)

log = logging.getLogger(__name__)

REJECTED_RECORDS = "rejected_records"

# Uncompressed, the audit copies take about four times the space of all other outputs combined.
AUDIT_COMPRESSION = "gzip"


class Outputs:
    """Output locations for a refresh, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.audit_dir = f"{root}/audit"
        self.reports_dir = f"{root}/reports"
        self.warehouse = Warehouse(spark, f"{root}/warehouse")


class IngestedExports(NamedTuple):
    """The three typed exports and their combined rejected records."""

    raw: Exports
    rejected: DataFrame


def ingest_all(
    spark: SparkSession, input_dir: str, scratch: str | None = None
) -> IngestedExports:
    """Read the three CSV exports, validating all headers in order before validating any quoting."""
    exports = [CsvExport(spark, input_dir, layout) for layout in LAYOUTS]
    tables, rejected = zip(
        *run_concurrently(spark, (partial(export.read, scratch) for export in exports))
    )
    return IngestedExports(
        Exports(*tables), union_tables(dict(zip(Exports._fields, rejected)), "export")
    )


def store_rejected(rejected: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the rejected records table and log a warning if it is not empty."""
    (rejected_count,) = warehouse.replace({REJECTED_RECORDS: rejected}).values()
    if rejected_count:
        log.warning(
            "Rejected %d records; they are stored in %s",
            rejected_count,
            warehouse.table(REJECTED_RECORDS).path,
        )


class DeduplicatedExports(NamedTuple):
    """The star schema built on the deduplicated exports, and each export's row count before deduplication."""

    star: Star
    rows_in: dict[str, int]


def _profile_export(name: str, rows: DataFrame) -> int:
    """Log an export's shape and null counts, and return its row count."""
    row_count, nulls = rows.agg(
        F.count("*"), null_counts(rows.drop(*LOADER_COLUMNS))
    ).first()
    missing_counts = {column: count for column, count in sorted(nulls.items()) if count}
    log.info(
        "Raw %s: %d rows, %d columns, missing values %s",
        name,
        row_count,
        len(nulls),
        missing_counts,
    )
    return row_count


def deduplicate_exports(
    raw: Exports, run_date: date, scratch: str | None = None
) -> DeduplicatedExports:
    """Parse and deduplicate the exports once, so downstream stages only scan Parquet.

    Each export's shape and null counts are logged. Duplicate products are preserved.
    """
    spark = raw.orders.sparkSession
    raw = Exports(
        *run_concurrently(spark, (partial(in_parquet, df, scratch) for df in raw))
    )

    def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
        return dedup_and_materialize(rows, [key], [ROW_NO], scratch).drop(
            *LOADER_COLUMNS
        )

    def deduplicate_customers() -> DataFrame:
        df = deduplicate_by_key(raw.customers, CUSTOMERS.key)
        # Materializing again is only worth the storage if the size statistics let Spark broadcast the segments.
        return (
            materialize_for_size_stats(df, scratch)
            if fits_broadcast(raw.customers.select(CUSTOMERS.key, "segment"))
            else df
        )

    steps = [
        deduplicate_customers,
        lambda: deduplicate_by_key(raw.orders, ORDERS.key),
        *(partial(_profile_export, name, df) for name, df in raw._asdict().items()),
    ]
    customers, orders, *row_counts = run_concurrently(spark, steps)
    star = Star(
        Exports(customers, raw.products.drop(*LOADER_COLUMNS), orders), run_date
    )
    return DeduplicatedExports(
        star.with_statistics(), dict(zip(Exports._fields, row_counts))
    )


def write_audit_copies(
    source: DeduplicatedExports,
    audit_dir: str,
    compression: str | None = AUDIT_COMPRESSION,
) -> dict[str, DataFrame]:
    """Write the cleaned tables as CSV, log the cleaning metrics, and return the copies read back from storage.

    Each copy is a folder of CSV files with headers, uncompressed if ``compression`` is None.
    """
    star, spark = source.star, source.star.spark
    tables = {
        "customers_clean": star.clean_customers,
        "products_clean": star.clean_products,
        "orders_clean": star.clean_orders,
    }

    def log_cleaning_metrics() -> None:
        for table, metric, value in cleaning_audit(star, source.rows_in).collect():
            log.info(
                "Cleaning %s: %s = %s",
                table,
                metric,
                value if value is None else f"{value:.15g}",
            )

    write = partial(write_csv, compression=compression)
    writes = (
        partial(write, df, f"{audit_dir}/{name}.csv") for name, df in tables.items()
    )
    run_concurrently(spark, [*writes, log_cleaning_metrics])
    return {
        name: read_csv(spark, f"{audit_dir}/{name}.csv", df.schema)
        for name, df in tables.items()
    }


def transform_all(star: Star, scratch: str | None = None) -> dict[str, DataFrame]:
    """Return the three star schema tables and six pre-aggregations by name, materializing the facts once for reuse."""
    facts = materialize(star.with_statistics().fact_orders, scratch)
    tables = {
        DIM_CUSTOMERS: star.dim_customers,
        DIM_PRODUCTS: star.dim_products,
        FACT_ORDERS: facts,
    }
    return tables | aggregates.build_aggregations(
        facts, star.dim_customers, star.dim_products
    )


def load_warehouse(
    star: Star, warehouse: Warehouse, scratch: str | None = None
) -> None:
    """Overwrite the three star schema tables, saving the statistics so later changes are cleaned consistently.

    With a ``scratch`` folder, orders are joined to large dimensions without being shuffled.
    """
    facts = star.with_statistics().facts_through(scratch)
    tables = {
        DIM_CUSTOMERS: star.dim_customers,
        DIM_PRODUCTS: star.dim_products,
        FACT_ORDERS: facts,
    }
    warehouse.replace(
        tables,
        run_date=star.run_date.isoformat(),
        median_age=star.median_age,
        fences=star.fences,
    )


@dataclass(frozen=True)
class ReportOutcome:
    """Result of a report export: either the rows read back from the file and their count, or the error."""

    rows: DataFrame | None = None
    row_count: int | None = None
    error: str | None = None


def run_reports(
    warehouse: Warehouse, reports_dir: str, reports: Mapping[str, Report] = REPORTS
) -> dict[str, ReportOutcome]:
    """Export each report from the stored tables as ``<name>.csv``. A failed report does not stop the others.

    A failed report writes no file and leaves any stale one in place, so ``outcomes.json`` records which are current.
    """
    spark = warehouse.spark
    tables = warehouse.read_star()

    def export_report(name: str) -> ReportOutcome:
        path = f"{reports_dir}/{name}.csv"
        try:
            report = reports[name](*tables)
            row_count = write_report_csv(report, path)
        except Exception as error:
            reason = f"{type(error).__name__}: {error}".splitlines()[0]
            log.error("Report %s failed. %s", name, reason)
            return ReportOutcome(error=reason)
        log.info("Report %s: %d rows", name, row_count)
        return ReportOutcome(read_csv(spark, path, report.schema), row_count)

    outcomes = dict(
        zip(
            reports,
            run_concurrently(spark, (partial(export_report, name) for name in reports)),
        )
    )
    manifest = {
        name: {"row_count": outcome.row_count, "error": outcome.error}
        for name, outcome in outcomes.items()
    }
    Files(spark).write(f"{reports_dir}/outcomes.json", json.dumps(manifest, indent=2))
    return outcomes


class ReportsFailedError(RuntimeError):
    """Raised when one or more reports fail. The remaining reports are still exported."""


def require_success(outcomes: Mapping[str, ReportOutcome]) -> None:
    """Raise ``ReportsFailedError`` listing all errors if any report failed."""
    errors = [
        f"{name}: {outcome.error}"
        for name, outcome in outcomes.items()
        if outcome.error
    ]
    if errors:
        raise ReportsFailedError("\n".join(errors))
