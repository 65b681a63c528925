"""Full refresh pipeline: build the audit copies, star schema tables and report files from raw exports.

A refresh is idempotent: it depends only on its input and run date, and overwrites all of its outputs. To recover
from an interrupted run, simply rerun it.
"""

import logging
from collections.abc import Iterator, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.jobs import stages
from tillhouse.jobs.stages import AUDIT_COMPRESSION, Outputs
from tillhouse.parallel import run_concurrently
from tillhouse.plans import cleaning
from tillhouse.schemas import RECEIVED_AT, Exports
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.warehouse import KEYS

log = logging.getLogger(__name__)

# Scheduled time of the daily refresh.
DAILY_RUN_TIME = time(6, 0)


def refresh(
    raw: Exports,
    outputs: Outputs,
    run_date: date,
    rejected: DataFrame | None = None,
    audit_compression: str | None = AUDIT_COMPRESSION,
) -> dict[str, DataFrame]:
    """Refresh all outputs, read them back from storage and return them keyed by name.

    The warehouse is loaded first, so a failure there preserves the audit copies and rejected records of the last
    successful run. If a report fails, everything else is still refreshed before ``ReportsFailedError`` is raised.
    """
    log.info("Refreshing for %s", run_date)
    with scratch_folder(outputs.spark) as scratch:
        source = stages.deduplicate_exports(raw, run_date, scratch)
        stages.load_warehouse(source.star, outputs.warehouse, scratch)
        writes = [
            lambda: stages.run_reports(outputs.warehouse, outputs.reports_dir),
            lambda: stages.write_audit_copies(
                source, outputs.audit_dir, audit_compression
            ),
        ]
        if rejected is not None:
            writes.append(lambda: stages.store_rejected(rejected, outputs.warehouse))
        reports, audit_copies, *_ = run_concurrently(outputs.spark, writes)
    stages.require_success(reports)
    tables = {name: outputs.warehouse.read(name) for name in KEYS}
    return (
        audit_copies
        | tables
        | {name: outcome.rows for name, outcome in reports.items()}
    )


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    date_format: str | None = None,
    audit_compression: str | None = AUDIT_COMPRESSION,
) -> dict[str, DataFrame]:
    """Refresh from the three CSV exports in a folder. Dates are ISO unless ``date_format`` is set, e.g. dd/MM/yyyy.

    Nothing is written if a file or required column is missing, or if a quoted field is unterminated. Records with too
    many fields are excluded and written to the ``rejected_records`` warehouse table.
    """
    with scratch_folder(spark) as scratch:
        raw, rejected = stages.ingest_all(spark, input_dir, scratch)
        raw = cleaning.with_iso_dates(raw, date_format)
        return refresh(
            raw, Outputs(spark, output_dir), run_date, rejected, audit_compression
        )


def backfill_daily_refreshes(
    raw: Exports, outputs: Outputs, run_dates: Sequence[date]
) -> Iterator[tuple[date, dict[str, DataFrame]]]:
    """Backfill daily refreshes, yielding each run's outputs before the next run overwrites them.

    Earlier runs include only orders received before their scheduled time. The last run includes all orders.
    """
    for run_date in run_dates:
        cutoff = timestamp_ntz_literal(datetime.combine(run_date, DAILY_RUN_TIME))
        orders = (
            raw.orders
            if run_date == run_dates[-1]
            else raw.orders.filter(F.col(RECEIVED_AT) < cutoff)
        )
        yield run_date, refresh(raw._replace(orders=orders), outputs, run_date)
