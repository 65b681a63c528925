"""Command-line interface for manual and scheduled runs. Exits with status 0 only if every step succeeded."""

import csv
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental import facts, feeds, upserts
from tillhouse.jobs import refresh, stages, summaries
from tillhouse.jobs.stages import Outputs
from tillhouse.plans.cleaning import with_iso_dates
from tillhouse.plans.dashboard import PAGE_SIZE, PANELS
from tillhouse.quality.audits import export_nulls, export_shapes
from tillhouse.schemas import Exports
from tillhouse.session import build_session
from tillhouse.sources.tables import read_as, read_exports
from tillhouse.sources.warehouse import DIM_CUSTOMERS, KEYS, Warehouse
from tillhouse.streaming import orders
from tillhouse.streaming.feed import Feed
from tillhouse.synthetic.exports import SEED, write_missing_exports

log = logging.getLogger(__name__)


def _print_csv(df: DataFrame) -> None:
    """Print a DataFrame as CSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _load_raw_exports(spark: SparkSession, options: Namespace) -> Exports:
    if options.tables:
        return with_iso_dates(read_exports(spark, options.tables), options.date_format)
    raw, rejected = stages.ingest_all(spark, options.input)
    if "output" in options:
        stages.store_rejected(rejected, _get_warehouse(spark, options))
    elif rejected_count := rejected.count():
        log.warning(
            "Rejected %d records; refresh, clean and load store them", rejected_count
        )
    return with_iso_dates(raw, options.date_format)


def _load_deduplicated(
    spark: SparkSession, options: Namespace
) -> stages.DeduplicatedExports:
    return stages.deduplicate_exports(
        _load_raw_exports(spark, options), options.run_date
    )


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Outputs(spark, options.output).warehouse


def refresh_all(spark: SparkSession, options: Namespace) -> None:
    """run all stages: audit CSVs, warehouse and reports"""
    audit = {"audit_compression": options.audit_compression}
    if options.input:
        refresh.full_refresh(
            spark,
            options.input,
            options.output,
            options.run_date,
            options.date_format,
            **audit,
        )
    else:
        refresh.refresh(
            _load_raw_exports(spark, options),
            Outputs(spark, options.output),
            options.run_date,
            **audit,
        )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """validate the exports and print their shapes and missing values"""
    raw = _load_raw_exports(spark, options)
    _print_csv(export_shapes(raw))
    _print_csv(export_nulls(raw))


def clean(spark: SparkSession, options: Namespace) -> None:
    """write the cleaned exports as audit CSVs"""
    audit_dir = Outputs(spark, options.output).audit_dir
    stages.write_audit_copies(
        _load_deduplicated(spark, options), audit_dir, options.audit_compression
    )


def transform(spark: SparkSession, options: Namespace) -> None:
    """build the star schema and the pre-aggregations and print their control totals"""
    _print_csv(
        summaries.transform_summary(
            stages.transform_all(_load_deduplicated(spark, options).star)
        )
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """replace the warehouse's star tables"""
    stages.load_warehouse(
        _load_deduplicated(spark, options).star, _get_warehouse(spark, options)
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """export the ten reports from the stored warehouse"""
    outputs = Outputs(spark, options.output)
    stages.require_success(stages.run_reports(outputs.warehouse, outputs.reports_dir))


def sql(spark: SparkSession, options: Namespace) -> None:
    """answer a query on the stored warehouse and print it as CSV"""
    _print_csv(_get_warehouse(spark, options).run_sql(options.text))


def panel(spark: SparkSession, options: Namespace) -> None:
    """print one dashboard panel from the stored warehouse"""
    _print_csv(PANELS[options.name](*_get_warehouse(spark, options).read_star()))


def page(spark: SparkSession, options: Namespace) -> None:
    """print one page of a stored table"""
    sort_keys = (key.partition(":") for key in options.order_by)
    order_by = [
        F.desc(name) if direction == "desc" else F.asc(name)
        for name, _, direction in sort_keys
    ]
    _print_csv(
        _get_warehouse(spark, options).page(
            options.table, order_by, options.page, options.size
        )
    )


def apply_feeds(spark: SparkSession, options: Namespace) -> None:
    """apply batches of order and customer changes to the stored warehouse and replace the reports"""
    order_batches = [read_as(spark, path, "order_updates") for path in options.orders]
    customer_batches = [
        read_as(spark, path, "customer_updates") for path in options.customers
    ]
    feeds.apply_feeds(Outputs(spark, options.output), order_batches, customer_batches)


def merge_orders(spark: SparkSession, options: Namespace) -> None:
    """merge a batch of newly received orders into the stored facts"""
    facts.merge_new_orders(
        _get_warehouse(spark, options), read_as(spark, options.batch, "raw_orders")
    )


def update_customers(spark: SparkSession, options: Namespace) -> None:
    """apply a batch of customer changes to the dimension and to the segments in the facts"""
    warehouse = _get_warehouse(spark, options)
    upserts.upsert_customers(
        warehouse.table(DIM_CUSTOMERS),
        read_as(spark, options.batch, "customer_updates"),
    )
    log.info(
        "%d orders changed segment", facts.restate_fact_segments(warehouse).count()
    )


def stream_orders(spark: SparkSession, options: Namespace) -> None:
    """clean arriving orders into the table streamed_orders and keep daily_revenue current"""
    warehouse = _get_warehouse(spark, options)
    feed = Feed(
        options.landing,
        f"{options.output}/checkpoints/streamed_orders",
        options.interval,
    )
    totals = [orders.daily_revenue(warehouse.table("daily_revenue"))]
    orders.start_order_stream(
        feed, warehouse.table("streamed_orders"), totals
    ).awaitTermination()


def compact(spark: SparkSession, options: Namespace) -> None:
    """fold the batches of incremental jobs into their stored tables"""
    for name in options.names:
        _get_warehouse(spark, options).table(name).compact()


def generate(spark: SparkSession, options: Namespace) -> None:
    """write synthetic CSV exports where the input folder has none"""
    write_missing_exports(
        spark,
        options.input,
        options.customers,
        options.products,
        options.orders,
        options.seed,
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """run a ready-made query on the loader's tables"""
    result = options.query(spark, options.tables)
    if options.save:
        result.write.parquet(options.save)
    else:
        _print_csv(result)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, function = name.partition(".")
    try:
        return getattr(import_module(f"tillhouse.{package}.queries"), function)
    except (ImportError, AttributeError):
        raise ArgumentTypeError(f"there is no query {name}") from None


def _parser() -> ArgumentParser:
    input_args, output_args, date_args, audit_args, batch_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    input_group = input_args.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--input", help="folder with customers.csv, products.csv and orders.csv"
    )
    input_group.add_argument("--tables", help="folder with the loader's Parquet tables")
    input_args.add_argument(
        "--date-format",
        help="pattern of the dates if they are not ISO, such as dd/MM/yyyy",
    )
    output_args.add_argument(
        "--output", required=True, help="folder for audit/, warehouse/ and reports/"
    )
    date_args.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="day that tenure counts up to",
    )
    audit_args.add_argument(
        "--plain-audit",
        dest="audit_compression",
        action="store_const",
        const=None,
        default=stages.AUDIT_COMPRESSION,
        help="write the audit CSVs as plain text instead of gzipped",
    )
    batch_args.add_argument("batch", help="Parquet file or folder")

    parser = ArgumentParser(
        prog="tillhouse", description="A retail order warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str,
        command: Callable[[SparkSession, Namespace], None],
        *parents: ArgumentParser,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser

    add("refresh", refresh_all, input_args, output_args, date_args, audit_args)
    add("ingest", ingest, input_args)
    add("clean", clean, input_args, output_args, date_args, audit_args)
    add("transform", transform, input_args, date_args)
    add("load", load, input_args, output_args, date_args)
    add("report", report, output_args)
    add("sql", sql, output_args).add_argument(
        "text", help="a query on dim_customers, dim_products and fact_orders"
    )
    add("panel", panel, output_args).add_argument("name", choices=PANELS)
    add("merge-orders", merge_orders, output_args, batch_args)
    add("update-customers", update_customers, output_args, batch_args)
    add("compact", compact, output_args).add_argument(
        "names", nargs="*", default=list(KEYS), help="tables to compact"
    )

    page_parser = add("page", page, output_args)
    page_parser.add_argument("table", help="a stored table, such as fact_orders")
    page_parser.add_argument(
        "--order-by",
        nargs="+",
        default=[],
        help="columns, each optionally followed by :desc",
    )
    page_parser.add_argument("--page", type=int, default=0, help="counted from 0")
    page_parser.add_argument("--size", type=int, default=PAGE_SIZE)

    feed_parser = add("apply-feeds", apply_feeds, output_args)
    for feed in ("orders", "customers"):
        feed_parser.add_argument(
            f"--{feed}",
            nargs="+",
            default=[],
            help=f"Parquet files or folders of changed {feed}",
        )

    stream_parser = add("stream-orders", stream_orders, output_args)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder in which Parquet files of raw orders land",
    )
    stream_parser.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )

    generate_parser = add("generate", generate)
    generate_parser.add_argument("--input", required=True, help="folder to fill")
    for name, default in (
        ("customers", 500),
        ("products", 100),
        ("orders", 5000),
        ("seed", SEED),
    ):
        generate_parser.add_argument(f"--{name}", type=int, default=default)

    query_parser = add("query", query)
    query_parser.add_argument(
        "query",
        type=_resolve_query,
        help="package and function, such as plans.total_kpis",
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder with the loader's Parquet tables"
    )
    query_parser.add_argument(
        "--save",
        help="write the result as Parquet to this new folder instead of printing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except Exception:
        log.exception("The job failed")
        return 1
    return 0
