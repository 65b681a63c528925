"""Entry points that run jobs on the loader's Parquet tables in ``data_dir`` and return results from their outputs.

If ``output_dir`` is omitted, a job writes to a new folder under the session's shared folder.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import branches, refresh, stages, summaries
from tillhouse.jobs.stages import Outputs
from tillhouse.plans.star import Star
from tillhouse.schemas import CUSTOMERS, ORDERS, PRODUCTS, Layout
from tillhouse.sources.csv_records import Deliveries
from tillhouse.sources.scratch import materialize, new_output_folder, scratch_folder
from tillhouse.sources.tables import SNAPSHOT_DATE, read_exports, read_table
from tillhouse.synthetic.exports import write_missing_exports

# Ad hoc warehouse query: returns by age group and price tier. Facts are aggregated before the joins so high-volume
# customers or products do not become hot keys. An order has one customer and one product, so distinct order counts are
# additive as long as a product is counted once per tier. Amounts that do not fit the decimal type are summed as doubles.
RETURNS_BY_AGE_AND_TIER = """
WITH returned AS (
    SELECT customer_id, product_id, count(DISTINCT order_id) AS orders, sum(quantity) AS units,
           sum(amount) AS exact, sum(IF(amount IS NULL, net_revenue, 0)) AS beyond
    FROM (SELECT *, try_cast(net_revenue AS DECIMAL(28, 14)) AS amount FROM fact_orders WHERE status = 'Returned')
    GROUP BY customer_id, product_id
),
listings AS (
    SELECT product_id, price_tier, row_number() OVER (PARTITION BY product_id, price_tier ORDER BY product_id) AS copy
    FROM dim_products
)
SELECT c.age_group, p.price_tier,
       sum(IF(p.copy = 1, r.orders, 0)) AS orders,
       count(DISTINCT r.customer_id) AS customers,
       sum(r.units) AS units,
       round(double(coalesce(sum(r.exact), 0)) + sum(r.beyond), 2) AS revenue
FROM returned r
JOIN dim_customers c ON c.customer_id = r.customer_id
JOIN listings p ON p.product_id = r.product_id
GROUP BY c.age_group, p.price_tier
"""


def _get_outputs(spark: SparkSession, output_dir: str | None) -> Outputs:
    return Outputs(spark, output_dir or new_output_folder(spark, "outputs"))


def _build_warehouse_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Outputs:
    outputs = _get_outputs(spark, output_dir)
    stages.load_warehouse(Star.from_tables(spark, data_dir), outputs.warehouse)
    return outputs


def _read_branch_files(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    return (
        Deliveries(read_table(spark, data_dir, "csv_records"))
        .read(layout)
        .select("folder", *layout.columns)
    )


def read_customers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all branches' customer files into one typed DataFrame."""
    return _read_branch_files(spark, data_dir, CUSTOMERS)


def read_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all branches' product files into one typed DataFrame."""
    return _read_branch_files(spark, data_dir, PRODUCTS)


def read_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all branches' order files into one typed DataFrame."""
    return _read_branch_files(spark, data_dir, ORDERS)


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each input file's missing columns and the stage that requires each one."""
    return Deliveries(read_table(spark, data_dir, "csv_records")).missing_columns()


def quarantine_csv_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with all malformed CSV records, including their source and reason."""
    quarantine = _get_outputs(spark, output_dir).warehouse.table("quarantine")
    quarantine.replace(
        Deliveries(read_table(spark, data_dir, "csv_records")).damaged_records()
    )
    return quarantine.read()


def ingest_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each branch's three files in order, store the failures and return per-file outcomes and counts."""
    records = read_table(spark, data_dir, "csv_records")
    return branches.ingest_folders(
        records, _get_outputs(spark, output_dir).warehouse
    ).summary()


def refresh_each_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each valid branch's raw CSV records into the star schema and return per-branch KPIs."""
    records = read_table(spark, data_dir, "csv_records")
    return branches.refresh_folders(
        records, _get_outputs(spark, output_dir).warehouse, SNAPSHOT_DATE
    )


def clean_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the three exports, write them as audit CSVs and return column statistics for the copies."""
    with scratch_folder(spark) as scratch:
        source = stages.deduplicate_exports(
            read_exports(spark, data_dir), SNAPSHOT_DATE, scratch
        )
        return summaries.audit_copy_summary(
            stages.write_audit_copies(source, _get_outputs(spark, output_dir).audit_dir)
        )


def transform_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and the pre-aggregations, and return each table's shape and control total."""
    return summaries.transform_summary(
        stages.transform_all(Star.from_tables(spark, data_dir))
    )


def run_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse, export the ten reports from it and return one row per exported cell."""
    outputs = _build_warehouse_outputs(spark, data_dir, output_dir)
    return summaries.report_cells(
        stages.run_reports(outputs.warehouse, outputs.reports_dir)
    )


def run_sql(
    spark: SparkSession,
    data_dir: str,
    text: str = RETURNS_BY_AGE_AND_TIER,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the warehouse and run a SQL query against it."""
    return _build_warehouse_outputs(spark, data_dir, output_dir).warehouse.run_sql(text)


def dashboard_from_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse, build the dashboard panels using only the stored tables and return one row per cell."""
    return summaries.dashboard_cells(
        _build_warehouse_outputs(spark, data_dir, output_dir).warehouse
    )


def daily_refresh(
    spark: SparkSession, data_dir: str, num_days: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Backfill the last ``num_days`` daily refreshes into the same outputs and return one row of metrics per run."""
    run_dates = [
        SNAPSHOT_DATE - timedelta(days=offset) for offset in reversed(range(num_days))
    ]
    runs = refresh.backfill_daily_refreshes(
        read_exports(spark, data_dir), _get_outputs(spark, output_dir), run_dates
    )
    run_metrics = (
        materialize(
            summaries.compute_run_metrics(outputs).select(
                F.lit(str(run_date)).cast("date").alias("run_date"), "*"
            )
        )
        for run_date, outputs in runs
    )
    return reduce(DataFrame.union, run_metrics)


def bootstrap_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed an empty input folder with synthetic exports sized like the real ones, refresh, and count output rows."""
    root = output_dir or new_output_folder(spark, "bootstrap")
    row_counts = (df.count() for df in read_exports(spark, data_dir))
    write_missing_exports(spark, f"{root}/input", *row_counts, compression="gzip")
    outputs = refresh.full_refresh(spark, f"{root}/input", root, SNAPSHOT_DATE)
    return summaries.refresh_summary(outputs).select("output", "row_count")
