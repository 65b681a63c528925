"""Queries that load a table from the exports in ``data_dir``, then apply the change feeds from the same directory.

If ``warehouse_dir`` is omitted, tables are written to a new subdirectory of the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental import facts, feeds, history, totals, upserts
from tillhouse.jobs.stages import Outputs, deduplicate_exports, load_warehouse
from tillhouse.plans.star import Star
from tillhouse.schemas import UPDATE_NO
from tillhouse.sources.scratch import new_output_folder, scratch_folder
from tillhouse.sources.tables import SNAPSHOT_DATE, read_exports, read_table
from tillhouse.sources.warehouse import DIM_CUSTOMERS, FACT_ORDERS, Warehouse


def _get_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    return Warehouse(spark, warehouse_dir or new_output_folder(spark, "warehouse"))


def upsert_order_updates(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = 3,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert all order corrections and status changes and return the clean orders table."""
    orders = _get_warehouse(spark, warehouse_dir).table("clean_orders")
    upserts.store_clean_orders(Star.from_tables(spark, data_dir), orders)
    for batch in upserts.split_into_batches(
        read_table(spark, data_dir, "order_updates"), UPDATE_NO, num_batches
    ):
        upserts.upsert_orders(orders, batch)
    return upserts.read_with_change_kind(orders)


def upsert_dim_customers(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = 3,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert all new and changed customers and return the customer dimension."""
    customers = _get_warehouse(spark, warehouse_dir).table(DIM_CUSTOMERS)
    upserts.store_dim_customers(Star.from_tables(spark, data_dir), customers)
    for batch in upserts.split_into_batches(
        read_table(spark, data_dir, "customer_updates"), UPDATE_NO, num_batches
    ):
        upserts.upsert_customers(customers, batch)
    return upserts.read_with_change_kind(customers)


def restate_monthly_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the order corrections and return monthly revenue before and after the restatement."""
    warehouse = _get_warehouse(spark, warehouse_dir)
    star = Star.from_tables(spark, data_dir)
    orders = warehouse.table("clean_orders")
    upserts.store_clean_orders(star, orders)
    monthly_totals = totals.monthly_revenue(
        warehouse.table("monthly_revenue"), star.dim_products
    )
    monthly_totals.catch_up(orders)
    upserts.upsert_orders(orders, read_table(spark, data_dir, "order_updates"))
    return totals.restate_totals(monthly_totals, orders)


def restate_fact_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the customer updates and return the orders whose segment was restated."""
    warehouse = _get_warehouse(spark, warehouse_dir)
    load_warehouse(Star.from_tables(spark, data_dir), warehouse)
    upserts.upsert_customers(
        warehouse.table(DIM_CUSTOMERS), read_table(spark, data_dir, "customer_updates")
    )
    return facts.restate_fact_segments(warehouse)


def refresh_from_feeds(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply both change feeds to the warehouse, refresh its reports and return the fact table."""
    outputs = Outputs(spark, output_dir or new_output_folder(spark, "outputs"))
    with scratch_folder(spark) as scratch:
        exports = deduplicate_exports(
            read_exports(spark, data_dir), SNAPSHOT_DATE, scratch
        )
        load_warehouse(exports.star, outputs.warehouse, scratch)
    backlogs = (
        read_table(spark, data_dir, name)
        for name in ("order_updates", "customer_updates")
    )
    feeds.apply_feeds(
        outputs,
        *(
            upserts.split_into_batches(backlog, UPDATE_NO, num_batches)
            for backlog in backlogs
        )
    )
    return outputs.warehouse.read(FACT_ORDERS)


def customer_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return the SCD Type 2 history of each customer's city and segment."""
    table = _get_warehouse(spark, warehouse_dir).table("customer_history")
    customers, updates = (
        read_table(spark, data_dir, name)
        for name in ("raw_customers", "customer_updates")
    )
    table.replace(history.customer_history(customers, updates), key="customer_id")
    return table.read()
