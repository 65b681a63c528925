"""Incremental updates to the warehouse fact table between full refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.upserts import upsert_latest
from tillhouse.operators.dedup import dedup_and_materialize
from tillhouse.operators.lookup import lookup
from tillhouse.operators.outliers import Fences
from tillhouse.operators.sizes import materialize_for_size_stats
from tillhouse.plans import cleaning
from tillhouse.plans.star import build_fact_orders
from tillhouse.schemas import ORDERS, RECEIVED_AT, ROW_NO
from tillhouse.sources.scratch import materialize, scratch_folder
from tillhouse.sources.stored_table import IS_NEW, Commit, StoredTable
from tillhouse.sources.warehouse import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_ORDERS,
    Warehouse,
)


def _filter_new_or_earlier_orders(
    orders: DataFrame, table: StoredTable, commit: Commit
) -> DataFrame:
    """Return orders that are new or have a lower ``row_no`` than the stored row. Never replaces full-refresh facts."""
    stored = table.read_keys(orders, commit)
    row_no_expr = ROW_NO if ROW_NO in stored.columns else "bigint(NULL)"
    stored_keys = stored.selectExpr(
        "order_id AS _id", f"{row_no_expr} AS _stored_no", f"false AS {IS_NEW}"
    ).distinct()
    joined = orders.join(stored_keys, F.expr("order_id <=> _id"), "left").fillna(
        {IS_NEW: True}
    )
    return joined.filter(f"{IS_NEW} OR {ROW_NO} < _stored_no").drop("_id", "_stored_no")


def merge_new_orders(warehouse: Warehouse, raw_orders: DataFrame) -> None:
    """Clean a batch of raw orders, enrich it from the stored dimensions and merge it into the fact table.

    Orders are deduplicated across batches, keeping the lowest ``row_no``. If the table is missing, the first batch
    creates it without ``is_outlier``. If a full refresh created it, new orders are flagged using its outlier fences.
    """
    table = warehouse.table(FACT_ORDERS)

    def build_facts(orders: DataFrame, scratch: str | None = None) -> DataFrame:
        dimensions = warehouse.read(DIM_CUSTOMERS), warehouse.read(DIM_PRODUCTS)
        return build_fact_orders(
            cleaning.tidy_orders(orders),
            *dimensions,
            keys_like=raw_orders,
            scratch=scratch,
        )

    with scratch_folder(warehouse.spark) as scratch:
        orders = dedup_and_materialize(
            raw_orders.drop(RECEIVED_AT), [ORDERS.key], [ROW_NO], scratch
        )
        if not table.exists():
            warehouse.replace({FACT_ORDERS: build_facts(orders, scratch)})
            return
        commit = table.current()
        facts = build_facts(
            _filter_new_or_earlier_orders(
                materialize_for_size_stats(orders, scratch), table, commit
            )
        )
        if "fences" in commit.properties:
            facts = cleaning.flag_outliers(facts, Fences(*commit.properties["fences"]))
        table.upsert(facts)


def upsert_fact_orders(warehouse: Warehouse, updates: DataFrame) -> None:
    """Replace each updated order's fact rows with its latest version, flagging outliers with the stored fences."""
    table = warehouse.table(FACT_ORDERS)
    fences = Fences(*table.current().properties["fences"])

    def build_facts(orders: DataFrame) -> DataFrame:
        clean = cleaning.flag_outliers(cleaning.tidy_orders(orders), fences)
        return build_fact_orders(
            clean,
            warehouse.read(DIM_CUSTOMERS),
            warehouse.read(DIM_PRODUCTS),
            keys_like=updates,
        )

    upsert_latest(table, updates, build_facts)


def restate_fact_segments(warehouse: Warehouse) -> DataFrame:
    """Update each fact row to its customer's current segment and return one row per changed order.

    Customers with stale facts are identified first, reading only two columns. There are usually few, so the wide fact
    rows are scanned without a shuffle. Facts with a null customer ID are never updated.
    """
    table = warehouse.table(FACT_ORDERS)
    facts = table.read()
    segments = warehouse.read(DIM_CUSTOMERS).selectExpr(
        "customer_id", "segment AS new_segment"
    )
    is_stale = "NOT (segment <=> new_segment)"
    changes = (
        facts.select("customer_id", "segment")
        .distinct()
        .join(segments, "customer_id")
        .filter(is_stale)
    )
    changes = materialize(changes.select("customer_id", "new_segment").distinct())
    stale = materialize(
        lookup(
            facts, changes, ["customer_id"], spread_by="order_id", how="inner"
        ).filter(is_stale)
    )
    table.upsert(stale.withColumn("segment", F.col("new_segment")).drop("new_segment"))
    group_cols = [
        "order_id",
        "customer_id",
        F.col("segment").alias("old_segment"),
        "new_segment",
    ]
    return stale.groupBy(*group_cols).agg(F.count("*").alias("fact_rows"))
