"""Tests that incremental jobs match a full rebuild when batches are split, reordered, replayed or interrupted."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_rows_equal, run_sql, collect_tuples
from tillhouse.incremental import facts, feeds, totals, upserts
from tillhouse.jobs.stages import Outputs, load_warehouse
from tillhouse.plans.star import Star
from tillhouse.sources.stored_table import StoredTable
from tillhouse.sources.tables import SNAPSHOT_DATE, read_exports, read_table
from tillhouse.sources.warehouse import DIM_CUSTOMERS, FACT_ORDERS, Warehouse
from tillhouse.sql_specs import sql_spec


@pytest.fixture(scope="module")
def star(spark, odd_tables):
    return Star.from_tables(spark, odd_tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def stopped_before_commit(monkeypatch):
    def run(job):
        def fail_publish(*_):
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(StoredTable, "publish", fail_publish)
            job()

    return run


def test_new_orders_merge_into_refreshed_warehouse(
    spark, odd_tables, star, warehouse, capsys
):
    raw = read_exports(spark, odd_tables)
    initial_orders, new_orders = upserts.split_into_batches(raw.orders, "row_no", 2)
    refreshed = Star.from_raw(raw._replace(orders=initial_orders), SNAPSHOT_DATE)
    load_warehouse(refreshed, warehouse)
    facts.merge_new_orders(warehouse, new_orders)
    expected = star.fact_orders.withColumn(
        "is_outlier", refreshed.fences.flag(F.col("revenue"))
    )
    assert_rows_equal(warehouse.read(FACT_ORDERS), collect_tuples(expected))
    warehouse.read(FACT_ORDERS).explain()
    assert "Join" not in capsys.readouterr().out


def test_order_upserts_handle_reversed_and_replayed_batches(
    spark, odd_tables, star, warehouse, stopped_before_commit
):
    orders = warehouse.table("orders")
    upserts.store_clean_orders(star, orders)
    monthly = totals.monthly_revenue(warehouse.table("monthly"), star.dim_products)
    monthly.catch_up(orders)
    first, second, third = upserts.split_into_batches(
        read_table(spark, odd_tables, "order_updates"), "update_no", 3
    )

    upserts.upsert_orders(orders, third)
    monthly.catch_up(orders)
    upserts.upsert_orders(orders, second)
    stopped_before_commit(lambda: monthly.catch_up(orders))
    for batch in (first, third):
        upserts.upsert_orders(orders, batch)
    for _ in range(2):
        monthly.catch_up(orders)

    assert orders.current().changes == 3
    assert_matches_sql(
        upserts.read_with_change_kind(orders), odd_tables, sql_spec("upserted_orders")
    )
    monthly_sql = f"SELECT year_month, orders_after, revenue_after FROM ({sql_spec('restated_months')})"
    expected = run_sql(odd_tables, f"{monthly_sql} WHERE orders_after > 0").fetchall()
    assert_rows_equal(monthly.read().drop("units").filter("orders > 0"), expected)

    before_compaction = collect_tuples(monthly.read())
    orders.compact()
    monthly.catch_up(orders)
    assert_rows_equal(monthly.read(), before_compaction)


def test_segment_restatement_is_idempotent_and_preserves_other_columns(
    spark, odd_tables, star, warehouse
):
    load_warehouse(star, warehouse)
    before = collect_tuples(warehouse.read(FACT_ORDERS).drop("segment"))
    customers = warehouse.table(DIM_CUSTOMERS)
    for batch in reversed(
        upserts.split_into_batches(
            read_table(spark, odd_tables, "customer_updates"), "update_no", 2
        )
    ):
        upserts.upsert_customers(customers, batch)
    assert_matches_sql(
        upserts.read_with_change_kind(customers),
        odd_tables,
        sql_spec("upserted_customers"),
    )

    assert facts.restate_fact_segments(warehouse).count() > 0
    assert facts.restate_fact_segments(warehouse).count() == 0
    assert_rows_equal(warehouse.read(FACT_ORDERS).drop("segment"), before)
    stale_sql = "SELECT * FROM fact_orders f JOIN dim_customers c USING (customer_id) WHERE NOT f.segment <=> c.segment"
    assert warehouse.run_sql(stale_sql).count() == 0


def test_star_tables_read_without_joins_after_large_feeds(
    spark, odd_tables, star, tmp_path, as_if_large, capsys
):
    outputs = Outputs(spark, str(tmp_path))
    load_warehouse(star, outputs.warehouse)
    orders, customers = (
        read_table(spark, odd_tables, name)
        for name in ("order_updates", "customer_updates")
    )
    feeds.apply_feeds(outputs, [orders], [customers])
    assert_matches_sql(
        outputs.warehouse.read(FACT_ORDERS), odd_tables, sql_spec("facts_after_feeds")
    )
    for table in outputs.warehouse.read_star():
        table.explain()
    assert "Join" not in capsys.readouterr().out
