"""Tests that large warehouse loads avoid sorting wide rows, which would spill, and avoid unnecessary copies."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import assert_rows_equal, create_df
from tillhouse.jobs import refresh, stages, summaries
from tillhouse.operators.lookup import lookup
from tillhouse.operators.sizes import estimated_bytes
from tillhouse.plans.star import Star, build_fact_orders
from tillhouse.session import MAX_CONCURRENT_WRITERS, settings
from tillhouse.sources.scratch import materialize_bucketed, materialize
from tillhouse.sources.tables import read_exports
from tillhouse.sources.warehouse import FACT_ORDERS, Warehouse


@pytest.fixture
def plain_session(spark):
    """Simulate a caller-provided session with concurrent writers disabled, so Spark sorts before multi-file writes."""
    session = spark.newSession()
    session.conf.set(MAX_CONCURRENT_WRITERS, "0")
    return session


def get_write_plans(spark, output_dir: Path) -> list[str]:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    recent_executions = status_store.executionsList().takeRight(10)
    plans = (
        recent_executions.apply(i).physicalPlanDescription()
        for i in range(recent_executions.size())
    )
    return [plan for plan in plans if "WriteFiles" in plan and str(output_dir) in plan]


def test_bucketed_write_avoids_sort(plain_session, tmp_path):
    assert (
        materialize_bucketed(plain_session.range(100), "id", 4, str(tmp_path)).count()
        == 100
    )
    (plan,) = get_write_plans(plain_session, tmp_path)
    assert ") Sort" not in plan
    assert plain_session.conf.get(MAX_CONCURRENT_WRITERS) == "0"


def test_partitioned_write_avoids_sort_and_returns_row_count(plain_session, tmp_path):
    facts = plain_session.range(100).selectExpr(
        "string(id) AS order_id", "2020 + id % 3 AS order_year"
    )
    warehouse = Warehouse(plain_session, str(tmp_path))
    assert warehouse.replace({FACT_ORDERS: facts}) == {FACT_ORDERS: 100}
    (plan,) = get_write_plans(plain_session, tmp_path)
    assert ") Sort" not in plan
    assert_rows_equal(
        warehouse.read(FACT_ORDERS), [(str(n), 2020 + n % 3) for n in range(100)]
    )


def test_bucketed_lookup_join_avoids_sort(spark, as_if_large, tmp_path, capsys):
    df = materialize(
        create_df(spark, [(1, "a"), (2, None), (3, ""), (4, "b")], "id int, k string"),
        str(tmp_path),
    )
    lookup_df = create_df(
        spark, [("a", "one"), ("a", "other"), (None, "null")], "k string, v string"
    )
    joined_df = lookup(
        df,
        lookup_df,
        ["k"],
        spread_by="id",
        null_matches_null=True,
        scratch=str(tmp_path),
    )
    joined_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert_rows_equal(
        joined_df,
        [
            (1, "a", "one"),
            (1, "a", "other"),
            (2, None, "null"),
            (3, "", None),
            (4, "b", None),
        ],
    )


def test_long_product_names_do_not_trigger_bucketing_of_orders(
    spark, odd_tables, tmp_path, capsys
):
    columns = "string(id) AS product_id", "'Toys' AS category", "'Budget' AS price_tier"
    wide_products = spark.range(0, 5000, 1, 1).selectExpr(
        *columns, "sha2(string(id), 512) AS product_name"
    )
    products = materialize(wide_products, str(tmp_path))
    customers = create_df(
        spark, [("c1", "Consumer")], "customer_id string, segment string"
    )
    orders = Star.from_tables(spark, odd_tables).clean_orders
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": str(estimated_bytes(products) // 4)},
    ):
        build_fact_orders(orders, customers, products, scratch=str(tmp_path)).explain()
    assert "Bucketed: true" not in capsys.readouterr().out


def test_refresh_writes_no_audit_copies_when_load_fails(
    spark, odd_tables, tmp_path, monkeypatch
):
    def fail_load(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(stages, "load_warehouse", fail_load)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh(
            read_exports(spark, odd_tables),
            stages.Outputs(spark, str(tmp_path)),
            date(2024, 1, 2),
        )
    assert not list(tmp_path.iterdir())


def test_distinct_order_count_is_aggregated_separately_from_sums(spark, capsys):
    ddl = "order_id string, order_year int, status string, segment string, net_revenue double"
    order_rows = [("o1", 2023, "Delivered", "Consumer", 0.1)] * 2 + [
        ("o2", 2023, "Delivered", None, 0.4)
    ]
    summary_df = summaries.facts_by_year_and_status(
        create_df(spark, [*order_rows, (None,) * 5], ddl)
    )
    summary_df.explain()
    id_aggregates = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Aggregate" in line and "order_id" in line
    ]
    assert id_aggregates and not [line for line in id_aggregates if "sum(" in line]
    assert_rows_equal(
        summary_df, [(2023, "Delivered", 3, 2, 2, 0.6), (None, None, 1, 0, 0, None)]
    )
