"""Tests for CLI commands that read the Parquet source tables. CSV commands are covered by the refresh tests."""

import shutil

import pytest

from tests.support import assert_matches_sql
from tillhouse import cli
from tillhouse.jobs.stages import Outputs
from tillhouse.sql_specs import sql_spec


def test_apply_feeds_is_order_independent_and_idempotent(spark, odd_tables, tmp_path):
    output_args = ["--output", str(tmp_path)]
    order_args, customer_args = (
        [f"--{feed}s", f"{odd_tables}/{feed}_updates.parquet"]
        for feed in ("order", "customer")
    )
    assert (
        cli.main(
            ["load", "--tables", odd_tables, *output_args, "--run-date", "2024-01-02"]
        )
        == 0
    )
    for feed_args in (order_args, customer_args + order_args):
        assert cli.main(["apply-feeds", *output_args, *feed_args]) == 0
    facts = Outputs(spark, str(tmp_path)).warehouse.read("fact_orders")
    assert_matches_sql(facts, odd_tables, sql_spec("facts_after_feeds"))
    returned_count = facts.filter(
        "status = 'Returned' AND order_id IS NOT NULL"
    ).count()
    assert (
        f"\nReturned,{returned_count},"
        in (tmp_path / "reports/07_status_breakdown.csv").read_text()
    )


def test_stream_orders_ingests_landing_directory(spark, odd_tables, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{odd_tables}/raw_orders.parquet", tmp_path / "landing")
    assert (
        cli.main(
            [
                "stream-orders",
                "--landing",
                f"{tmp_path}/landing",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    expected_sql = f"SELECT * EXCLUDE (is_outlier) FROM ({sql_spec('clean_orders')})"
    assert_matches_sql(
        Outputs(spark, str(tmp_path)).warehouse.read("streamed_orders"),
        odd_tables,
        expected_sql,
    )
