"""Streaming tests on a few handwritten orders, with restarts between batches and failures injected around commits."""

from dataclasses import replace
from datetime import date, datetime
from math import nan

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import create_arrow_table, assert_rows_equal, create_df
from tillhouse.sources.stored_table import StoredTable
from tillhouse.sources.tables import SCHEMAS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import monitor, orders, statuses
from tillhouse.streaming.feed import Feed


def order(
    row_no,
    order_id,
    revenue,
    status="Delivered",
    day="2023-05-01",
    at=datetime(2023, 5, 2),
    discount=0.1,
):
    return (
        row_no,
        order_id,
        "c1",
        "p1",
        day,
        2,
        discount,
        revenue,
        None,
        status,
        "App",
        "Card",
        at,
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "landing").mkdir()
    return Feed(f"{tmp_path}/landing", f"{tmp_path}/checkpoint")


@pytest.fixture
def land(feed):
    def write_landing_file(*rows, table="raw_orders"):
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[table]),
            f"{feed.landing_dir}/{rows[0][0]}.parquet",
        )

    return write_landing_file


def run_and_interrupt_at_commit(monkeypatch, start_stream, table, after_commit):
    """Run the stream and inject a failure just before or just after its next commit to the table."""
    original_publish = StoredTable.publish

    def publish_with_failure(self, commit):
        if self.path != table.path or after_commit:
            original_publish(self, commit)
        if self.path == table.path:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "publish", publish_with_failure)
        start_stream().awaitTermination()


@pytest.mark.parametrize(
    "stop_at, after_commit", [("orders", False), ("orders", True), ("daily", True)]
)
def test_orders_and_totals_are_stored_exactly_once(
    warehouse, feed, land, monkeypatch, stop_at, after_commit
):
    orders_table = warehouse.table("orders")
    daily_totals = orders.daily_revenue(warehouse.table("daily"))

    def start_stream():
        return orders.start_order_stream(feed, orders_table, [daily_totals])

    land(
        order(2, "a", 99),
        order(1, "a", 10, " DELIVERED"),
        order(3, "b", 20, "Pending"),
        order(4, None, 1),
    )
    start_stream().awaitTermination()
    assert_rows_equal(daily_totals.read(), [(date(2023, 5, 1), "App", 1, 4, 11)])

    land(
        order(5, "b", 99),
        order(6, None, 99),
        order(7, "c", 0.005),
        order(8, "d", nan, day="tbd"),
    )
    run_and_interrupt_at_commit(
        monkeypatch, start_stream, warehouse.table(stop_at), after_commit
    )
    land(order(9, "c", 99), order(10, "e", 5, day="2020-01-01T10:00:00"))
    for _ in range(2):
        start_stream().awaitTermination()

    expected_orders = [(1, "a"), (3, "b"), (4, None), (7, "c"), (8, "d"), (10, "e")]
    assert_rows_equal(orders_table.read().select("row_no", "order_id"), expected_orders)
    expected_totals = [
        (date(2023, 5, 1), "App", 2, 6, 11.01),
        (None, "App", 1, 2, None),
        (date(2020, 1, 1), "App", 1, 2, 5),
    ]
    assert_rows_equal(daily_totals.read(), expected_totals)


def test_redelivered_or_out_of_order_files_do_not_duplicate_orders(
    warehouse, feed, land
):
    single_file_feed = replace(feed, max_files_per_batch=1, partitions=2)
    orders_table = warehouse.table("orders")
    land(order(5, "a", 10), order(6, "b", 20))
    orders.start_order_stream(single_file_feed, orders_table).awaitTermination()
    land(order(6, "b", 20), order(5, "a", 10))
    land(order(1, "a", 99), order(2, "c", 30))
    orders.start_order_stream(single_file_feed, orders_table).awaitTermination()
    assert orders_table.current().changes == 3
    assert_rows_equal(
        orders_table.read().select("row_no", "order_id"), [(5, "a"), (6, "b"), (2, "c")]
    )


def test_running_stream_enriches_each_batch(spark, warehouse, feed, land):
    customers = create_df(
        spark, [("c1", "Household")], "customer_id string, segment string"
    )
    product_rows = [("p1", "Toys", "Budget"), ("p1", None, "Budget")]
    products = create_df(
        spark, product_rows, "product_id string, category string, price_tier string"
    )
    totals = orders.category_segment_revenue(
        warehouse.table("totals"), customers, products
    )
    stream = orders.start_order_stream(
        replace(feed, interval="1 second"), warehouse.table("orders"), [totals]
    )
    try:
        assert totals.read().count() == 0
        for n in (1, 2):
            land(order(n, f"o{n}", 10))
            stream.processAllAvailable()
            expected_totals = ("Household", n, 2 * n, 10 * n)
            assert_rows_equal(
                totals.read(), [("Toys", *expected_totals), (None, *expected_totals)]
            )
    finally:
        stream.stop()


def test_stream_rejects_table_written_with_different_checkpoint(
    warehouse, feed, land, tmp_path
):
    land(order(1, "a", 10))
    orders.start_order_stream(feed, warehouse.table("orders")).awaitTermination()
    land(order(2, "b", 10))
    new_checkpoint_feed = replace(feed, checkpoint_dir=f"{tmp_path}/other")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        orders.start_order_stream(
            new_checkpoint_feed, warehouse.table("orders")
        ).awaitTermination()


@pytest.mark.parametrize("after_commit", [False, True])
def test_breakdown_tracks_order_status_transitions(
    spark, warehouse, feed, land, monkeypatch, after_commit
):
    status_table = warehouse.table("statuses")
    breakdown = statuses.status_breakdown(warehouse.table("breakdown"))
    initial_rows = [
        ("a", "Pending", 1, 10),
        ("b", "Shipped", 1, 20),
        ("c", "Shipped", 1, None),
        (None, "Lost", 1, 5),
    ]
    ddl = "order_id string, status string, quantity bigint, revenue double"
    statuses.store_order_statuses(create_df(spark, initial_rows, ddl), status_table)

    def start_stream():
        return statuses.start_status_stream(feed, status_table, breakdown)

    start_stream().awaitTermination()
    assert_rows_equal(breakdown.read(), [("Pending", 1, 1, 10), ("Shipped", 2, 2, 20)])
    latest_update = order(2, "a", 11, "returned", at=datetime(2023, 6, 2))
    land(
        latest_update,
        order(3, "b", 21, None),
        order(4, None, 99),
        order(6, "new", 7, " "),
        table="order_updates",
    )
    run_and_interrupt_at_commit(
        monkeypatch, start_stream, breakdown.table, after_commit
    )
    land(
        order(9, "a", 99, at=datetime(2023, 6, 1)),
        latest_update,
        order(5, "new", 99),
        table="order_updates",
    )
    for _ in range(2):
        start_stream().awaitTermination()
    assert_rows_equal(
        breakdown.read().drop("units"),
        [("Returned", 1, 11), (None, 1, 21), ("Shipped", 1, None), ("", 1, 7)],
    )


@pytest.mark.parametrize("stored_orders", [1_000, 10_000])
def test_status_batch_processes_only_updated_orders(
    spark, warehouse, feed, land, tmp_path, stored_orders
):
    status_table = warehouse.table("statuses")
    breakdown = statuses.status_breakdown(warehouse.table("breakdown"))
    columns = (
        "format_string('O%05d', id) AS order_id",
        "'Pending' AS status",
        "1L AS quantity",
        "1D AS revenue",
    )
    statuses.store_order_statuses(
        spark.range(stored_orders).selectExpr(*columns), status_table
    )
    statuses.start_status_stream(feed, status_table, breakdown).awaitTermination()
    for file in (tmp_path / "warehouse/statuses").rglob("*.parquet"):
        file.write_text("spoilt for the test, so that any further read would fail")

    land(order(1, "O00001", 5), order(2, "O00999", 5), table="order_updates")
    stream = statuses.start_status_stream(feed, status_table, breakdown)
    stream.awaitTermination()
    (state_operator,) = stream.lastProgress.stateOperators
    assert (stream.lastProgress.numInputRows, state_operator.numRowsUpdated) == (2, 2)
    assert "rocksdbGetCount" in state_operator.customMetrics
    assert_rows_equal(
        breakdown.read().select("status", "orders"),
        [("Pending", stored_orders - 2), ("Delivered", 2)],
    )
    assert not list(tmp_path.rglob("_changes"))


def test_order_stream_uses_rocksdb_state_store_and_compacts_table(
    warehouse, feed, land
):
    orders_table = warehouse.table("orders")
    daily_totals = orders.daily_revenue(warehouse.table("daily"))
    for n in range(3):
        land(order(n, f"o{n}", 10))
    stream = orders.start_order_stream(
        replace(feed, max_files_per_batch=1),
        orders_table,
        [daily_totals],
        compact_after=2,
    )
    stream.awaitTermination()
    assert "rocksdbGetCount" in stream.lastProgress.stateOperators[0].customMetrics
    assert (
        orders_table.current().changes,
        orders_table.read().count(),
        daily_totals.read().first().revenue,
    ) == (1, 3, 30)


def test_quality_monitor_counts_faults_by_arrival_date(
    warehouse, feed, land, monkeypatch
):
    fault_counts = warehouse.table("faults")

    def start_stream():
        return monitor.start_quality_monitor(feed, fault_counts)

    start_stream().awaitTermination()
    assert_rows_equal(fault_counts.read(), [])
    land(
        order(1, "a", 1, at=datetime(2023, 5, 8, 23)),
        order(2, "a", nan, at=datetime(2023, 5, 9), discount=nan),
    )
    run_and_interrupt_at_commit(
        monkeypatch, start_stream, fault_counts, after_commit=True
    )
    land(order(3, None, None, day="2023-02-29", at=datetime(2023, 5, 8), discount=1.5))
    for _ in range(2):
        start_stream().awaitTermination()
    assert_rows_equal(
        fault_counts.read(),
        [(date(2023, 5, 8), 2, 1, 1, 1, 1, 0), (date(2023, 5, 9), 1, 0, 0, 0, 1, 1)],
    )
