"""Incrementally maintain the status breakdown from a stream of order updates.

Each order's latest version is held in keyed state. A batch accesses only the state for its own orders and emits a
changelog, so its cost is independent of the total number of orders.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tillhouse.incremental.totals import RunningTotals
from tillhouse.plans import cleaning
from tillhouse.schemas import COPIES, UPDATE_NO, UPDATED_AT
from tillhouse.sources.stored_table import StoredTable
from tillhouse.streaming.feed import Feed, idempotent_batch_writer

_TRACKED_COLUMNS = ("status", "quantity", "revenue")
_STATE_SCHEMA = "orders array<struct<order_id: string, moment: bigint, update_no: bigint, tracked: string>>"


def store_order_statuses(clean_orders: DataFrame, status_table: StoredTable) -> None:
    """Write the stream's initial status snapshot. Orders with a null id can never be updated and are excluded."""
    status_table.replace(
        clean_orders.where("order_id IS NOT NULL").select(
            "order_id", *_TRACKED_COLUMNS
        ),
        key="order_id",
    )


def status_breakdown(table: StoredTable) -> RunningTotals:
    """Return running totals of all orders by current status. A status with no remaining orders is removed."""
    return RunningTotals(table, ["status"], lambda orders: orders)


def _encode_versions(
    orders: DataFrame, event_time: Column, update_no: Column
) -> DataFrame:
    """Build version records, serializing tracked columns as JSON so pandas cannot coerce nulls, NaNs or integers."""
    tracked_json = F.to_json(F.struct(*_TRACKED_COLUMNS)).alias("tracked")
    return orders.select(
        "order_id", event_time.alias("moment"), update_no.alias(UPDATE_NO), tracked_json
    )


def _build_changelog(versions: DataFrame) -> DataFrame:
    """Emit each changed order's new values with ``COPIES`` = 1, and retract its previous values with -1.

    Ids that differ only in their last two characters share a state entry, which reduces Python UDF calls.
    """

    def update_state(
        _key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = (
            {order_id: tuple(version) for order_id, *version in state.get[0]}
            if state.exists
            else {}
        )
        updated = {}
        for batch in batches:
            for order_id, *version, _ in batch.to_numpy().tolist():
                if tuple(version) > updated.get(order_id, previous.get(order_id, ())):
                    updated[order_id] = tuple(version)
        if updated:
            state.update(
                (
                    [
                        (order_id, *version)
                        for order_id, version in (previous | updated).items()
                    ],
                )
            )
            signed_versions = ((updated, 1), (previous, -1))
            rows = [
                (key, by_id[key][-1], sign)
                for key in updated
                for by_id, sign in signed_versions
                if key in by_id
            ]
            yield pd.DataFrame(rows, columns=["order_id", "tracked", COPIES])

    prefix_groups = versions.withColumn(
        "prefix", F.expr("left(order_id, length(order_id) - 2)")
    ).groupBy("prefix")
    changelog = prefix_groups.applyInPandasWithState(
        update_state,
        f"order_id string, tracked string, {COPIES} int",
        _STATE_SCHEMA,
        "append",
        "NoTimeout",
    )
    tracked_values = F.from_json(
        "tracked", "status string, quantity bigint, revenue double"
    )
    return changelog.select("order_id", COPIES, F.inline(F.array(tracked_values)))


def start_status_stream(
    feed: Feed, status_table: StoredTable, breakdown: RunningTotals
) -> StreamingQuery:
    """Apply possibly out-of-order updates to the breakdown, moving each changed order from its old status to its new.

    The initial snapshot seeds the state in the first batch, as versions older than any update, and is not read again.
    """
    if not breakdown.table.exists():
        breakdown.table.replace(breakdown.figures(status_table.read().limit(0)))
    updates = cleaning.tidy_orders(
        feed.read(status_table.spark, "order_updates").where("order_id IS NOT NULL")
    )
    event_time = F.expr(f"unix_micros(timestamp(string({UPDATED_AT}) || 'Z'))")
    versions = _encode_versions(updates, event_time, F.col(UPDATE_NO))
    initial_versions = _encode_versions(
        status_table.read_load_as_stream(), F.lit(-(2**63)), F.lit(0)
    )

    def write_batch(changelog: DataFrame, **properties) -> None:
        breakdown.add(breakdown.figures(changelog), **properties)

    return feed.start(
        _build_changelog(versions.union(initial_versions)),
        "append",
        idempotent_batch_writer(breakdown.table, write_batch),
    )
