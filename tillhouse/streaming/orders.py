"""Clean and deduplicate orders as they arrive, and maintain running totals over them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import cast_to_date
from tillhouse.incremental.totals import RunningTotals
from tillhouse.operators.literals import literal_rows
from tillhouse.plans import cleaning
from tillhouse.plans.star import build_sales, delivered
from tillhouse.schemas import RECEIVED_AT, ROW_NO
from tillhouse.sources.stored_table import StoredTable
from tillhouse.sources.tables import SCHEMAS
from tillhouse.streaming.feed import Feed, idempotent_batch_writer

COMPACT_AFTER = 500


def _with_first_row_markers(orders: DataFrame) -> DataFrame:
    """Add a marker row holding the lowest ``row_no`` of each order id first seen in the current batch.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and send all rows of a hot key to one task.
    This approach partially aggregates before the shuffle, and its state is two values per order. There is no
    watermark, because duplicates can arrive arbitrarily late.
    """
    # In a streaming query this is the batch timestamp, which is unchanged when the batch is replayed after a restart.
    batch_timestamp = F.current_timestamp()
    arrivals = orders.select("order_id", ROW_NO, batch_timestamp.alias("batch"))
    first_seen = arrivals.groupBy("order_id").agg(
        F.min(ROW_NO).alias(ROW_NO), F.min("batch").alias("first_batch")
    )
    markers = first_seen.filter(F.col("first_batch") == batch_timestamp).selectExpr(
        ROW_NO, "true AS _marker"
    )
    return orders.unionByName(markers, allowMissingColumns=True)


def _select_marked_rows(batch: DataFrame) -> DataFrame:
    """Return the data rows whose ``row_no`` matches a marker row."""
    marked = batch.withColumn(
        "_first", F.max("_marker").over(Window.partitionBy(ROW_NO))
    )
    return marked.filter("_first AND _marker IS NULL").drop("_first", "_marker")


def _clean_orders(orders: DataFrame) -> DataFrame:
    return cleaning.tidy_orders(orders).drop(RECEIVED_AT)


def start_order_stream(
    feed: Feed,
    orders_table: StoredTable,
    totals: Sequence[RunningTotals] = (),
    compact_after: int = COMPACT_AFTER,
) -> StreamingQuery:
    """Append cleaned, deduplicated orders to the table exactly once, and update the totals after each batch.

    Deduplication keeps the row with the lowest ``row_no`` in the first batch containing the order id. Processing time
    scales with batch size, not table size. The table is only rewritten every ``compact_after`` batches, to keep
    change directories from accumulating.
    """
    spark = orders_table.spark
    if not orders_table.exists():
        orders_table.replace(
            _clean_orders(literal_rows(spark, [], SCHEMAS["raw_orders"])),
            key="order_id",
        )
    for total in totals:
        total.catch_up(orders_table)
    append_batch = idempotent_batch_writer(
        orders_table,
        lambda batch, **properties: orders_table.append(
            _clean_orders(_select_marked_rows(batch)), **properties
        ),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id)
        if orders_table.current().changes >= compact_after:
            orders_table.compact()
        for total in totals:
            total.catch_up(orders_table)

    return feed.start(
        _with_first_row_markers(feed.read(spark, "raw_orders")), "update", process_batch
    )


def daily_revenue(table: StoredTable) -> RunningTotals:
    """Return running totals of delivered orders by order date and channel, including late-arriving orders."""

    def prepare_orders(orders: DataFrame) -> DataFrame:
        return delivered(orders).withColumn(
            "order_day", cast_to_date(F.col("order_date"))
        )

    return RunningTotals(table, ["order_day", "channel"], prepare_orders)


def category_segment_revenue(
    table: StoredTable, customers: DataFrame, products: DataFrame
) -> RunningTotals:
    """Return running totals of delivered orders by product category and customer segment."""

    def prepare_orders(orders: DataFrame) -> DataFrame:
        return build_sales(delivered(orders), customers, products, ["category"])

    return RunningTotals(table, ["category", "segment"], prepare_orders)
