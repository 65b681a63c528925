"""Count data quality issues and late-arriving rows in incoming orders, by date received."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import cast_to_date, parse_timestamp
from tillhouse.functions.numbers import nan_to_null
from tillhouse.operators.literals import literal_rows
from tillhouse.schemas import RECEIVED_AT
from tillhouse.sources.stored_table import StoredTable
from tillhouse.sources.tables import SCHEMAS
from tillhouse.streaming.feed import Feed

LATE_AFTER_DAYS = 7


def count_daily_quality_issues(raw_orders: DataFrame) -> DataFrame:
    """Count quality issues per day in a batch or streaming DataFrame of raw orders.

    Duplicates are included, and a row may count towards several metrics.
    """
    received_day = cast_to_date(F.col(RECEIVED_AT))
    order_day = cast_to_date(parse_timestamp(F.col("order_date")))
    return raw_orders.groupBy(received_day.alias("received_day")).agg(
        F.count("*").alias("row_count"),
        F.expr(
            "count_if(order_id IS NULL OR customer_id IS NULL OR product_id IS NULL) AS missing_keys"
        ),
        F.count_if(order_day.isNull()).alias("bad_dates"),
        F.count_if(~nan_to_null("discount").between(0, 1)).alias("bad_discounts"),
        F.count_if(nan_to_null("revenue").isNull()).alias("missing_revenue"),
        F.count_if(F.datediff(received_day, order_day) > LATE_AFTER_DAYS).alias(
            "late_rows"
        ),
    )


def start_quality_monitor(feed: Feed, metrics_table: StoredTable) -> StreamingQuery:
    """Start a query that writes the counts after each batch. State is one row per day, so no watermark is needed."""
    if not metrics_table.exists():
        metrics_table.replace(
            count_daily_quality_issues(
                literal_rows(metrics_table.spark, [], SCHEMAS["raw_orders"])
            )
        )
    stream = count_daily_quality_issues(feed.read(metrics_table.spark, "raw_orders"))
    return feed.start(
        stream,
        "complete",
        lambda daily_counts, _batch_id: metrics_table.replace(daily_counts),
    )
