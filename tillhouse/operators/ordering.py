"""Global row numbers, running totals, ranks and pagination.

An unpartitioned window would sort the whole table in a single task. These operators range-partition and sort it
instead, collecting only one total per partition to compute the partition offsets.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import exact_difference
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

CHUNK, SLOT = "_chunk", "_slot"

# Pages that end within this many rows use a top-k heap; later pages require a distributed sort.
MAX_SHALLOW_PAGE_ROWS = 10_000


def row_index_in_partition() -> Column:
    """Return the zero-based row index within a partition: the lower 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def to_single_partition(df: DataFrame) -> DataFrame:
    """Repartition to a single partition, preserving the row order that a plain merge would lose on a cluster."""
    numbered = df.withColumn("_line", F.monotonically_increasing_id())
    return numbered.repartition(1).sortWithinPartitions("_line").drop("_line")


def range_partition_sorted(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort globally and add each row's partition ID (``CHUNK``) and index within that partition (``SLOT``).

    Partition boundaries are sampled and vary between evaluations, so the result is materialized.
    Tied rows share a partition, so ``order_by`` should be nearly unique to avoid skew.
    """
    return materialize(
        df.orderBy(*order_by).withColumns(
            {CHUNK: F.spark_partition_id(), SLOT: row_index_in_partition()}
        )
    )


def _partition_offsets(sorted_df: DataFrame, weight: Column) -> list[int]:
    """Return, for each partition, the total weight of all preceding partitions."""
    totals = dict(sorted_df.groupBy(CHUNK).agg(F.sum(weight)).collect())
    return list(
        accumulate(
            (
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
            initial=0,
        )
    )


def _partition_offset_column(offsets: Sequence[int]) -> Column:
    literals = ", ".join(f"{offset}L" for offset in offsets)
    return F.expr(f"array({literals})[{CHUNK}]")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a one-based global row number in the given sort order."""
    sorted_df = range_partition_sorted(df, order_by)
    offset = _partition_offset_column(_partition_offsets(sorted_df, F.lit(1)))
    return sorted_df.withColumn(output_col, offset + F.col(SLOT) + 1).drop(CHUNK, SLOT)


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer column ``weight_col`` over all preceding rows in the given sort order."""
    sorted_df = range_partition_sorted(df, order_by)
    offsets = _partition_offsets(sorted_df, F.col(weight_col))
    running_window = (
        Window.partitionBy(CHUNK)
        .orderBy(SLOT)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_prefix_sum = F.sum(weight_col).over(running_window) - F.col(weight_col)
    # Hash partitioning on the partition ID would assign several ranges to some tasks and none to others.
    repartitioned = sorted_df.repartitionById(len(offsets), CHUNK)
    return repartitioned.withColumn(
        output_col, _partition_offset_column(offsets) + local_prefix_sum
    ).drop(CHUNK, SLOT)


def rank_descending(
    df: DataFrame, value_col: str, output_col: str, *, spread_by: str
) -> DataFrame:
    """Add a rank: 1 plus the number of rows with a higher value. Reads ``df`` twice and sorts only distinct values."""
    higher_counts = with_exclusive_prefix_sum(
        df.groupBy(value_col).count(), [F.desc(value_col)], "count", output_col
    )
    ranks = higher_counts.select(value_col, (F.col(output_col) + 1).alias(output_col))
    return lookup(df, ranks, [value_col], spread_by=spread_by, null_matches_null=True)


def top_k(
    df: DataFrame, measure_col: str, k: int, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows by descending measure, nulls last. Each partition contributes at most ``k`` rows."""
    return df.orderBy(F.desc(measure_col), *tie_breakers).limit(k)


def period_delta(
    value_col: str, period_cols: Sequence[str], by: Sequence[str] = ()
) -> Column:
    """Return the change in an amount from the previous available period, or null for the first period.

    Intended for tables with one row per calendar period and group, which keeps the window size bounded.
    """
    return exact_difference(
        F.col(value_col),
        F.lag(value_col).over(Window.partitionBy(*by).orderBy(*period_cols)),
    )


def paginate(
    df: DataFrame, order_by: Sequence[Column | str], page: int, size: int
) -> DataFrame:
    """Return the given zero-based page of the sorted rows, with each row's one-based global ``position``."""
    if page < 0 or size < 1:
        raise ValueError(
            f"Page {page} of size {size} does not exist: pages count from 0 and hold at least one row"
        )
    offset = page * size
    last_position = (page + 1) * size
    if last_position <= MAX_SHALLOW_PAGE_ROWS:
        position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        numbered = (
            df.orderBy(*order_by).limit(last_position).withColumn("position", position)
        )
    else:
        numbered = with_row_number(df, order_by, "position").filter(
            F.col("position") <= last_position
        )
    page_df = numbered.filter(F.col("position") > offset).orderBy("position")
    return page_df.select("position", F.expr("* EXCEPT (position)"))
