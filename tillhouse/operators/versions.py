"""Build a type 2 slowly changing dimension (SCD2) from a log of states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordering import CHUNK, SLOT, range_partition_sorted


def versions(
    state_log: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal tracked values into one version.

    Each version has a ``version_no``, a ``valid_from`` and an exclusive ``valid_to``. ``state_log`` must have at most
    one row per non-null key and timestamp; null timestamps sort first.

    The log is range-partitioned and sorted, so a hot key is split into segments handled by different tasks. Only one
    summary row per segment enters the per-key windows, which propagate state, version numbers and the next version's
    start across partition boundaries.
    """
    segment_window = Window.partitionBy(key, CHUNK).orderBy(SLOT)
    state = F.struct(*tracked_cols)
    flagged = range_partition_sorted(
        state_log.select(key, time_col, *tracked_cols), [key, time_col]
    ).withColumns(
        {
            "_leads": F.lag(SLOT).over(segment_window).isNull(),
            "_differs": ~state.eqNullSafe(F.lag(state).over(segment_window)),
        }
    )
    runs = flagged.filter("_differs").withColumns(
        {
            "_run_no": F.row_number().over(segment_window),
            "_next": F.lead(time_col).over(segment_window),
        }
    )

    segments = runs.groupBy(key, CHUNK).agg(
        F.count("*").alias("runs"),
        F.min_by(F.struct(state.alias("state"), time_col, "_next"), SLOT).alias("head"),
        F.max_by(state, SLOT).alias("last_state"),
    )
    key_window = Window.partitionBy(key).orderBy(CHUNK)
    segments = segments.withColumn(
        "_continues",
        F.col("head.state").eqNullSafe(F.lag("last_state").over(key_window)),
    )
    continued_runs = F.col("_continues").cast("int")
    first_version_start = F.when(F.col("_continues"), F.col("head._next")).otherwise(
        F.col(f"head.{time_col}")
    )
    lookahead_window = (
        Window.partitionBy(key)
        .orderBy(F.desc(CHUNK))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_state = segments.select(
        key,
        CHUNK,
        "_continues",
        (F.sum(F.col("runs") - continued_runs).over(key_window) - F.col("runs")).alias(
            "_shift"
        ),
        F.min(first_version_start).over(lookahead_window).alias("_later_start"),
    )

    return (
        runs.join(boundary_state, [key, CHUNK])
        .filter("NOT (_leads AND _continues)")
        .select(
            key,
            F.expr("_run_no + _shift").alias("version_no"),
            *tracked_cols,
            F.col(time_col).alias("valid_from"),
            F.coalesce("_next", "_later_start").alias("valid_to"),
        )
    )
