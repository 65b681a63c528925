"""Table size estimates from Spark's optimiser, which determine whether a join broadcasts or shuffles."""

from pyspark.sql import DataFrame

from tillhouse.sources.scratch import materialize


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, based on input file sizes. It ignores filters, so it tends to be high."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the source files. Unlike ``estimated_bytes``, this is not inflated by joins."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        int(str(source.stats().sizeInBytes()))
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )


def estimate_partition_count(
    df: DataFrame, bytes_per_partition: int = 8 * 2**20
) -> int:
    """Return a partition count that uses every core, with at most ``bytes_per_partition`` of source data in each."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        -(-scanned_bytes(df) // bytes_per_partition),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def materialize_for_size_stats(df: DataFrame, scratch: str | None = None) -> DataFrame:
    """Materialize ``df`` to get accurate size statistics, unless it already fits the broadcast threshold.

    Intended for small results of large inputs. With only the estimate, Spark would start shuffling the other side of
    a join before discovering that it can broadcast this one.
    """
    return df if fits_broadcast(df) else materialize(df, scratch)
