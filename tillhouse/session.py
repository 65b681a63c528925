"""Recommended SparkSession configuration for the jobs. The library also works with a caller-provided session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide a hot key from skew join detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    # Lets a task write its few year partitions concurrently instead of sorting the facts by year first.
    MAX_CONCURRENT_WRITERS: "8",
    # Recording the Python call site of every Column method makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings and any ``overrides``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map=RECOMMENDED_SETTINGS | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_settings(df: DataFrame, values: dict[str, str]) -> DataFrame:
    """Rebind the DataFrame to a cloned session with the given settings, so other threads are unaffected."""
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in values.items():
        cloned_session.conf.set(key, value)
    return cloned_session.createDataFrame([], df.schema).limit(0).union(df)


def with_concurrent_writers(df: DataFrame, num_writers: int) -> DataFrame:
    """Let each task write up to ``num_writers`` partitions or buckets of ``df`` concurrently, without sorting."""
    # Spark falls back to sorting as soon as it reaches the limit.
    has_enough_writers = (
        int(df.sparkSession.conf.get(MAX_CONCURRENT_WRITERS)) > num_writers
    )
    return (
        df
        if has_enough_writers
        else with_settings(df, {MAX_CONCURRENT_WRITERS: str(num_writers + 1)})
    )
