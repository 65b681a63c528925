"""Deduplicate rows by key using an explicit sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sieve import (
    build_bloom_filter,
    truncate_hash,
    split_by_bloom_filter,
)
from tillhouse.operators.sizes import fits_broadcast, estimate_partition_count
from tillhouse.sources.scratch import in_parquet, materialize

# Input file bytes per task when counting key hashes.
BYTES_PER_COUNT = 16 * 2**20


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based rank in ``rank_column``. Null is treated as a key.

    Spark applies the limit on both sides of the shuffle (``WindowGroupLimit``), so even a heavily skewed key sends
    only ``limit`` rows per input partition to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. ``dropDuplicates`` keeps an arbitrary row, which matters when duplicates differ."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def dedup_and_materialize(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    scratch: str | None = None,
) -> DataFrame:
    """Eagerly deduplicate to the first row per key, so the result can be read repeatedly without a shuffle.

    For large tables, only the key hashes are shuffled, followed by the rows whose hash is duplicated. All other rows
    are read in place each time the result is read. Most hashes are unique, so they are counted only after the
    shuffle, in tasks of bounded size. Hash collisions are resolved afterwards by comparing the actual keys.
    """
    if fits_broadcast(df):
        return materialize(dedup_keep_first(df, keys, order_by), scratch)
    df = in_parquet(df, scratch)
    key_hash = F.xxhash64(*keys)
    hashes = df.select(truncate_hash(key_hash).alias("hash")).repartition(
        estimate_partition_count(df, BYTES_PER_COUNT), "hash"
    )
    duplicate_hashes = hashes.groupBy("hash").count().filter("count > 1")
    unique_rows, candidates = split_by_bloom_filter(
        df,
        key_hash,
        materialize(build_bloom_filter(duplicate_hashes, F.col("hash")), scratch),
    )
    return unique_rows.union(
        materialize(dedup_keep_first(candidates, keys, order_by), scratch)
    )
