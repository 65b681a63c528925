"""Skew-aware joins between a large table and a lookup table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import quoted
from tillhouse.operators.sizes import (
    estimated_bytes,
    fits_broadcast,
    estimate_partition_count,
    scanned_bytes,
)
from tillhouse.session import SHUFFLE_PARTITIONS
from tillhouse.sources.scratch import materialize_bucketed

# Hot keys are detected from a sample. Sampling only affects partitioning; the join still processes every row.
SAMPLE_FRACTION = 0.02

# Minimum share of rows for a key to count as hot, which caps the number of hot keys at 1 / MIN_HOT_SHARE.
MIN_HOT_SHARE = 0.001

# Each task writes one file per bucket, so the bucket count is capped. Inputs too large to fit fall back to a shuffle.
MAX_BUCKETS = 128
BUCKET_BYTES = 16 * 2**20
MAX_BUCKET_BYTES = 128 * 2**20


def hot_key_hashes(df: DataFrame, keys: Sequence[str], min_share: float) -> list[int]:
    """Return the ``xxhash64`` of each key that accounts for more than ``min_share`` of the sampled rows."""
    key_counts = (
        df.select(F.xxhash64(*keys).alias("hash"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys = key_counts.filter(
        F.col("count") > key_counts.agg(F.sum("count")).scalar() * min_share
    )
    return [row.hash for row in hot_keys.collect()]


def _bucketed_join(
    df: DataFrame,
    table: DataFrame,
    on: Mapping[str, str],
    how: str,
    num_buckets: int,
    scratch: str,
) -> DataFrame:
    """Write ``df`` bucketed by the join keys, then join it to ``table`` with null-safe equality.

    The keys are packed into a struct, where nulls compare equal, because Spark does not use bucketing for ``<=>``.
    If ``table`` is small enough per bucket, a shuffled hash join is used to avoid sorting ``df``.
    """
    left = materialize_bucketed(
        df.withColumn("_bucket_key", F.struct(*on)).drop(*on),
        "_bucket_key",
        num_buckets,
        scratch,
    )
    right_key = F.struct(
        *(F.col(right_name).alias(left_name) for left_name, right_name in on.items())
    )
    right = table.withColumn("_their_bucket_key", right_key).drop(*on.values())
    max_hash_join_bytes = num_buckets * BUCKET_BYTES
    if (
        estimated_bytes(table) <= max_hash_join_bytes
        or 0 < scanned_bytes(table) <= max_hash_join_bytes
    ):
        right = right.hint("shuffle_hash")
    joined = left.join(right, F.col("_bucket_key") == F.col("_their_bucket_key"), how)
    return joined.select("*", "_bucket_key.*").select(
        *map(quoted, df.columns + right.columns[:-1])
    )


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Column | str,
    how: str = "left",
    null_matches_null: bool = False,
    keys_like: DataFrame | None = None,
    scratch: str | None = None,
) -> DataFrame:
    """Add the non-key columns of ``table`` to ``df`` with a left or inner equi-join.

    A table within the broadcast threshold is joined without a shuffle. Otherwise, hot keys are salted with a hash of
    ``spread_by`` to distribute them across all reducers, and only the lookup rows for those keys are replicated.
    Detecting hot keys requires a scan of the key columns; pass ``keys_like`` to scan a cheaper DataFrame with the
    same keys instead.

    If a ``scratch`` directory is given, ``df`` is eagerly written there as bucketed Parquet instead of being shuffled.
    For wide rows this uses much less disk space.
    """
    table = table.withColumnsRenamed({key: f"_their_{key}" for key in on})
    right_keys = [f"_their_{key}" for key in on]
    operator = "<=>" if null_matches_null else "="
    conditions = [
        f"{left_key} {operator} {right_key}"
        for left_key, right_key in zip(on, right_keys)
    ]

    if not fits_broadcast(table):
        use_bucketing = (
            scratch is not None
            and 0 < scanned_bytes(df) <= MAX_BUCKETS * MAX_BUCKET_BYTES
        )
        if use_bucketing:
            num_partitions = min(
                estimate_partition_count(df, BUCKET_BYTES), MAX_BUCKETS
            )
        else:
            num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        hot_hashes = hot_key_hashes(
            df if keys_like is None else keys_like,
            on,
            max(0.5 / num_partitions, MIN_HOT_SHARE),
        )
        if hot_hashes:
            num_salts = max(num_partitions, 64)
            row_salt = F.pmod(F.hash(spread_by), F.lit(num_salts))
            all_salts = F.sequence(
                F.lit(0),
                F.when(
                    F.xxhash64(*right_keys).isin(hot_hashes), num_salts - 1
                ).otherwise(0),
            )
            df = df.withColumn(
                "_salt", F.when(F.xxhash64(*on).isin(hot_hashes), row_salt).otherwise(0)
            )
            table = table.withColumn("_their_salt", F.explode(all_salts))
            conditions.append("_salt = _their_salt")
        if use_bucketing:
            key_mapping = dict(zip(on, right_keys)) | (
                {"_salt": "_their_salt"} if hot_hashes else {}
            )
            if not null_matches_null:
                table = table.filter(
                    " AND ".join(f"{key} IS NOT NULL" for key in right_keys)
                )
            return _bucketed_join(
                df, table, key_mapping, how, num_partitions, scratch
            ).drop("_salt")

    return df.join(table, F.expr(" AND ".join(conditions)), how).drop(
        *right_keys, "_salt", "_their_salt"
    )
