"""A crash-safe Parquet table that supports atomic overwrites, appends and upserts.

Plain Parquet has no transactions: an overwrite deletes the old rows before the new ones exist, and cannot read from
its own target. Full loads therefore alternate between two directories::

    fact_orders/slot-1/order_year=2023/...  data from the latest full load
    fact_orders/slot-1/_changes/1/...       rows appended or upserted since, one directory per batch
    fact_orders/slot-1/_commits/1.json      written last; readers ignore uncommitted files
    fact_orders/slot-0/...                  the previous full load, overwritten by the next one

A batch writes only its own rows. ``compact`` merges the batches into a new full load. Concurrent writers are not
supported.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.sieve import build_bloom_filter, split_by_bloom_filter
from tillhouse.operators.sizes import fits_broadcast
from tillhouse.session import with_concurrent_writers
from tillhouse.sources.files import Files

_CHANGE_NO = "_change_no"

# Optional boolean column in an upsert that flags rows whose key is not yet in the table.
IS_NEW = "is_new_key"

# A task falls back to sorting rows by partition only if it writes to more partitions than this.
MAX_OPEN_PARTITIONS = 7


@dataclass(frozen=True)
class Commit:
    """A table snapshot: a full load plus ``changes`` batches. ``replacing`` lists those that supersede older rows."""

    load_no: int
    schema: dict[str, Any]
    key: str | None
    partition_by: list[str]
    properties: dict[str, Any]
    changes: int = 0
    replacing: Sequence[int] = ()

    @property
    def version(self) -> list[int]:
        return [self.load_no, self.changes]

    def at(self, change_no: int) -> "Commit":
        """Return the snapshot as of an earlier batch."""
        return replace(
            self,
            changes=change_no,
            replacing=[number for number in self.replacing if number <= change_no],
        )

    def replacing_after(self, change_no: int) -> list[int]:
        return [number for number in self.replacing if number > change_no]


def _static_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that forces static overwrite, as a session in dynamic mode would leave stale partitions."""
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def prepare_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bind the DataFrame to the session that will write it. Any ``Observation`` must be attached in that session."""
    return with_concurrent_writers(df, MAX_OPEN_PARTITIONS) if partition_by else df


class StoredTable:
    """A versioned Parquet table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._files = Files(spark)

    def exists(self) -> bool:
        return self._newest() is not None

    def current(self) -> Commit:
        """Return the latest commit. Raises ``FileNotFoundError`` if none has been published."""
        commit = self._newest()
        if commit is None:
            raise FileNotFoundError(f"No complete table is stored at {self.path}")
        return commit

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the snapshot at the given or latest commit. It stays readable until the second full load after it."""
        commit = commit or self.current()
        return self._without_replaced(self._every_version(commit), commit, after=0)

    def read_load_as_stream(self) -> DataFrame:
        """Read the latest full load as a stream that emits each row once."""
        commit = self.current()
        return self.spark.readStream.schema(StructType.fromJson(commit.schema)).parquet(
            self._slot(commit.load_no)
        )

    def read_keys(self, keys_df: DataFrame, commit: Commit) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``, which is scanned up to three times.

        The key range is pushed down to the scan, skipping most of the table when all keys are recent. The remaining
        rows are filtered by key before versions are compared, so they are shuffled at most once, and not at all if
        ``keys_df`` is small enough to broadcast. If it is larger, a Bloom filter of its keys prefilters the rows.
        """
        key = F.col(commit.key)
        min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
        candidates = self._every_version(commit).filter(
            key.isNull() | key.between(F.lit(min_key), F.lit(max_key))
        )
        lookup_keys = keys_df.select(key.alias("_key"))
        key_hash = F.xxhash64(key.cast(candidates.schema[commit.key].dataType))
        if not fits_broadcast(keys_df):
            _, candidates = split_by_bloom_filter(
                candidates, key_hash, build_bloom_filter(keys_df, key_hash)
            )
            lookup_keys = lookup_keys.hint("merge")
        matched = candidates.join(
            lookup_keys, key.eqNullSafe(F.col("_key")), "left_semi"
        )
        if commit.replacing:
            replaced_at = F.when(
                F.col(_CHANGE_NO).isin(*commit.replacing), F.col(_CHANGE_NO)
            ).otherwise(0)
            matched = matched.withColumn(
                "_latest", F.max(replaced_at).over(Window.partitionBy(key))
            )
            matched = matched.filter(f"{_CHANGE_NO} >= _latest")
        return matched.drop(_CHANGE_NO, "_latest")

    def changes_since(
        self, change_no: int, commit: Commit
    ) -> tuple[DataFrame | None, DataFrame]:
        """Return the rows removed (or None) and the rows added between an earlier batch and the commit."""
        changed = self._read_changes(commit, range(change_no + 1, commit.changes + 1))
        added = self._without_replaced(changed, commit, after=change_no + 1)
        replacements = self._replacements(commit, after=change_no)
        return (
            None
            if replacements is None
            else self.read_keys(replacements, commit.at(change_no))
        ), added

    def stage(
        self,
        df: DataFrame,
        key: str | None = None,
        partition_by: Sequence[str] = (),
        **properties: Any,
    ) -> Commit:
        """Write a full load that readers do not see until its commit is published."""
        latest_commit = self._newest()
        load_no = latest_commit.load_no + 1 if latest_commit else 1
        # Use zstd only for partitioned tables: Spark would underestimate a zstd-compressed dimension and broadcast it.
        codec = "zstd" if partition_by else None
        writer = _static_overwrite_writer(prepare_for_write(df, partition_by))
        writer.parquet(
            self._slot(load_no),
            partitionBy=list(partition_by) or None,
            compression=codec,
        )
        return Commit(
            load_no,
            df.schema.toNullable().jsonValue(),
            key,
            list(partition_by),
            properties,
        )

    def publish(self, commit: Commit) -> None:
        """Atomically make the commit's data visible to readers."""
        self._files.write(
            self._commit_path(commit.load_no, commit.changes),
            json.dumps(asdict(commit)),
        )

    def replace(
        self,
        df: DataFrame,
        key: str | None = None,
        partition_by: Sequence[str] = (),
        **properties: Any,
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from it. Properties must be JSON-serializable."""
        self.publish(self.stage(df, key, partition_by, **properties))

    def append(self, df: DataFrame, **properties: Any) -> None:
        """Append the rows and update the given properties in the same commit."""
        commit = self._next_change(df, properties)
        batch = df.to(StructType.fromJson(commit.schema)).withColumn(
            _CHANGE_NO, F.lit(commit.changes)
        )
        _static_overwrite_writer(batch).parquet(
            self._change_path(commit, commit.changes)
        )
        self.publish(commit)

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows, replacing all stored rows with the same key (null-safe). Empty input creates no commit.

        Rows flagged ``IS_NEW`` go to a separate partition, and readers do not look for older versions of them. Reads
        therefore remain a plain scan after insert-only batches of any size.
        """
        commit = self._next_change(df.drop(IS_NEW), {})
        if commit.key is None:
            raise ValueError(f"The table at {self.path} was stored without a key")
        path = self._change_path(commit, commit.changes)
        flagged = df if IS_NEW in df.columns else df.withColumn(IS_NEW, F.lit(False))
        batch = flagged.to(StructType.fromJson(commit.schema).add(IS_NEW, "boolean"))
        writer = _static_overwrite_writer(
            batch.withColumn(_CHANGE_NO, F.lit(commit.changes))
        )
        writer.parquet(
            path,
            partitionBy=IS_NEW,
            compression="zstd" if commit.partition_by else None,
        )
        if self._files.exists(f"{path}/{IS_NEW}=false"):
            self.publish(replace(commit, replacing=[*commit.replacing, commit.changes]))
        elif self._files.exists(f"{path}/{IS_NEW}=true"):
            self.publish(commit)

    def compact(self) -> None:
        """Rewrite the table without superseded rows, so that reads need no join."""
        commit = self.current()
        if commit.changes:
            self.replace(
                self.read(commit), commit.key, commit.partition_by, **commit.properties
            )

    def needs_compaction(self) -> bool:
        """Return whether so many rows have been replaced that every read requires a shuffle."""
        replacements = self._replacements(self.current(), after=0)
        return replacements is not None and not fits_broadcast(replacements)

    def _slot(self, load_no: int) -> str:
        return f"{self.path}/slot-{load_no % 2}"

    def _commit_path(self, load_no: int, change_no: int) -> str:
        return f"{self._slot(load_no)}/_commits/{change_no}.json"

    def _change_path(self, commit: Commit, change_no: int) -> str:
        return f"{self._slot(commit.load_no)}/_changes/{change_no}"

    def _last_in_slot(self, slot: int) -> Commit | None:
        """Return the slot's latest commit, if any.

        Commit numbers are contiguous, so a binary search avoids listing the thousands of commits a stream creates.
        """

        def is_missing(change_no: int) -> bool:
            return not self._files.exists(self._commit_path(slot, change_no))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        count = bisect_left(range(upper_bound), True, key=is_missing)
        return (
            Commit(**json.loads(self._files.read(self._commit_path(slot, count - 1))))
            if count
            else None
        )

    def _newest(self) -> Commit | None:
        return max(
            filter(None, map(self._last_in_slot, (0, 1))),
            key=lambda commit: commit.load_no,
            default=None,
        )

    def _next_change(self, df: DataFrame, properties: dict[str, Any]) -> Commit:
        """Build the next batch's commit, merging any new columns into the schema. They are null in existing rows."""
        commit = self.current()
        stored_schema = StructType.fromJson(commit.schema)
        schema = StructType(
            [
                *stored_schema,
                *(
                    field
                    for field in df.schema.toNullable()
                    if field.name not in stored_schema.names
                ),
            ]
        )
        properties = commit.properties | properties
        return replace(
            commit,
            schema=schema.jsonValue(),
            properties=properties,
            changes=commit.changes + 1,
        )

    def _every_version(self, commit: Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        base_df = self.spark.read.schema(schema).parquet(self._slot(commit.load_no))
        base_df = base_df.to(schema).withColumn(_CHANGE_NO, F.lit(0))
        return (
            base_df.union(self._read_changes(commit, range(1, commit.changes + 1)))
            if commit.changes
            else base_df
        )

    def _read_changes(
        self, commit: Commit, change_numbers: Iterable[int], partition_dir: str = ""
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(commit.schema).add(_CHANGE_NO, "integer")
        )
        paths = (
            f"{self._change_path(commit, change_no)}/{partition_dir}"
            for change_no in change_numbers
        )
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _replacements(self, commit: Commit, after: int) -> DataFrame | None:
        change_numbers = commit.replacing_after(after)
        return (
            self._read_changes(commit, change_numbers, f"{IS_NEW}=false")
            if change_numbers
            else None
        )

    def _without_replaced(self, df: DataFrame, commit: Commit, after: int) -> DataFrame:
        """Filter out rows superseded by a later batch.

        Whether to broadcast the keys depends on the full size of the replacement batches. Spark underestimates a
        single column of wide, compressed rows, and would otherwise broadcast millions of keys.
        """
        replacements = self._replacements(commit, after)
        if replacements is None:
            return df.drop(_CHANGE_NO)
        latest = replacements.groupBy(F.col(commit.key).alias("_key")).agg(
            F.max(_CHANGE_NO).alias("_latest")
        )
        is_superseded = F.expr(f"{commit.key} <=> _key AND {_CHANGE_NO} < _latest")
        if fits_broadcast(replacements):
            return df.join(latest, is_superseded, "left_anti").drop(_CHANGE_NO)
        key_hash = F.xxhash64(commit.key)
        unchanged, candidates = split_by_bloom_filter(
            df, key_hash, build_bloom_filter(replacements, key_hash)
        )
        return unchanged.union(
            candidates.join(latest.hint("merge"), is_superseded, "left_anti")
        ).drop(_CHANGE_NO)
