"""File source, trigger and checkpoint configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import SHUFFLE_PARTITIONS, settings
from tillhouse.sources.stored_table import StoredTable
from tillhouse.sources.tables import SCHEMAS

# The streams keep state for every order, so the state store must be on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Prevents queries that start concurrently from overwriting each other's session settings.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Feed:
    """One streaming job's configuration for reading a landing directory of Parquet files.

    ``checkpoint_dir`` must be unique to the job and on shared storage. With a trigger ``interval`` such as
    ``"1 minute"`` the job keeps running; without one, it processes the available files and stops. ``partitions``
    overrides the session's number of state and shuffle partitions, and cannot be changed after the first run.
    """

    landing_dir: str
    checkpoint_dir: str
    interval: str | None = None
    max_files_per_batch: int | None = None
    partitions: int | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the landing directory as a stream, using the declared schema of the named loader table."""
        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "recursiveFileLookup", True
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.landing_dir)

    def start(
        self,
        stream: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that passes each batch and its id to ``process_batch``. A restart may replay the last batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        shuffle_settings = (
            {SHUFFLE_PARTITIONS: str(self.partitions)} if self.partitions else {}
        )
        # A streaming query copies the session settings when it starts.
        with _QUERY_START_LOCK, settings(
            stream.sparkSession, ROCKSDB_STATE_SETTINGS | shuffle_settings
        ):
            return writer.option("checkpointLocation", self.checkpoint_dir).start()


def idempotent_batch_writer(
    table: StoredTable, write_batch: Callable[..., None]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that calls ``write_batch`` only for batches not yet committed to the table.

    ``write_batch`` receives ``stream_id`` and ``batch_id`` properties, which it must commit atomically with the batch.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        properties = table.current().properties
        if properties.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"{table.path} was filled from another checkpoint, whose state this one lacks"
            )
        if batch_id > properties.get("batch_id", -1):
            write_batch(batch, stream_id=stream_id, batch_id=batch_id)
        else:
            # This batch was committed before a restart, but must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()

    return process_batch
