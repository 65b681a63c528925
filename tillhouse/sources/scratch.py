"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive any executor."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.reuse import built_once
from tillhouse.session import SHUFFLE_PARTITIONS, with_concurrent_writers
from tillhouse.sources.files import Files, TemporaryFolder

ROWS_PER_FILE = 50_000

# A task keeps one file open per bucket, up to this limit, so per-file write buffers must be small.
MAX_OPEN_BUCKETS = 128
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 2**21,
    "parquet.page.size": 2**17,
    "parquet.dictionary.page.size": 2**16,
}


@built_once
def _default_folder(spark: SparkSession) -> str:
    files = Files(spark)
    parent_dir = files.hadoop_temporary_folder()
    master = spark.sparkContext.master
    if parent_dir.startswith("file:") and master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return files.make_temporary_folder(parent_dir).path


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to one on the default file system that is deleted on exit."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return checkpoint_dir.rstrip("/") if checkpoint_dir else _default_folder(spark)


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for use when the caller specifies none. The job does not clean it up."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary directory for one job's intermediate results. Use it as a context manager."""
    return Files(spark).make_temporary_folder(shared_folder(spark))


def _new_path(spark: SparkSession, scratch: str | None) -> str:
    return f"{scratch or scratch_folder(spark).path}/{uuid4().hex}"


def materialize(
    rows: DataFrame, scratch: str | None = None, known_bound: int | None = None
) -> DataFrame:
    """Write the DataFrame to the scratch directory and read it back. The result is valid while that directory exists.

    Unlike ``checkpoint``, this writes Parquet, which enables column pruning downstream and gives Spark accurate size
    statistics for planning broadcast joins. ``known_bound`` is an upper bound on the row count, used only to avoid
    writing a small table as many small files.
    """
    spark = rows.sparkSession
    if known_bound is not None and known_bound < ROWS_PER_FILE * int(
        spark.conf.get(SHUFFLE_PARTITIONS)
    ):
        rows = rows.repartition(known_bound // ROWS_PER_FILE + 1)
    path = _new_path(spark, scratch)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def in_parquet(rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """Materialize the DataFrame as compressed Parquet for cheap repeated reads, unless it is already Parquet-backed."""
    input_files = rows.inputFiles()
    if input_files and all(file.endswith(".parquet") for file in input_files):
        return rows
    path = _new_path(rows.sparkSession, scratch)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, key: str, num_buckets: int, scratch: str | None = None
) -> DataFrame:
    """Materialize a compressed copy bucketed by ``key`` for shuffle-free joins. Each task writes one file per bucket.

    Spark reads bucketing metadata only from the catalog, so the copy is briefly registered as an external table.
    """
    spark = rows.sparkSession
    table_name = f"tillhouse_scratch_{uuid4().hex}"
    writer = (
        with_concurrent_writers(rows, MAX_OPEN_BUCKETS)
        .write.options(**_SMALL_BUFFER_OPTIONS)
        .bucketBy(num_buckets, key)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=_new_path(spark, scratch), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
