"""Write CSV that round-trips losslessly. Spark's defaults would trim values and escape quotes with backslashes."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.text import quoted
from tillhouse.operators.ordering import to_single_partition
from tillhouse.sources.files import Files

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Limit the size of compressed files, since each is read by a single task.
ROWS_PER_COMPRESSED_FILE = 1_000_000


def write_csv(
    rows: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None
) -> None:
    """Write a directory of CSV part files, each with a header. Nulls become empty fields and empty strings ``""``."""
    writer = rows.write.options(
        **_DIALECT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    if compression:
        writer = writer.option("maxRecordsPerFile", ROWS_PER_COMPRESSED_FILE)
    writer.csv(path, mode=mode, compression=compression)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by this module. Tokens such as NA are read as strings, not nulls."""
    # Using a Unicode noncharacter as the null marker stops Spark from reading "" as null.
    return spark.read.options(**_DIALECT, multiLine=True, nullValue="\uffff").csv(
        path, schema=schema
    )


def write_new_csv(
    rows: DataFrame, parent_dir: str, name: str, compression: str | None = None
) -> str:
    """Atomically write a new CSV directory ``name`` under ``parent_dir`` and return its path.

    Raises ``FileExistsError`` if the target already exists.
    """
    files = Files(rows.sparkSession)
    with files.make_temporary_folder(parent_dir) as staging_dir:
        write_csv(rows, f"{staging_dir}/{name}", "errorifexists", compression)
        files.rename(f"{staging_dir}/{name}", f"{parent_dir}/{name}")
    return f"{parent_dir}/{name}"


def write_report_csv(df: DataFrame, path: str) -> int:
    """Write a report as a single file, preserving row order and overwriting any existing file. Return the row count.

    Doubles are monetary amounts, cast to decimal to avoid scientific notation (1.23456789E7 for 12345678.9).
    """
    columns = [
        F.col(quoted(name)).cast("decimal(38,2)") if dtype == "double" else quoted(name)
        for name, dtype in df.dtypes
    ]
    files = Files(df.sparkSession)
    observation = Observation()
    output_df = (
        to_single_partition(df)
        .select(*columns)
        .observe(observation, F.count("*").alias("rows"))
    )
    with files.make_temporary_folder(path.rpartition("/")[0]) as staging_dir:
        write_csv(output_df, f"{staging_dir}/report", "errorifexists")
        (part_file,) = files.list(f"{staging_dir}/report")
        files.rename(part_file.path, path, overwrite=True)
    return observation.get["rows"]
