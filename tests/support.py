"""Helpers for building small tables and for comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in (field.split() for field in ddl.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, ddl), ddl)


def write_tables(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every source table as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, ()), ddl),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(query)


def _sort_key(row: Sequence) -> list:
    return [
        (value is not None, round(value, 4) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-13, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that the rows are equal, within a small floating-point tolerance."""
    actual = collect_tuples(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    expected = run_sql(data_dir, query)
    assert result_df.dtypes == [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_rows_equal(result_df, expected.fetchall(), ordered)


@contextmanager
def started_early(request, check: Callable[[str], None]) -> Iterator[dict[str, Future]]:
    """Run ``check`` concurrently for each selected ``name`` parameter in the test module.

    Small Spark jobs spend most of their time waiting, so they overlap well.
    """
    selected = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in selected
        if "name" in item.callspec.params
    )
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(check, name) for name in names}
        pool.shutdown(cancel_futures=True)


# Force large-table execution paths on small inputs: no broadcast joins, and sorted data in many partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Results must not depend on these settings. The Pacific/Apia time zone skipped 2011-12-30 entirely.
NON_DEFAULT_SETTINGS = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Apia",
}
