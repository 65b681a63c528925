"""Tests for stored tables and scratch space."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df
from tillhouse.session import settings
from tillhouse.sources.scratch import materialize, scratch_folder, shared_folder
from tillhouse.sources.stored_table import StoredTable

DDL = "k string, year bigint, v int"
INITIAL_ROWS = [
    ("a", 2022, 1),
    ("a", 2022, 2),
    ("b", None, 3),
    (None, 2023, 4),
    ("", 2023, 5),
]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, f"{tmp_path}/table")
    stored_table.replace(
        create_df(spark, INITIAL_ROWS, DDL),
        key="k",
        partition_by=["year"],
        note="first",
    )
    return stored_table


def test_unpublished_table_does_not_exist(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.stage(spark.range(3))
    assert not stored_table.exists()
    with pytest.raises(FileNotFoundError):
        stored_table.read()


def test_round_trip_preserves_nulls_and_empty_table_schema(spark, table):
    assert_rows_equal(table.read(), INITIAL_ROWS)
    table.replace(table.read().filter("v < 0"), partition_by=["year"])
    assert table.read().dtypes == create_df(spark, [], DDL).dtypes
    assert table.read().count() == 0


def test_replacing_table_from_itself_uses_bounded_storage(table):
    for _ in range(3):
        table.replace(table.read().withColumn("v", F.col("v") + 1))
    assert_rows_equal(table.read(), [(k, year, v + 3) for k, year, v in INITIAL_ROWS])
    assert sorted(path.name for path in Path(table.path).iterdir()) == [
        "slot-0",
        "slot-1",
    ]


def test_change_tracking_and_compaction(spark, table):
    table.upsert(create_df(spark, [("a", 2024, 6), (None, 2024, 7)], DDL))
    table.append(create_df(spark, [("c", 2024, 8), ("d", 2024, 9)], DDL), note="second")
    rows_with_new_column = [
        ("c", 2024, 10, "x"),
        ("c", 2024, 11, "y"),
        ("a", None, 12, "z"),
    ]
    table.upsert(create_df(spark, rows_with_new_column, f"{DDL}, more string"))
    unchanged_rows = [("b", None, 3, None), ("", 2023, 5, None), (None, 2024, 7, None)]
    added_rows = [("d", 2024, 9, None), *rows_with_new_column]
    assert_rows_equal(table.read(), unchanged_rows + added_rows)

    removed_df, added_df = table.changes_since(1, table.current())
    assert_rows_equal(removed_df, [("a", 2024, 6, None)])
    assert_rows_equal(added_df, added_rows)

    table.compact()
    assert_rows_equal(table.read(), unchanged_rows + added_rows)
    assert (table.current().changes, table.current().properties) == (
        0,
        {"note": "second"},
    )


@pytest.mark.parametrize(
    "write", [StoredTable.replace, StoredTable.append, StoredTable.upsert]
)
def test_failed_write_leaves_table_unchanged(spark, table, write):
    failing_df = (
        create_df(spark, INITIAL_ROWS, DDL)
        .repartition(5)
        .withColumn("v", F.expr("IF(v = 3, raise_error('lost'), v)"))
    )
    with pytest.raises(PySparkException):
        write(table, failing_df)
    assert_rows_equal(table.read(), INITIAL_ROWS)
    table.append(create_df(spark, [("z", 1, 1)], DDL))
    assert_rows_equal(table.read(), [*INITIAL_ROWS, ("z", 1, 1)])


def test_scratch_folder_is_under_shared_folder_and_removed_on_exit(spark):
    with scratch_folder(spark) as scratch_dir:
        assert scratch_dir.startswith(shared_folder(spark))
        assert materialize(spark.range(5), scratch_dir).count() == 5
        local_path = Path(scratch_dir.removeprefix("file:"))
        assert local_path.exists()
    assert not local_path.exists()


def test_replace_overwrites_all_partitions_in_dynamic_overwrite_mode(spark, table):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for year in (2019, 2020, 2021):
            table.upsert(create_df(spark, [("u", 1999, 0)], DDL))
            table.replace(
                create_df(spark, [("a", year, 1)], DDL), key="k", partition_by=["year"]
            )
    assert_rows_equal(table.read(), [("a", 2021, 1)])


def test_shared_folder_requires_checkpoint_dir_outside_local_mode(spark, monkeypatch):
    local_session = spark.newSession()
    cluster_session = spark.newSession()
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    assert Path(shared_folder(local_session).removeprefix("file:")).is_dir()
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_keys_of_large_upserts_are_not_broadcast(spark, tmp_path, capsys):
    def create_wide_df(num_rows, version):
        padding_columns = (f"'same' AS c{i}" for i in range(30))
        return spark.range(num_rows, numPartitions=1).selectExpr(
            "string(nullif(id, 0)) AS k", f"{version} AS v", *padding_columns
        )

    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.replace(create_wide_df(9000, 1), key="k")
    stored_table.upsert(create_wide_df(5000, 2))
    stored_table.upsert(create_wide_df(1000, 3))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        df = stored_table.read().select("k", "v")
        assert_rows_equal(
            df,
            [(str(n) if n else None, 1 + (n < 5000) + (n < 1000)) for n in range(9000)],
        )
        df.explain()
    anti_joins = [
        line for line in capsys.readouterr().out.splitlines() if "LeftAnti" in line
    ]
    assert anti_joins and not any("Broadcast" in line for line in anti_joins)
