"""Tests for the Parquet compression codecs used by table writes and compaction."""

import pyarrow.parquet as pq

from tests.support import assert_rows_equal, create_df
from tillhouse.sources.stored_table import StoredTable


def test_replace_upsert_and_compact_use_zstd_compression(spark, tmp_path, as_if_large):
    table = StoredTable(spark, str(tmp_path))
    table.replace(
        create_df(spark, [("a", 1), ("b", 1), ("b", 1), (None, 1)], "k string, v int"),
        key="k",
        partition_by=["v"],
    )
    table.upsert(create_df(spark, [("a", 2), (None, 2)], "k string, v int"))
    table.compact()
    assert_rows_equal(table.read(), [("a", 2), ("b", 1), ("b", 1), (None, 2)])
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_dimension_table_uses_session_compression_codec(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(
        create_df(spark, [("a", 1)], "k string, v int"), key="k"
    )
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"SNAPPY"}
