"""Tests that deduplicating large exports shuffles only truncated hashes and rewrites only candidate duplicates."""

from datetime import datetime

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, write_tables
from tests.test_unsorted_load import get_write_plans
from tillhouse.jobs import stages
from tillhouse.operators.dedup import dedup_and_materialize
from tillhouse.operators.sieve import HASH_BITS, truncate_hash
from tillhouse.plans import cleaning
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import SNAPSHOT_DATE, read_exports


def test_large_customer_table_avoids_full_rewrite_and_uses_hash_join(
    spark, as_if_large, tmp_path, capsys
):
    # The customers and the order are synthetic test data.
    customers = [
        (n, f"c{n % 20_000}", "Ann", None, None, "Ely", "Consumer", 30.0, "17/03/2021")
        for n in range(20_050)
    ]
    order = (
        1,
        "o1",
        "c7",
        "p1",
        "01/02/2023",
        1,
        0.0,
        9.5,
        "Ely",
        "Delivered",
        "App",
        "Card",
    )
    tables = write_tables(
        tmp_path / "raw",
        raw_customers=customers,
        raw_orders=[(*order, datetime(2023, 2, 1))],
    )
    raw = cleaning.with_iso_dates(read_exports(spark, tables), "dd/MM/yyyy")
    star = stages.deduplicate_exports(raw, SNAPSHOT_DATE, f"{tmp_path}/scratch").star
    scratch_files = (
        path for path in star.customers.inputFiles() if "/scratch/" in path
    )
    assert (
        spark.read.schema("customer_id string").parquet(*scratch_files).dropna().count()
        == 50
    )
    assert star.dim_customers.filter("customer_since_year = 2021").count() == 20_000

    facts = star.facts_through(f"{tmp_path}/buckets")
    (join_plan,) = (
        plan
        for plan in get_write_plans(spark, tmp_path / "buckets")
        if "_their_bucket_key" in plan
    )
    assert "ShuffledHashJoin" in join_plan
    assert_rows_equal(
        facts.select("order_id", "year_month", "segment"),
        [("o1", "2023-02", "Consumer")],
    )


def test_truncated_hashes_are_counted_only_after_shuffle(spark, as_if_large, tmp_path):
    df = materialize(
        spark.range(100).selectExpr("id", "id % 90 AS k"), f"{tmp_path}/rows"
    )
    deduped = dedup_and_materialize(df, ["k"], ["id"], f"{tmp_path}/scratch")
    (plan,) = (
        plan
        for plan in get_write_plans(spark, tmp_path / "scratch")
        if "bit_or" in plan
    )
    assert (
        plan.index(f"& {2**HASH_BITS - 1}")
        < plan.index("hashpartitioning(hash#")
        < plan.index("partial_count")
    )
    assert_rows_equal(deduped, [(n, n) for n in range(90)])


def test_truncated_hash_collision_preserves_both_keys(spark, as_if_large, tmp_path):
    by_hash = spark.range(3_000_000).groupBy(truncate_hash(F.xxhash64("id")))
    _, key_a, key_b = (
        by_hash.agg(F.min("id").alias("one"), F.max("id").alias("other"))
        .filter("one < other")
        .first()
    )
    df = create_df(
        spark, [(1, key_a), (2, key_b), (3, key_a)], "row_no bigint, k bigint"
    )
    assert_rows_equal(
        dedup_and_materialize(df, ["k"], ["row_no"], str(tmp_path)),
        [(1, key_a), (2, key_b)],
    )
