"""Tests that refreshing large exports never shuffles wide order rows and still produces the same results."""

import re
from pathlib import Path

import pytest

from tests.support import assert_rows_equal, create_df, collect_tuples
from tests.test_refresh import EXPORTS, write_exports
from tillhouse.jobs import refresh, stages
from tillhouse.operators.dedup import dedup_and_materialize, dedup_keep_first
from tillhouse.operators.lookup import lookup
from tillhouse.plans import cleaning, reports
from tillhouse.sources.scratch import shared_folder
from tillhouse.sources.tables import SNAPSHOT_DATE, read_exports
from tillhouse.synthetic.exports import write_missing_exports

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_dedup_rewrites_only_duplicate_keys(spark, tmp_path):
    rows = [(n, f"k{n}", "first") for n in range(500)] + [
        (-1, "k7", "earlier"),
        (600, "k8", "later"),
    ]
    rows += [(700, None, "first"), (701, None, "later"), (702, "", "first")]
    create_df(spark, rows, "row_no bigint, k string, v string").write.parquet(
        f"{tmp_path}/rows"
    )
    df = spark.read.parquet(f"{tmp_path}/rows")
    deduped = dedup_and_materialize(df, ["k"], ["row_no"], f"{tmp_path}/scratch")
    assert_rows_equal(deduped, collect_tuples(dedup_keep_first(df, ["k"], ["row_no"])))
    rewritten = spark.read.schema(df.schema).parquet(
        *(path for path in deduped.inputFiles() if "/scratch/" in path)
    )
    assert_rows_equal(
        rewritten.dropna("all"),
        [(-1, "k7", "earlier"), (8, "k8", "first"), (700, None, "first")],
    )


@pytest.mark.parametrize(
    ("how", "null_matches_null"), [("left", True), ("left", False), ("inner", False)]
)
def test_bucketed_lookup_shuffles_only_lookup_table(
    spark, tmp_path, capsys, how, null_matches_null
):
    df = spark.range(5000).selectExpr(
        "id", "IF(id % 2 = 0, '1', string(nullif(id % 99, 0))) AS k", "-id AS `a.b`"
    )
    df.write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    lookup_df = create_df(
        spark,
        [("1", "hot"), ("2", "one"), ("2", "other"), (None, "null")],
        "k string, v string",
    )
    options = {"spread_by": "id", "how": how, "null_matches_null": null_matches_null}
    joined = lookup(df, lookup_df, ["k"], scratch=f"{tmp_path}/scratch", **options)
    joined.explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((?:cast\()?(\w+)", capsys.readouterr().out
    )
    assert shuffle_keys == ["_their_bucket_key"]
    assert joined.columns == ["id", "k", "a.b", "v"]
    assert_rows_equal(joined, collect_tuples(lookup(df, lookup_df, ["k"], **options)))
    assert not spark.catalog.listTables(pattern="tillhouse_scratch_*")


def test_total_kpis_report_avoids_composite_key_shuffle(spark, capsys):
    schema = "order_id string, customer_id string, status string, quantity bigint, net_revenue double"
    sales = [("o1", "c1", "Delivered", 1, 0.1)] * 2 + [
        ("o2", None, "Delivered", 2, None)
    ]
    facts = create_df(
        spark,
        [
            *sales,
            (None, "c1", "Delivered", None, 0.4),
            ("o3", "c2", "Returned", 5, 9.0),
        ],
        schema,
    )
    report = reports.REPORTS["01_total_kpis"](facts, None, None)
    report.explain()
    assert not re.search(
        r"hashpartitioning\(customer_id#\d+, order_id", capsys.readouterr().out
    )
    assert report.dtypes == reports.total_kpis(facts).dtypes
    assert collect_tuples(report) == [(2, 1, 0.6, 0.2, 4)]


def test_failed_refresh_cleans_up_bucketed_scratch_files(
    spark, odd_tables, tmp_path, monkeypatch, capsys
):
    def fail_replace(tables, **_):
        tables["fact_orders"].explain()
        raise RuntimeError("stopped")

    outputs = stages.Outputs(spark, str(tmp_path))
    scratch_dir = Path(shared_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.iterdir())
    monkeypatch.setattr(outputs.warehouse, "replace", fail_replace)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh(read_exports(spark, odd_tables), outputs, SNAPSHOT_DATE)
    assert "Bucketed: true" in capsys.readouterr().out
    assert set(scratch_dir.iterdir()) == paths_before


def test_scratch_files_preserve_day_first_dates_and_source_order(spark, tmp_path):
    write_exports(
        tmp_path,
        orders=re.sub(r"(\d{4})-(\d\d)-(\d\d)", r"\3/\2/\1", EXPORTS["orders.csv"]),
    )
    scratch = f"{tmp_path}/scratch"
    raw = cleaning.with_iso_dates(
        stages.ingest_all(spark, f"{tmp_path}/in", scratch).raw, "dd/MM/yyyy"
    )
    facts = stages.deduplicate_exports(raw, SNAPSHOT_DATE, scratch).star.facts_through(
        scratch
    )
    assert not [path for path in facts.inputFiles() if path.endswith(".csv")]
    first_orders = facts.filter("order_id <= 'o2'").select(
        "order_id", "year_month", "segment"
    )
    assert_rows_equal(
        first_orders, [("o1", "2022-01", "Consumer"), ("o2", "2022-03", "Corporate")]
    )


def test_generated_exports_produce_one_fact_row_per_order(spark, tmp_path):
    write_missing_exports(spark, f"{tmp_path}/in", 40, 20, 1000)
    scratch = f"{tmp_path}/scratch"
    source = stages.deduplicate_exports(
        stages.ingest_all(spark, f"{tmp_path}/in", scratch).raw, SNAPSHOT_DATE, scratch
    )
    counts = source.star.facts_through(scratch).selectExpr(
        "count(*)", "count(DISTINCT order_id)", "count(segment)"
    )
    assert source.rows_in["orders"] > 1000
    assert collect_tuples(counts) == [(1000, 1000, 1000)]
