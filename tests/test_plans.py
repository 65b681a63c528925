"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re

import pytest

from tests.support import get_sample_data_dir, collect_tuples
from tillhouse.insights import queries as insights
from tillhouse.jobs import queries as jobs
from tillhouse.plans import queries as plans
from tillhouse.plans import reports
from tillhouse.plans.star import build_sales
from tillhouse.quality import queries as quality
from tillhouse.session import settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query):
        query(spark, get_sample_data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_duplicates_are_dropped_before_shuffle(plan_of):
    assert "row_number(), 1, Partial" in plan_of(plans.status_breakdown)


def test_report_scans_only_required_tables_and_columns(plan_of):
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan_of(plans.category_analysis))
    assert sorted(re.findall(r"(\w+):", scan) for scan in scans) == [
        ["product_id", "category", "sell_price"],
        ["row_no", "order_id", "product_id", "quantity", "revenue", "status"],
    ]


def test_orders_are_shuffled_once_with_small_dimensions(plan_of):
    assert re.findall(r"hashpartitioning\((\w+)", plan_of(plans.build_fact_orders)) == [
        "order_id",
        "customer_id",
    ]


def test_duplicate_products_in_large_catalogue_are_broadcast(spark, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        plans.status_breakdown(spark, get_sample_data_dir("sf0.1")).explain("formatted")
    assert re.findall(r"hashpartitioning\((\w+)", capsys.readouterr().out) == [
        "order_id",
        "status",
    ]


def test_pagination_limits_orders_before_join(spark, as_if_large):
    page = plans.paginate_fact_orders(spark, get_sample_data_dir("sf0.01"))
    order_files = [
        path
        for path in page.inputFiles()
        if not re.search("raw_(customers|products)", path)
    ]
    assert spark.read.parquet(*order_files).count() == 1050


@pytest.mark.parametrize(
    "query", [quality.revenue_outlier_fences, quality.approx_outlier_fences]
)
def test_outliers_are_counted_without_deduplicating_again(plan_of, query):
    assert "order_id" not in plan_of(query)


def test_example_sql_aggregates_facts_before_join(plan_of, as_if_large):
    first_shuffle = re.search(r"hashpartitioning\((.*)\)", plan_of(jobs.run_sql))[1]
    assert re.findall(r"(\w+)#", first_shuffle)[:2] == ["customer_id", "product_id"]


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (plans.category_analysis, "product_id"),
        (plans.agg_category_revenue, "product_id"),
        (plans.category_share, "product_id"),
        (plans.category_tier_revenue, "product_id"),
        (plans.agg_segment_revenue, "customer_id"),
    ],
)
def test_orders_are_aggregated_by_key_before_large_dimension_join(
    plan_of, as_if_large, query, key
):
    plan = plan_of(query)
    partial_agg = re.search(
        rf"Keys \[1\]: \[{key}#\d+\]\nFunctions .*partial_sum", plan
    )
    assert (
        partial_agg
        and partial_agg.start() < re.search(rf"Left keys .*{key}", plan).start()
    )


def test_multiple_distinct_counts_avoid_expand(plan_of):
    assert "Expand" not in plan_of(plans.total_kpis)


@pytest.mark.parametrize(
    "query",
    [
        plans.build_fact_orders,
        plans.top_customers,
        plans.best_selling_products,
        plans.category_share,
        quality.revenue_reconciliation,
        quality.category_outliers,
        insights.customer_value_profile,
    ],
)
def test_large_tables_avoid_broadcasts_cartesian_joins_and_python_udfs(
    plan_of, as_if_large, query
):
    assert not re.search("Broadcast|Cartesian|Python|Pandas|percentile", plan_of(query))


def test_duplicate_products_are_counted_without_join_fan_out(spark):
    """Joining these orders directly to the duplicate products would produce ten billion fact rows."""
    row_count = 100_000
    orders = spark.range(row_count).selectExpr(
        "string(id) AS order_id",
        "string(NULL) AS product_id",
        "TIMESTAMP_NTZ '2023-01-01' AS order_date",
        "'Delivered' AS status",
        "2L AS quantity",
        "0D AS discount",
        "0.01D AS revenue",
    )
    products = spark.range(row_count).selectExpr(
        "string(NULL) AS product_id", "'Toys' AS category"
    )
    report = reports.category_analysis(
        build_sales(orders, None, products, ["category"])
    )
    assert collect_tuples(report) == [
        ("Toys", row_count**2, 2 * row_count**2, row_count**2 / 100, 0.01)
    ]
