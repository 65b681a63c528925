"""Tests for synthetic exports and fault injection: value domains, fault rates and reproducibility."""

import re
from collections import Counter
from math import sqrt

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_df,
    get_sample_data_dir,
    collect_tuples,
)
from tillhouse.jobs.queries import bootstrap_refresh
from tillhouse.schemas import ORDERS, PRODUCTS
from tillhouse.sources.csv_exports import load_csv
from tillhouse.sources.tables import read_exports, read_table
from tillhouse.synthetic import exports, faults, queries

SIZE = 20_000


def assert_approx_count(count, expected):
    assert abs(count - expected) <= 5 * sqrt(expected) + 5


def assert_uniform(values, domain):
    counts = Counter(values)
    assert set(counts) == set(domain)
    for count in counts.values():
        assert_approx_count(count, counts.total() / len(counts))


def test_generate_customers(spark):
    rows = exports.generate_customers(spark, SIZE).collect()
    customers = set(rows)
    assert {row[:2] for row in customers} == {
        (f"C{n:04}", f"Customer_{n}") for n in range(1, SIZE + 1)
    }
    assert len(customers) == SIZE
    assert_approx_count(len(rows) - SIZE, 0.02 * SIZE)
    assert all(
        row.email in ("not-an-email", f"user{int(row.customer_id[1:])}@example.com")
        for row in customers
    )
    assert all(
        row.phone is None or re.fullmatch(r"9\d{9}", row.phone) for row in customers
    )
    assert_approx_count(
        sum(row.email == "not-an-email" for row in customers), 0.03 * SIZE
    )
    assert_approx_count(sum(row.phone is None for row in customers), 0.06 * SIZE)
    assert_approx_count(sum(row.age is None for row in customers), 0.04 * SIZE)
    assert_approx_count(
        sum(row.age is None and row.phone is None for row in customers),
        0.04 * 0.06 * SIZE,
    )
    assert_uniform((row.age for row in customers if row.age), range(18, 70))
    assert_uniform((row.city for row in customers), exports.CITIES)
    assert_uniform((row.segment for row in customers), exports.SEGMENTS)
    signup_dates = sorted(row.signup_date for row in customers)
    assert (signup_dates[0], signup_dates[-1]) == ("2020-01-01", "2023-12-31")


def test_generate_products(spark):
    products = exports.generate_products(spark, SIZE).collect()
    assert [row.product_id for row in products] == [
        f"P{n:03}" for n in range(1, SIZE + 1)
    ]
    for number, row in enumerate(products, start=1):
        assert row.product_name == f"{row.category}_Product_{number}"
        assert 50 <= row.cost_price <= 5000 and row.sell_price == round(
            row.sell_price, 2
        )
        assert (
            row.sell_price == 0
            or 1.1 * row.cost_price - 0.005
            <= row.sell_price
            <= 2.5 * row.cost_price + 0.005
        )
    assert_approx_count(sum(row.sell_price == 0 for row in products), 0.05 * SIZE)
    assert_uniform((row.brand for row in products), [*exports.BRANDS, None])
    assert_uniform((row.category for row in products), exports.CATEGORIES)


def test_generate_orders_samples_distinct_ids_and_uses_latest_price(spark):
    customers = create_df(
        spark, zip(["c1"] * 50 + ["c2", "", None]), "customer_id string"
    )
    product_rows = [
        (2, "p1", 10.01),
        (1, "p1", 99),
        (3, "p2", 5),
        (4, "p2", float("nan")),
        (5, None, 1),
    ]
    products = create_df(
        spark, product_rows, "row_no bigint, product_id string, sell_price double"
    )
    rows = exports.generate_orders(customers, products, SIZE).collect()
    orders = set(rows)
    assert sorted(row.order_id for row in orders) == [
        f"O{n:05}" for n in range(1, SIZE + 1)
    ]
    assert_approx_count(len(rows) - SIZE, 0.01 * SIZE)
    assert_uniform((row.customer_id for row in orders), ["c1", "c2", ""])
    assert_uniform((row.product_id for row in orders), ["p1", "p2"])
    assert_uniform((row.quantity for row in orders), range(1, 10))
    assert_uniform((row.status for row in orders), exports.STATUSES)
    ((invalid_discount, count),) = Counter(
        row.discount for row in orders if not 0 <= row.discount <= 0.4
    ).items()
    assert 1.5 <= invalid_discount <= 3
    assert_approx_count(count, 0.004 * SIZE)
    for row in orders:
        expected = pytest.approx(10.01 * row.quantity * (1 - row.discount), abs=0.00501)
        assert row.revenue == (expected if row.product_id == "p1" else None)
    assert (
        exports.generate_orders(
            customers.filter("customer_id IS NULL"), products, SIZE
        ).count()
        == 0
    )


def test_generated_orders_depend_on_seed_not_partitioning(
    spark, odd_tables, as_if_large, monkeypatch
):
    raw = read_exports(spark, odd_tables)
    baseline_rows = collect_tuples(queries.generate_orders(spark, odd_tables))
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 70)
    repartitioned_args = (
        raw.customers.repartition(5),
        raw.products.repartition(3),
        raw.orders.count(),
    )
    assert_rows_equal(exports.generate_orders(*repartitioned_args), baseline_rows)
    assert Counter(
        collect_tuples(exports.generate_orders(*repartitioned_args, seed=43))
    ) != Counter(baseline_rows)


def test_inject_values(spark):
    data_dir = get_sample_data_dir("sf0.01")
    raw_discounts = dict(
        collect_tuples(
            read_table(spark, data_dir, "raw_orders").selectExpr(
                "row_no", "nanvl(discount, NULL)"
            )
        )
    )
    rows = queries.inject_values(spark, data_dir).collect()
    assert sorted(row.row_no for row in rows) == sorted(raw_discounts)
    assert_approx_count(sum(row.injected for row in rows), 0.004 * len(raw_discounts))
    assert all(
        row.discount == (2 if row.injected else raw_discounts[row.row_no])
        for row in rows
    )


def test_null_injection_is_independent_of_partitioning(spark):
    dfs = (
        spark.range(0, SIZE, 1, num_partitions).withColumn("value", F.lit("x"))
        for num_partitions in (1, 7)
    )
    single_partition_rows, multi_partition_rows = (
        collect_tuples(faults.inject_values(df, "value", None, 0.3, 1, identity="id"))
        for df in dfs
    )
    assert single_partition_rows == multi_partition_rows
    assert_approx_count(
        sum(value is None for _, value in single_partition_rows), 0.3 * SIZE
    )


def test_inject_duplicates(spark, odd_tables):
    df = queries.inject_duplicates(spark, odd_tables, rate=0.2)
    originals, duplicates = (
        collect_tuples(df.filter(F.col("is_copy") == flag).drop("is_copy"))
        for flag in (False, True)
    )
    assert (
        len(set(originals))
        == len(originals)
        == read_table(spark, odd_tables, "raw_orders").count()
    )
    assert len(set(duplicates)) == len(duplicates) and set(duplicates) <= set(originals)
    assert_approx_count(len(duplicates), 0.2 * len(originals))


@pytest.mark.parametrize("name", ["customer", "product"])
def test_generated_export_matches_source_table_size(spark, odd_tables, tmp_path, name):
    df = getattr(queries, f"generate_{name}s")(
        spark, odd_tables, output_dir=str(tmp_path)
    )
    assert (
        df.select(f"{name}_id").distinct().count()
        == read_table(spark, odd_tables, f"raw_{name}s").count()
    )
    assert spark.read.csv(f"{tmp_path}/{name}s.csv", header=True).count() == df.count()


def test_existing_exports_are_preserved_and_reused(spark, tmp_path):
    products_csv = ",".join(PRODUCTS.columns) + "\nmine,Lamp,Home,Acme,1,2\n"
    (tmp_path / "products.csv").write_text(products_csv)
    exports.write_missing_exports(
        spark, str(tmp_path), customers=5, products=5, orders=50
    )
    assert (tmp_path / "products.csv").read_text() == products_csv
    assert collect_tuples(
        load_csv(spark, str(tmp_path), ORDERS).select("product_id").distinct()
    ) == [("mine",)]


def test_bootstrap_refresh_on_generated_exports(spark, odd_tables):
    customer_count, product_count, order_count = (
        df.count() for df in read_exports(spark, odd_tables)
    )
    counts = dict(collect_tuples(bootstrap_refresh(spark, odd_tables)))
    assert len(counts) == 16
    assert counts["customers_clean"] == counts["dim_customers"] == customer_count
    assert counts["orders_clean"] == counts["fact_orders"] == order_count
    assert_approx_count(product_count - counts["dim_products"], 0.05 * product_count)
    assert (
        counts["01_total_kpis"],
        counts["03_top_10_customers"],
        counts["07_status_breakdown"],
    ) == (1, 10, 5)
