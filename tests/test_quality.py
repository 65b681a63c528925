"""Tests for the data quality audits, using a small synthetic dataset with hand-computed expected results."""

from datetime import datetime

import pytest

from tests.support import assert_rows_equal, write_tables
from tillhouse.quality import queries

CUSTOMERS = [
    (1, "c1", "Ada", "a@b.co.uk", None, " oslo", "Household", 30.0, "2020-01-01"),
    (2, "c2", "Bo", None, None, "Oslo", "Business", None, "2020-02-30"),
    (3, "c1", "Ada", None, None, "Rome", "Household", 90.0, "2020-01-01"),
]
PRODUCTS = [
    (1, "p1", "Kite", "Toys", "Acme", 1.0, 10.0),
    (2, "p2", "Rake", "Garden", "Acme", 1.0, 10.0),
    (3, "p2", "Rake", "Garden", None, 1.0, 10.0),
    (4, "p3", "Gift", "Toys", "Acme", 1.0, 0.0),
]
ORDERS = [
    ("o1", "c1", "p1", "2023-01-01", 10.0, "Delivered"),
    ("o2", "c2", "p1", "2023-01-01", 11.0, "returned"),
    ("o3", "c9", "p1", "2023-01-01", 12.0, "Delivered"),
    ("o4", "c1", "p1", "soon", 13.0, "Delivered"),
    ("o5", "c1", "p1", "2023-01-01", 50.0000004, "Delivered"),
    ("o6", "c1", "p2", "2023-01-01", 100.0, "Delivered"),
    ("o7", "c1", "p3", "2023-01-01", 200.0, "Delivered"),
    ("o8", "c1", None, "2023-01-01", 1000.0, "Delivered"),
    ("o1", "c1", "p1", "2023-01-01", 7.0, "Delivered"),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    orders = [
        (
            row_no,
            *keys,
            1,
            0.0,
            revenue,
            "Oslo",
            status,
            "App",
            "Card",
            datetime(2023, 1, 2),
        )
        for row_no, (*keys, revenue, status) in enumerate(ORDERS, start=1)
    ]
    data_dir = tmp_path_factory.mktemp("audited")
    return write_tables(
        data_dir, raw_customers=CUSTOMERS, raw_products=PRODUCTS, raw_orders=orders
    )


def test_revenue_reconciliation(spark, tables):
    expected = [
        ("duplicate", 1, 7),
        ("not_delivered", 1, 11),
        ("unknown_product", 1, 1000),
    ]
    expected += [
        ("dropped_product", 1, 200),
        ("unknown_customer", 1, 12),
        ("no_date", 1, 13),
    ]
    expected += [("complete", 3, 160.0000004), ("fan_out", 1, 100)]
    assert_rows_equal(queries.revenue_reconciliation(spark, tables), expected)


def test_star_key_check(spark, tables):
    expected = [
        ("dim_products", "product_id", "p2", "repeated_key", 2),
        ("fact_orders", "order_id", "o6", "repeated_key", 2),
        ("fact_orders", "customer_id", "c9", "orphan", 1),
        ("fact_orders", "product_id", "p3", "orphan", 1),
        ("fact_orders", "product_id", None, "null_key", 1),
    ]
    assert_rows_equal(queries.star_key_check(spark, tables), expected)


def test_category_outliers(spark, tables):
    expected = [
        ("Toys", 5, 11, 13, 1, 0, 0),
        ("Garden", 2, 100, 100, 0, 0, 0),
        (None, 2, 400, 800, 0, 1, 0),
    ]
    assert_rows_equal(queries.category_outliers(spark, tables), expected)


def test_value_repairs(spark, tables):
    expected = [
        ("customers", "email", "a@b.co.uk", None, 1),
        ("customers", "city", " oslo", "Oslo", 1),
        ("customers", "age", None, "30.0", 1),
        ("customers", "signup_date", "2020-02-30", None, 1),
        ("products", "brand", None, "Unknown", 1),
        ("orders", "status", "returned", "Returned", 1),
        ("orders", "order_date", "soon", None, 1),
    ]
    assert_rows_equal(queries.value_repairs(spark, tables), expected)


def test_dropped_rows(spark, tables):
    expected = [
        ("customers", 3, "c1", "duplicate", 1),
        ("products", 4, "p3", "non_positive_price", None),
        ("orders", 9, "o1", "duplicate", 1),
    ]
    assert_rows_equal(queries.dropped_rows(spark, tables), expected)
