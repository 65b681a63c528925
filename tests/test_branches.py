"""Tests for the tables that branch jobs pass downstream and persist, beyond the metrics they return."""

from tests.support import assert_rows_equal, create_df, collect_tuples
from tillhouse.jobs import branches
from tillhouse.schemas import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.sources.tables import SCHEMAS, SNAPSHOT_DATE
from tillhouse.sources.warehouse import Warehouse

CUSTOMER_HEADER, PRODUCT_HEADER, ORDER_HEADER = (
    ",".join(schema.columns) for schema in (CUSTOMERS, PRODUCTS, ORDERS)
)

# Synthetic exports. The two valid branches use the same IDs for different entities.
FILES = {
    ("east", "customers.csv"): [
        CUSTOMER_HEADER,
        "c1,,,,,Household,20,",
        "c2,,,,,Business,,",
    ],
    ("east", "products.csv"): [PRODUCT_HEADER, "p1,,Toys,,1,2"],
    ("east", "orders.csv"): [
        f"{ORDER_HEADER},note",
        "o1,c1,p1,,1,0,10,,delivered,,,007",
    ],
    ("west", "customers.csv"): [
        CUSTOMER_HEADER,
        "c1,,,,,Business,,",
        "c2,,,,,Household,60,",
    ],
    ("west", "products.csv"): [PRODUCT_HEADER, "p1,,Garden,,1,2"],
    ("west", "orders.csv"): [ORDER_HEADER, "o1,c1,p1,,1,0,20,,delivered,,"],
    ("north", "customers.csv"): [CUSTOMER_HEADER, "c1,,,,,Business,99,"],
    ("north", "products.csv"): ["product_id,brand,cost_price,sell_price"],
    ("south", "orders.csv"): [ORDER_HEADER, "o1,c1,p1,,1,0,30,,delivered,,"],
}


def records(spark, files=FILES):
    lines = ((*file, text) for file, texts in files.items() for text in texts)
    return create_df(
        spark,
        [(row_no, *line) for row_no, line in enumerate(lines)],
        SCHEMAS["csv_records"],
    )


def test_ingestion_records_all_failures_and_returns_valid_folders(
    spark, tmp_path, caplog
):
    warehouse = Warehouse(spark, str(tmp_path))
    invalid_files = {(f"kiosk{n}", "orders.csv"): ["x"] for n in range(148)}
    tables = branches.ingest_folders(
        records(spark, FILES | invalid_files), warehouse
    ).tables
    errors = {row.error for row in warehouse.read("ingestion_failures").collect()}
    assert len(errors) == 150 and "150 folders failed" in caplog.text
    assert (
        "north/products.csv lacks the required columns product_name, category" in errors
    )
    assert "south/customers.csv is absent" in errors
    assert_rows_equal(
        tables.customers.select("folder", "age"),
        [("east", 20), ("east", None), ("west", None), ("west", 60)],
    )
    assert_rows_equal(
        tables.orders.select("folder", "revenue"), [("east", 10), ("west", 20)]
    )


def test_refresh_keeps_folders_isolated_in_shared_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    branches.refresh_folders(records(spark), warehouse, SNAPSHOT_DATE)
    assert_rows_equal(
        warehouse.read("dim_customers").select("folder", "age"),
        [("east", 20)] * 2 + [("west", 60)] * 2,
    )
    facts = (
        warehouse.read("fact_orders")
        .select("folder", "category", "segment", "extra_columns")
        .orderBy("folder")
    )
    assert collect_tuples(facts) == [
        ("east", "Toys", "Household", {"note": "007"}),
        ("west", "Garden", "Business", {}),
    ]
