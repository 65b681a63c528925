"""End-to-end refresh tests on a small dataset with hand-calculated results. All customers are fictional."""

import csv
import json
import logging
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_rows_equal, collect_tuples
from tillhouse import cli
from tillhouse.jobs import refresh, stages
from tillhouse.jobs.stages import Outputs, ReportsFailedError
from tillhouse.plans import aggregates, dashboard
from tillhouse.sources.csv_exports import MissingColumnsError
from tillhouse.sources.scratch import shared_folder
from tillhouse.sources.stored_table import StoredTable

RUN_DATE = date(2024, 1, 2)

EXPORTS = {
    "customers.csv": """\
customer_id,name,email,phone,city,segment,age,signup_date
c1,Asha,a@x.com,9000000001," new delhi ",Consumer,25,2023-12-31
c2,Ben,b@x.co.in,,navi-mumbai," Corporate ",,2020-02-29
c3,Chen,not-an-email,9000000003,PUNE,consumer,26,bad-date
c4,Dev,,9000000004,,Home Office,0,2024-01-03
c5,Eli,E+1@X.COM,9000000005,Pune,Consumer,61,2022-06-15
c1,Asha Dup,dup@x.com,9000000009,Jaipur,Corporate,99,2021-01-01
""",
    "products.csv": """\
product_id,product_name,category,brand,cost_price,sell_price
p1,Pen,Books,,100,199.99
p2,Ball,Sports,NA,250,200
p3,Mixer,Home & Kitchen,Acme,400,1000
p4,TV,Electronics,Acme,2500,5000
p5,Broken,Toys,Acme,50,0
p6,Unpriced,Toys,Acme,50,
""",
    "orders.csv": """\
order_id,customer_id,product_id,order_date,quantity,discount,revenue,shipping_city,status,channel,payment_method
o1,c1,p1,2022-01-01,1,0,199.99,Delhi,Delivered,Website,UPI
o2,c2,p2,2022-03-31,2,0.25,300,," delivered ",Mobile App,COD
o3,c1,p3,2022-04-01,1,0.1,900,Pune,DELIVERED,Website,UPI
o4,c3,p4,2023-01-01,4,0,20000,Pune,Delivered,Phone,Credit Card
o5,c4,p5,2023-01-02,3,0.2,0,Pune,Delivered,In-Store,COD
o6,c2,p2,2023-02-10,1,1.5,-100,Pune,Delivered,Website,UPI
o7,c9,p6,2023-02-11,1,-0.1,110,Pune,Delivered,Phone,UPI
o8,c5,p3,2024-01-01,1,,1000,Pune,Cancelled,Website,Debit Card
o9,c5,p1,2024-01-01,2,0.1,,Pune,Delivered,,UPI
o1,c5,p4,2023-05-05,9,0,45000,Pune,Returned,Phone,COD
""",
}

REPORT_LINES = {
    "01_total_kpis": "8,6,21409.99,3058.57,15",
    "02_monthly_revenue": "2022-01,1,199.99;2022-03,1,300.00;2022-04,1,900.00;2023-01,2,20000.00;2023-02,2,10.00;"
    "2024-01,1,",
    "03_top_10_customers": "Chen,Pune,consumer,20000.00;Asha,New Delhi,Consumer,1099.99;"
    "Ben,Navi-Mumbai,Corporate,200.00;Dev,,Home Office,0.00;Eli,Pune,Consumer,",
    "04_best_selling_products": "TV,Electronics,4,20000.00;Mixer,Home & Kitchen,1,900.00;Ball,Sports,3,200.00;"
    "Pen,Books,3,199.99;Unpriced,Toys,1,110.00",
    "05_category_analysis": "Electronics,1,4,20000.00,20000.00;Home & Kitchen,1,1,900.00,900.00;"
    "Sports,2,3,200.00,100.00;Books,2,3,199.99,199.99;Toys,1,1,110.00,110.00;,1,3,0.00,0.00",
    "06_quarterly_growth": "2022,1,499.99;2022,2,900.00;2023,1,20010.00;2024,1,",
    "07_status_breakdown": "Delivered,8,21409.99;Cancelled,1,1000.00",
    "08_channel_performance": "Phone,2,20110.00;Website,3,999.99;Mobile App,1,300.00;In-Store,1,0.00;,1,",
    "09_customer_segments": "Consumer,2,1099.99;Corporate,1,200.00;Home Office,1,0.00;consumer,1,20000.00",
    "10_price_tier_revenue": "Luxury,2,20110.00;Premium,1,900.00;Mid-Range,2,200.00;Budget,2,199.99",
}


def write_exports(root: Path, **changes: str | None) -> None:
    (root / "in").mkdir(exist_ok=True)
    for name, text in (
        EXPORTS | {f"{name}.csv": text for name, text in changes.items()}
    ).items():
        if text is not None:
            (root / "in" / name).write_text(text)


def run(spark, root: Path):
    return refresh.full_refresh(spark, f"{root}/in", f"{root}/out", RUN_DATE)


def report_lines(root: Path) -> dict[str, str]:
    return {
        path.stem: ";".join(path.read_text().splitlines()[1:])
        for path in (root / "out/reports").glob("*.csv")
    }


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    root = tmp_path_factory.mktemp("corner shop")
    write_exports(root)
    return root


@pytest.fixture(scope="module")
def stored(spark, shop):
    return run(spark, shop)


def test_customers(stored):
    emails = stored["customers_clean"].select("customer_id", "email").dropna()
    assert_rows_equal(emails, [("c1", "a@x.com"), ("c5", "E+1@X.COM")])
    assert_rows_equal(
        stored["dim_customers"].drop("name", "signup_date"),
        [
            ("c1", "New Delhi", "Consumer", 25, "18-25", 2, 2023),
            ("c2", "Navi-Mumbai", "Corporate", 25.5, "26-35", 1403, 2020),
            ("c3", "Pune", "consumer", 26, "26-35", None, None),
            ("c4", None, "Home Office", 0, None, -1, 2024),
            ("c5", "Pune", "Consumer", 61, "60+", 566, 2022),
        ],
    )


def test_products(stored):
    assert_rows_equal(
        stored["dim_products"].select(
            "product_id", "brand", "margin_pct", "price_tier"
        ),
        [
            ("p1", "Unknown", 50, "Budget"),
            ("p2", "Unknown", -25, "Mid-Range"),
            ("p3", "Acme", 60, "Premium"),
            ("p4", "Acme", 50, "Luxury"),
            ("p6", "Acme", None, "Luxury"),
        ],
    )


def test_fact_orders(stored):
    columns = "order_id discount is_outlier order_week day_of_week category segment discount_amount".split()
    assert_rows_equal(
        stored["fact_orders"].select(columns),
        [
            ("o1", 0, 0, 52, "Saturday", "Books", "Consumer", 0),
            ("o2", 0.25, 0, 13, "Thursday", "Sports", "Corporate", 100),
            ("o3", 0.1, 0, 13, "Friday", "Home & Kitchen", "Consumer", 100),
            ("o4", 0, 1, 52, "Sunday", "Electronics", "consumer", 0),
            ("o5", 0.2, 0, 1, "Monday", None, "Home Office", 0),
            ("o6", 1, 0, 6, "Friday", "Sports", "Corporate", -1_000_000),
            ("o7", 0, 0, 6, "Saturday", "Toys", None, 0),
            ("o8", None, 0, 1, "Monday", "Home & Kitchen", "Consumer", None),
            ("o9", 0.1, 0, 1, "Monday", "Books", "Consumer", None),
        ],
    )


def test_report_files(stored, shop):
    assert report_lines(shop) == REPORT_LINES


def test_pre_aggregations_drop_null_groups_and_coalesce_null_sums_to_zero(stored):
    tables = aggregates.build_aggregations(
        stored["fact_orders"], stored["dim_customers"], stored["dim_products"]
    )
    assert ("2024-01", 1, 0) in collect_tuples(tables["monthly_revenue"])
    categories = sorted(row[0] for row in collect_tuples(tables["category_revenue"]))
    assert categories == ["Books", "Electronics", "Home & Kitchen", "Sports", "Toys"]
    top_customers = [row[:2] for row in collect_tuples(tables["top_customers"])]
    assert top_customers == [
        ("c3", 20000),
        ("c1", 1099.99),
        ("c2", 200),
        ("c4", 0),
        ("c5", 0),
    ]
    assert [row[0] for row in collect_tuples(tables["top_products"])] == [
        "p4",
        "p3",
        "p2",
        "p1",
        "p6",
    ]
    assert_rows_equal(
        tables["quarterly_growth"],
        [
            (2022, 1, 499.99, None),
            (2022, 2, 900, 400.01),
            (2023, 1, 20010, 19110),
            (2024, 1, 0, -20010),
        ],
    )
    expected_segments = [
        ("Consumer", 1099.99),
        ("Corporate", 200),
        ("Home Office", 0),
        ("consumer", 20000),
    ]
    assert_rows_equal(tables["segment_revenue"], expected_segments)


@pytest.mark.parametrize(
    "name, lines",
    {
        "payment_breakdown": "COD,2,300.0;Credit Card,1,20000.0;UPI,5,1109.99",
        "weekday_heatmap": "Friday,2,-100.0;Friday,4,900.0;Monday,1,0.0;Saturday,1,199.99;Saturday,2,110.0;"
        "Sunday,1,20000.0;Thursday,3,300.0",
        "age_group_revenue": ",1,0.0;18-25,1,1099.99;26-35,2,20200.0;60+,1,",
        "top_cities": "Pune,20000.0;New Delhi,1099.99;Navi-Mumbai,200.0;,0.0",
    }.items(),
)
def test_panel_command_reads_from_warehouse(stored, shop, capsys, name, lines):
    assert cli.main(["panel", name, "--output", f"{shop}/out"]) == 0
    assert ";".join(capsys.readouterr().out.splitlines()[1:]) == lines


def test_category_share_subtotals_and_revenue_cube(stored):
    facts = stored["fact_orders"]
    assert_rows_equal(
        dashboard.category_share(facts).filter("category = 'Sports'"),
        [("Sports", 200, 20000 / 21409.99)],
    )
    tier_revenue = dashboard.category_tier_revenue(facts).filter(
        "category IS NULL OR category = 'Toys'"
    )
    expected = [
        ("Toys", "Luxury", 0, 110),
        ("Toys", None, 1, 110),
        (None, None, 0, 0),
        (None, None, 1, 0),
    ]
    assert_rows_equal(tier_revenue, [*expected, (None, None, 2, 21409.99)])
    cube = dashboard.revenue_cube(facts).filter("rolled_up IN (7, 15)")
    cube = cube.select("order_year", "orders", "customers", "revenue")
    assert_rows_equal(
        cube,
        [
            (2022, 3, 2, 1399.99),
            (2023, 4, 4, 20010),
            (2024, 1, 1, None),
            (None, 8, 6, 21409.99),
        ],
    )


def test_page_command_paginates_warehouse_table(stored, shop, capsys):
    page_args = [
        "--order-by",
        "order_year:desc",
        "quantity",
        "--page",
        "1",
        "--size",
        "3",
    ]
    assert cli.main(["page", "fact_orders", "--output", f"{shop}/out", *page_args]) == 0
    assert [line[:4] for line in capsys.readouterr().out.splitlines()[1:]] == [
        "4,o7",
        "5,o5",
        "6,o4",
    ]


def test_new_session_can_query_warehouse(spark, stored, shop):
    warehouse = Outputs(spark.newSession(), f"{shop}/out").warehouse
    query = "WITH big AS (SELECT * FROM fact_orders WHERE revenue >= 900) SELECT order_id FROM big ORDER BY revenue; "
    assert collect_tuples(warehouse.run_sql(query)) == [("o3",), ("o8",), ("o4",)]
    assert collect_tuples(
        warehouse.run_sql("SELECT count(*) FROM dim_products -- all of them")
    ) == [(5,)]


@pytest.mark.parametrize(
    "text",
    [
        "SELEC 1",
        "SELECT 1) UNION ALL (SELECT 2",
        "SELECT email FROM dim_customers",
        "DROP VIEW fact_orders",
        "INSERT OVERWRITE dim_products TABLE dim_products",
    ],
)
def test_run_sql_rejects_invalid_or_mutating_statements(spark, stored, shop, text):
    warehouse = Outputs(spark, f"{shop}/out").warehouse
    with pytest.raises(AnalysisException):
        warehouse.run_sql(text)
    assert warehouse.read("dim_products").count() == 5


@pytest.mark.parametrize(
    "changes, error",
    [
        ({"orders": None}, FileNotFoundError),
        ({"orders": "order_id,customer_id\n"}, MissingColumnsError),
    ],
)
def test_invalid_input_fails_before_any_write(spark, tmp_path, changes, error):
    write_exports(tmp_path, **changes)
    with pytest.raises(error, match="orders.csv"):
        run(spark, tmp_path)
    assert not (tmp_path / "out").exists()


def test_failed_report_is_recorded_and_does_not_block_other_reports(
    spark, tmp_path, caplog
):
    write_exports(tmp_path, orders=EXPORTS["orders.csv"].replace("channel", "sold.via"))
    with caplog.at_level(logging.INFO, "tillhouse"), pytest.raises(
        ReportsFailedError, match="08_channel_performance"
    ):
        run(spark, tmp_path)
    assert report_lines(tmp_path) == {
        name: lines for name, lines in REPORT_LINES.items() if "channel" not in name
    }
    outcomes = json.loads((tmp_path / "out/reports/outcomes.json").read_text())
    assert "channel" in outcomes["08_channel_performance"]["error"]
    assert (
        "sold.via"
        in Outputs(spark, f"{tmp_path}/out").warehouse.read("fact_orders").columns
    )
    assert "Raw orders: 10 rows, 11 columns" in caplog.text
    assert "median_age = 25.5" in caplog.text and "discounts_clipped = 2" in caplog.text
    assert "fact_orders now holds 9" in caplog.text


def test_malformed_records_are_quarantined_and_truncated_file_leaves_outputs_unchanged(
    spark, tmp_path, caplog
):
    write_exports(
        tmp_path, products=EXPORTS["products.csv"] + "p1,Pen,blue,Books,Acme,1,2\n"
    )
    assert run(spark, tmp_path)["dim_products"].count() == 5
    assert "Rejected 1 records" in caplog.text
    rejected = Outputs(spark, f"{tmp_path}/out").warehouse.read("rejected_records")
    assert collect_tuples(rejected) == [
        ("products", "products.csv", 8, "p1,Pen,blue,Books,Acme,1,2", "too_many_fields")
    ]

    mtimes_before = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "out").rglob("*")
    }
    write_exports(tmp_path, orders=EXPORTS["orders.csv"] + '"o10,c1,p1')
    assert (
        cli.main(
            ["refresh", "--input", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
        )
        == 1
    )
    assert "line 12 of orders.csv never closes" in caplog.text
    assert {
        path: path.stat().st_mtime_ns for path in (tmp_path / "out").rglob("*")
    } == mtimes_before


def test_refresh_handles_day_first_dates_and_mixed_line_endings_and_cleans_up_scratch(
    spark, stored, tmp_path
):
    contents = {
        name[:-4]: re.sub(r"(\d{4})-(\d\d)-(\d\d)", r"\3/\2/\1", text)
        for name, text in EXPORTS.items()
    }
    contents["customers"] = contents["customers"].replace("bad-date", "2021-01-01")
    contents["orders"] = contents["orders"].replace("\n", "\r\n", 1)
    contents["products"] = (
        contents["products"].replace("\n", "\r\n").replace("\r", "", 1)
    )
    write_exports(tmp_path, **contents)
    scratch_dir = Path(shared_folder(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.iterdir())
    for name, df in refresh.full_refresh(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", RUN_DATE, "dd/MM/yyyy"
    ).items():
        assert_rows_equal(df, collect_tuples(stored[name]))
    assert set(scratch_dir.iterdir()) == paths_before


@pytest.mark.parametrize(
    "owner, step",
    [
        (stages, "write_csv"),
        (StoredTable, "stage"),
        (StoredTable, "publish"),
        (stages, "write_report_csv"),
    ],
)
def test_interrupted_refresh_can_be_rerun(
    spark, stored, tmp_path, monkeypatch, owner, step
):
    write_exports(tmp_path)
    original_step = getattr(owner, step)

    def run_step_then_fail(*args, **kwargs):
        original_step(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(owner, step, run_step_then_fail)
        run(spark, tmp_path)
    for name, df in run(spark, tmp_path).items():
        assert_rows_equal(df, collect_tuples(stored[name]))


def test_cli_runs_stages_individually(spark, tmp_path, capsys):
    write_exports(tmp_path)
    input_args = ["--input", f"{tmp_path}/in"]
    output_args = ["--output", f"{tmp_path}/out"]
    assert cli.main(["report", *output_args]) == 1
    assert cli.main(["ingest", *input_args]) == 0
    assert "orders,10,11" in capsys.readouterr().out
    assert (
        cli.main(["load", *input_args, *output_args, "--run-date", "2024-01-03"]) == 0
    )
    assert cli.main(["report", *output_args]) == 0
    assert report_lines(tmp_path) == REPORT_LINES
    assert (
        cli.main(
            [
                "sql",
                *output_args,
                "SELECT tenure_days FROM dim_customers WHERE name = 'Asha'",
            ]
        )
        == 0
    )
    assert list(csv.reader(capsys.readouterr().out.splitlines())) == [
        ["tenure_days"],
        ["3"],
    ]
