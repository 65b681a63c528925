"""Tests that large synthetic exports keep disk usage low without changing the generated rows."""

import re

from tests.support import assert_rows_equal, create_df, collect_tuples
from tillhouse.schemas import LAYOUTS
from tillhouse.sources import csv_sinks
from tillhouse.synthetic.exports import generate_orders, write_missing_exports


def test_random_columns_are_excluded_from_shuffles(spark, as_if_large, capsys):
    customers = create_df(spark, [("c1",), ("c2",)], "customer_id string")
    products = create_df(
        spark,
        [(1, "p1", 2.0), (2, "p2", 3.0)],
        "row_no bigint, product_id string, sell_price double",
    )
    generate_orders(customers, products, 100).explain("formatted")
    shuffled = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(serial.*)\]",
        re.sub(r"#\d+L?", "", capsys.readouterr().out),
    )
    assert shuffled == ["serial", "serial, customer_id"]


def test_compressed_exports_preserve_rows_and_limit_rows_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_sinks, "ROWS_PER_COMPRESSED_FILE", 20)
    write_missing_exports(spark, f"{tmp_path}/plain", 30, 10, 300)
    write_missing_exports(spark, f"{tmp_path}/packed", 30, 10, 300, compression="gzip")
    for layout in LAYOUTS:
        gzip_df = spark.read.csv(f"{tmp_path}/packed/{layout.file_name}", header=True)
        assert_rows_equal(
            gzip_df,
            collect_tuples(
                spark.read.csv(f"{tmp_path}/plain/{layout.file_name}", header=True)
            ),
        )
        rows_per_file = collect_tuples(
            gzip_df.select("_metadata.file_name").groupBy("file_name").count()
        )
        assert all(
            name.endswith(".gz") and row_count <= 20
            for name, row_count in rows_per_file
        )
