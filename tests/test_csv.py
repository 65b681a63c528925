"""Tests for reading and writing CSV files. The malformed files are synthetic."""

import csv
import gzip
import io
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, create_df, collect_tuples
from tillhouse.functions.csv_fields import parse_field
from tillhouse.schemas import PRODUCTS, ROW_NO
from tillhouse.session import settings
from tillhouse.sources.csv_exports import CsvExport, MissingColumnsError, load_csv
from tillhouse.sources.csv_sinks import (
    read_csv,
    write_csv,
    write_new_csv,
    write_report_csv,
)
from tillhouse.sources.csv_splits import UnclosedQuoteError

HEADER = ",".join(PRODUCTS.columns)


@pytest.fixture(params=["128m", "400"], ids=["whole files", "tiny blocks"])
def read_products(request, spark, tmp_path):
    """Read ``products.csv`` in file order. The block size is back to normal by the time that the rows are used."""

    def read(rejected=False):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
            export = CsvExport(spark, str(tmp_path), PRODUCTS).read()
        return (
            export.rejected.orderBy("position")
            if rejected
            else export.rows.orderBy(ROW_NO).drop(ROW_NO)
        )

    return read


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_parses_edge_cases_and_rejects_records_with_too_many_fields(
    read_products, tmp_path, line_end
):
    records = [
        "\ufeff" + HEADER,
        'p1,"Nail 5"", ""big""",Tools,NA,1e1, 2.5 ',
        "",
        " \t",
        'p2,Nail 7",back\\,Na,"12,50",two',
        "p3,short",
        "p4,too,long,by,1,2,one",
        "p5,long,by,nothing,1,2,",
        f'p6,"{"x, " * 2000}",long,too,1,2,3',
        '#p7,"two\nlines", pad ,"",,0',
    ]
    (tmp_path / "products.csv").write_bytes(line_end.join(records).encode())
    assert collect_tuples(read_products()) == [
        ("p1", 'Nail 5", "big"', "Tools", None, 10, 2.5),
        ("p2", 'Nail 7"', "back\\", "Na", None, None),
        ("p3", "short", None, None, None, None),
        ("#p7", "two\nlines", " pad ", None, None, 0),
    ]
    assert read_products().count() == 4
    rejected = [
        ("products.csv", line_no, records[line_no - 1], "too_many_fields")
        for line_no in (7, 8, 9)
    ]
    assert collect_tuples(read_products(rejected=True)) == rejected


@pytest.mark.parametrize(
    "after_header, after_rows", [("\r\n", "\n"), ("\n", "\r\n"), ("\r\n", "\r\n")]
)
def test_handles_mixed_line_endings(read_products, tmp_path, after_header, after_rows):
    text = f'{HEADER}{after_header}p1,"a\r\nb",c\rd,"e\r",1,2{after_rows}p2,n,c,b,3,"4"{after_rows}'
    (tmp_path / "products.csv").write_bytes(text.encode())
    assert collect_tuples(read_products()) == [
        ("p1", "a\r\nb", "c\rd", "e\r", 1, 2),
        ("p2", "n", "c", "b", 3, 4),
    ]


@pytest.mark.parametrize(
    "rest", ["", 'p,"two\nlines",c,b,1,2\n', 'p,"quoted",c,b,1,2\np,Nail 7",c,b,1,2\n']
)
def test_unclosed_quote_error_reports_file_and_line(read_products, tmp_path, rest):
    valid_lines = "p,n,c,b,1,2\n" * 50
    (tmp_path / "products.csv").write_text(
        f'{HEADER}\n{valid_lines}p,"open,c,b,1,2\n{valid_lines}{rest}'
    )
    with pytest.raises(UnclosedQuoteError, match="line 52 of products.csv"):
        read_products()


def test_preserves_quoted_newlines_across_split_boundaries(read_products, tmp_path):
    rng = random.Random(8)
    names = [
        "x" + "".join(rng.choices(["a", ",", '"', "\n", "\r\n"], k=rng.randrange(12)))
        for _ in range(200)
    ]
    names[50] = "a,line,that,looks,like,1\n" * 60
    rows = [
        (f"p{i}", name, rng.choice(names[:50]), "b", 1.0, 2.0)
        for i, name in enumerate(names)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([PRODUCTS.columns, *rows])
    (tmp_path / "products.csv").write_text(buffer.getvalue())
    assert collect_tuples(read_products()) == rows


def test_resolves_columns_by_header_per_file(read_products, tmp_path):
    folder = tmp_path / "products.csv"
    folder.mkdir()
    (folder / "1.csv").write_text(
        f"\n  \n{HEADER},clerk.note,Brand,brand\np1,n,c,b,1,2,hello,upper,second\n"
    )
    (folder / "2.csv.gz").write_bytes(
        gzip.compress(f"{','.join(PRODUCTS.columns[::-1])}\n4,3,b,c,n,p2\n".encode())
    )
    (folder / "3.csv").write_text(HEADER)
    (folder / "4.csv").write_text(
        f"{HEADER},,margin_pct,margin_pct\np3,n,c,b,5,6,x,y,z\n"
    )
    (folder / "5.csv").write_text("")
    (folder / "_SUCCESS").write_text("not data")
    df = read_products()
    assert df.columns == [
        *PRODUCTS.columns,
        "clerk.note",
        "Brand_extra",
        "_extra",
        "margin_pct_extra",
    ]
    assert collect_tuples(df) == [
        ("p1", "n", "c", "b", 1, 2, "hello", "upper", None, None),
        ("p2", "n", "c", "b", 3, 4, None, None, None, None),
        ("p3", "n", "c", "b", 5, 6, None, None, "x", "y"),
    ]


def test_parses_integers_without_floating_point_rounding(spark):
    expected = {
        "3.0": 3,
        " -30e-1 ": -3,
        "0.25E2": 25,
        "0.0e-9": 0,
        "9007199254740993.": 9007199254740993,
    }
    expected |= dict.fromkeys(
        [
            "3.00000000000000001",
            "2.99999999999999999",
            "31e-1",
            "1e-400",
            "1e19",
            "3d",
            ".",
        ]
    )
    df = create_df(spark, zip(expected), "text string")
    assert (
        dict(collect_tuples(df.select("text", parse_field(F.col("text"), "bigint"))))
        == expected
    )


def test_missing_file_error_reports_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="products.csv"):
        load_csv(spark, str(tmp_path), PRODUCTS)


def test_nested_directory_raises_error(spark, tmp_path):
    (tmp_path / "products.csv/late").mkdir(parents=True)
    (tmp_path / "products.csv/1.csv").write_text(HEADER)
    with pytest.raises(IsADirectoryError, match="late"):
        load_csv(spark, str(tmp_path), PRODUCTS)


def test_error_lists_all_missing_columns(spark, tmp_path):
    (tmp_path / "products.csv").write_text(
        "Product_id,product_name, category,cost_price,sell_price\n"
    )
    with pytest.raises(
        MissingColumnsError, match="products.csv lacks .* product_id, category, brand"
    ):
        load_csv(spark, str(tmp_path), PRODUCTS)


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    rows = [
        (text, 12345678.9, datetime(1678, 1, 2, 3, 4, 5), text)
        for text in [*EDGE_CASE_TEXTS, "\r", '\\"', "#", "\0"]
    ]
    rows.append((None,) * 4)
    df = create_df(
        spark, rows, "first string, amount double, moment timestamp_ntz, last string"
    )
    for _ in range(2):
        write_csv(df, f"{tmp_path}/copy")
    assert_rows_equal(read_csv(spark, f"{tmp_path}/copy", df.schema), rows)


def test_write_new_csv_does_not_overwrite_existing_file(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("precious")
    with pytest.raises(FileExistsError):
        write_new_csv(spark.range(3), str(tmp_path), "orders.csv")
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "orders.csv": "precious"
    }


def test_report_is_single_sorted_file_with_fixed_point_amounts(
    spark, as_if_large, tmp_path
):
    report = create_df(
        spark,
        [("a", 0.5), (None, 12345678.9), ("c, d", None), ("e", 7)],
        "name string, revenue double",
    )
    path = tmp_path / "report.csv"
    assert (
        write_report_csv(report.repartition(3).orderBy(F.desc("revenue")), str(path))
        == 4
    )
    assert path.read_text() == 'name,revenue\n,12345678.90\ne,7.00\na,0.50\n"c, d",\n'
    assert write_report_csv(report.filter("name = 'z'"), str(path)) == 0
    assert path.read_text() == "name,revenue\n"
    assert [entry.name for entry in tmp_path.glob("[!.]*")] == ["report.csv"]
