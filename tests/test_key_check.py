"""Tests that the key check holds no in-memory counts for valid order IDs."""

import re

from tests.support import assert_rows_equal, create_df
from tillhouse.quality.audits import star_key_check


def test_valid_order_ids_are_filtered_out_before_aggregation(spark, capsys):
    rows = [
        ("o1", "c", "p", 1),
        ("o2", "c", "p", 1),
        ("o2", "x", "p", 1),
        ("o3", "c", "p", 3),
        (None, "c", "p", 1),
    ]
    schema = "order_id string, customer_id string, product_id string, _copies bigint"
    facts = create_df(spark, [*rows, ("o4", "x", None, 1)], schema)
    dimensions = create_df(spark, [("c",)], "customer_id string"), create_df(
        spark, [("p",)], "product_id string"
    )
    violations = star_key_check(facts, *dimensions)
    violations.explain()
    assert re.search(
        r"(?s)partial_sum.*Filter [^\n]*NOT sound", capsys.readouterr().out
    )
    expected = [
        ("order_id", "o2", "repeated_key", 2),
        ("order_id", "o3", "repeated_key", 3),
    ]
    expected += [("order_id", None, "null_key", 1), ("product_id", None, "null_key", 1)]
    assert_rows_equal(
        violations.drop("table_name"), [*expected, ("customer_id", "x", "orphan", 2)]
    )
