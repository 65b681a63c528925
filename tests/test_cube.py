"""Test that the revenue cube scales its partition count with sales volume to keep tasks small."""

import re

from tests.support import collect_tuples
from tillhouse.plans import dashboard


def test_cube_partition_count_scales_with_sales_volume(spark, monkeypatch, capsys):
    num_partitions = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(dashboard, "CUBE_SALES_PER_TASK", 10)
    dimension_exprs = (
        "2022 + id % 2 AS order_year",
        "'Toys' AS category",
        "'Business' AS segment",
        "string(id % 3) AS channel",
    )
    id_exprs = "string(id) AS order_id", "string(id % 7) AS customer_id"
    facts = spark.range(10 * num_partitions).selectExpr(
        *id_exprs, *dimension_exprs, "'Delivered' AS status", "1D AS net_revenue"
    )
    cube = dashboard.revenue_cube(facts)
    cube.explain()
    assert re.search(
        rf"hashpartitioning\(customer_id#\d+, {num_partitions}\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert collect_tuples(
        cube.filter("rolled_up = 15").select("orders", "customers")
    ) == [(10 * num_partitions, 7)]
