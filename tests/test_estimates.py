"""Test that approximate aggregates match the exact results within their error bounds."""

import numpy as np
import pytest

from tests.support import run_sql, get_sample_data_dir, collect_tuples
from tillhouse.insights import queries as insights
from tillhouse.quality import queries as quality
from tillhouse.sql_specs import sql_spec


@pytest.fixture(params=["sample", "odd", "empty"])
def tables(request, odd_tables, empty_tables):
    return {
        "sample": get_sample_data_dir("sf0.1"),
        "odd": odd_tables,
        "empty": empty_tables,
    }[request.param]


def test_approx_active_customers_are_within_tolerance(spark, tables):
    estimates = sorted(collect_tuples(insights.approx_active_customers(spark, tables)))
    exact = sorted(run_sql(tables, sql_spec("exact_active_customers")).fetchall())
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in exact], rel=0.02
    )


def test_approx_quartiles_and_outlier_fences(spark, tables):
    row = quality.approx_outlier_fences(spark, tables).first()
    query = f"SELECT revenue FROM ({sql_spec('tidy_orders')}) WHERE revenue IS NOT NULL"
    revenues = np.array([revenue for (revenue,) in run_sql(tables, query).fetchall()])
    assert row.value_count == len(revenues)
    if not len(revenues):
        assert tuple(row) == (0, None, None, None, None, 0)
        return
    for p, estimate in ((0.25, row.q1), (0.75, row.q3)):
        assert (revenues < estimate).sum() <= (p + 0.001) * len(revenues) + 1
        assert (revenues <= estimate).sum() >= (p - 0.001) * len(revenues) - 1
    assert (row.lower_fence, row.upper_fence) == (
        row.q1 - 1.5 * (row.q3 - row.q1),
        row.q3 + 1.5 * (row.q3 - row.q1),
    )
    assert (
        row.outlier_count
        == ((revenues < row.lower_fence) | (revenues > row.upper_fence)).sum()
    )
