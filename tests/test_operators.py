"""Tests for the generic operators against brute-force results on small and skewed tables."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, collect_tuples
from tillhouse.functions.numbers import nan_to_null
from tillhouse.operators import ordering
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import dedup_keep_first
from tillhouse.operators.lookup import lookup
from tillhouse.operators.outliers import iqr_fences, trim_until_stable
from tillhouse.operators.quantiles import (
    exact_median,
    exact_quantiles,
    grouped_quantiles,
)
from tillhouse.operators.repair import drop_non_positive
from tillhouse.operators.versions import versions
from tillhouse.session import settings

RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "one value": [5.0],
    "four values": [1.0, 2.0, 3.0, 10.0],
    "all equal": [7.5] * 100,
    "money with a hot price": [*RNG.lognormal(6, 2, 3000).round(2), *[9.99] * 1500],
    "both signs and zeros": [*RNG.normal(0, 1, 1001), *[0.0, -0.0] * 50],
    "within a few million ulps": list(1e9 + RNG.random(5000)),
    "neighbouring doubles": [1 + step * 2.0**-52 for step in range(999)] + [1.001],
    "600 orders of magnitude": list(10.0 ** RNG.uniform(-300, 300, 1000)),
}


def test_dedup_keeps_entire_first_row_per_key(spark):
    first_rows = [("a", 1, None), (None, 3, "z"), ("", 5, "e")]
    df = create_df(
        spark, [("a", 2, "x"), (None, 4, "y"), *first_rows], "k string, n int, v string"
    )
    assert_rows_equal(dedup_keep_first(df.repartition(3), ["k"], ["n"]), first_rows)


def test_repairs_treat_nan_as_missing(spark):
    df = create_df(
        spark, enumerate([-1, 0, 2, 3, 4, 50, None, np.nan]), "id int, v double"
    )
    assert exact_median(df, F.col("v")) == 2.5
    assert_rows_equal(drop_non_positive(df, "v").select("id"), zip(range(2, 8)))
    is_outlier = iqr_fences(df, F.col("v")).flag(nan_to_null("v"))
    assert_rows_equal(df.select("id", is_outlier), [(n, int(n == 5)) for n in range(8)])


@pytest.mark.parametrize("name", DISTRIBUTIONS)
def test_exact_quantiles(spark, name):
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    df = create_df(spark, zip([*DISTRIBUTIONS[name], None]), "v double")
    expected = np.quantile(DISTRIBUTIONS[name], probabilities)
    assert exact_quantiles(df, F.col("v"), probabilities) == pytest.approx(
        expected, rel=3e-16, abs=0
    )


def test_quantiles_of_all_null_column_are_none(spark):
    assert exact_quantiles(
        create_df(spark, [(None,)], "v double"), F.col("v"), [0.25, 0.75]
    ) == [None, None]


def test_grouped_quantiles(spark, as_if_large):
    groups = DISTRIBUTIONS | {None: [4.0, 8.0]}
    df = create_df(
        spark,
        [(name, value) for name, values in groups.items() for value in values],
        "g string, v double",
    )
    result = grouped_quantiles(
        df.groupBy("g", "v").count(), ["g"], "v", {"q1": 0.25, "median": 0.5}
    )
    assert_rows_equal(
        result,
        [(name, *np.quantile(values, [0.25, 0.5])) for name, values in groups.items()],
    )


@pytest.mark.parametrize(
    "name",
    ["one value", "four values", "money with a hot price", "both signs and zeros"],
)
def test_iterative_outlier_trimming(spark, as_if_large, name):
    values = np.array(DISTRIBUTIONS[name])
    expected = []
    while not expected or expected[-1][-1]:
        q1, q3 = np.quantile(values, [0.25, 0.75])
        lower = q1 - 1.5 * (q3 - q1)
        upper = q3 + 1.5 * (q3 - q1)
        inliers = values[(values >= lower) & (values <= upper)]
        expected.append((len(values), q1, q3, lower, upper, len(values) - len(inliers)))
        values = inliers
    df = create_df(spark, zip(DISTRIBUTIONS[name]), "v double")
    assert_rows_equal(trim_until_stable(df, F.col("v")), expected, ordered=True)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("null_matches_null", [False, True])
def test_lookup_balances_skewed_keys_and_matches_plain_join(
    spark, as_if_large, how, null_matches_null
):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS k"
    )
    lookup_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), *((str(n), n) for n in range(900))],
        "k string, v int",
    )
    joined = lookup(
        df,
        lookup_df,
        ["k"],
        spread_by="id",
        how=how,
        null_matches_null=null_matches_null,
    )
    expected = df.join(
        lookup_df,
        df.k.eqNullSafe(lookup_df.k) if null_matches_null else df.k == lookup_df.k,
        how,
    )
    assert Counter(collect_tuples(joined)) == Counter(
        collect_tuples(expected.select("id", df.k, "v"))
    )
    partition_sizes = [
        size
        for _, size in collect_tuples(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 1.4 * sum(partition_sizes) / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


@pytest.fixture
def scores(spark):
    rng = random.Random(4)
    rows = [(row_id, rng.choice([0, 0, rng.randrange(50)])) for row_id in range(300)]
    return rows, create_df(spark, rng.sample(rows, len(rows)), "id int, score int")


def test_prefix_sum_carries_across_partitions(scores, as_if_large):
    rows, df = scores
    expected = [
        (row_id, score, sum(prior_score for _, prior_score in rows[:row_id]))
        for row_id, score in rows
    ]
    assert_rows_equal(
        ordering.with_exclusive_prefix_sum(df, ["id"], "score", "before"), expected
    )


def test_ties_share_a_rank(scores, as_if_large):
    rows, df = scores
    expected = [
        (row_id, score, 1 + sum(other > score for _, other in rows))
        for row_id, score in rows
    ]
    assert_rows_equal(
        ordering.rank_descending(df, "score", "rank", spread_by="id"), expected
    )


def test_shallow_and_deep_pagination_covers_all_rows(spark, as_if_large):
    row_count = 2 * ordering.MAX_SHALLOW_PAGE_ROWS
    page_size = 7000
    df = spark.range(row_count).selectExpr("id", "id % 7 AS score")
    pages = [
        collect_tuples(ordering.paginate(df, [F.desc("score"), "id"], page, page_size))
        for page in range(4)
    ]
    sorted_ids = sorted(range(row_count), key=lambda row_id: (-(row_id % 7), row_id))
    assert [len(page) for page in pages] == [
        page_size,
        page_size,
        row_count - 2 * page_size,
        0,
    ]
    assert sum(pages, []) == [
        (position, row_id, row_id % 7)
        for position, row_id in enumerate(sorted_ids, start=1)
    ]


def test_paginate_rejects_negative_page(spark):
    with pytest.raises(ValueError, match="count from 0"):
        ordering.paginate(spark.range(3), ["id"], -1, 10)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(1000)]
        + [(2999, n) for n in range(2000, 2999)]
        + [(7, 7), (1, 0)]
    )
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3200, 3400)) for _ in range(200)
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    actual = (
        connected_components(create_df(spark, edges, "a int, b int"))
        .groupBy("component")
        .agg(F.collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in collect_tuples(actual)) == sorted(
        map(sorted, set(components.values()))
    )


@pytest.mark.parametrize("chunks", [1, 23])
def test_versions_for_key_spanning_multiple_partitions(spark, as_if_large, chunks):
    rng = random.Random(6)
    histories = {
        "flickering": [rng.choice(["a", "b", None]) for _ in range(150)],
        "steady": ["a"] * 80 + [None] * 80 + ["a"] * 40,
        "single": [None],
        "tail": ["a", "a", "b"],
    }
    events = [
        (key, seq or None, state)
        for key, history in histories.items()
        for seq, state in enumerate(history)
    ]
    expected = []
    for key, history in histories.items():
        starts = [
            next(run)
            for _, run in groupby(enumerate(history), key=lambda entry: entry[1])
        ]
        ends = [seq for seq, _ in starts[1:]] + [None]
        for version, ((start, state), end) in enumerate(zip(starts, ends), start=1):
            expected.append((key, version, state, start or None, end))
    df = create_df(spark, events, "k string, moment int, state string")
    with settings(spark, {"spark.sql.shuffle.partitions": str(chunks)}):
        assert_rows_equal(versions(df, "k", "moment", ["state"]), expected)
