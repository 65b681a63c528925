import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import get_sample_data_dir, collect_tuples
from tillhouse.llm import queries
from tillhouse.llm.ball_tree import NO_SCORE, Search
from tillhouse.llm.top_k import prune_duplicate_vectors, quantize, top_k_inner_products


def create_vectors_df(spark, rows, element_type="int64"):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.type_for_alias(element_type))}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def brute_force_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in sorted(query_rows):
        scored = [
            (vec_id, sum(map(mul, query, vector)))
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        top_k = sorted(scored, key=lambda pair: (-pair[1], pair[0]))[:k]
        results += [(query_id, rank, *pair) for rank, pair in enumerate(top_k, start=1)]
    return results


def test_ball_tree_prunes_more_with_initial_score_thresholds():
    rng = np.random.default_rng(0)
    points = rng.integers(-1000, 1000, (40, 8))[
        rng.integers(0, 40, 8000)
    ] + rng.integers(-20, 20, (8000, 8))
    ids = np.arange(8000)
    query_vectors = rng.integers(-1000, 1000, (50, 8))
    baseline = Search(np.full(50, -1), query_vectors, np.full(50, NO_SCORE), 5).run(
        ids, points, 32
    )
    warm_started = Search(np.full(50, -1), query_vectors, baseline.bars, 5).run(
        ids, points, 32
    )
    assert (
        baseline.ids == np.argsort(-(query_vectors @ points.T), kind="stable")[:, :5]
    ).all()
    assert (warm_started.ids == baseline.ids).all()
    assert warm_started.products < baseline.products < 0.25 * 50 * 8000


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 40, "block_rows": 2}])
def test_handles_ties_duplicates_and_ragged_vectors_across_tile_sizes(spark, sizes):
    rng = np.random.default_rng(1)
    vectors = [rng.integers(-2, 3, rng.integers(0, 5)).tolist() for _ in range(800)] + [
        [2, 2, 2, 2]
    ] * 400
    rows = [*enumerate(vectors, -100), (5, vectors[105])]
    query_rows = rows[:-1:25]
    candidates = create_vectors_df(spark, [*rows, (None, [9]), (7, None)])
    result_df = top_k_inner_products(
        create_vectors_df(spark, query_rows * 2), candidates, 7, **sizes
    )
    assert sorted(collect_tuples(result_df)) == brute_force_top_k(query_rows, rows, 7)


def test_scores_beyond_double_precision_and_fewer_than_k_candidates(spark):
    rows = [(1, [2**30 + 1, 1]), (2, [2**30 + 1, 2]), (3, [2**30 + 1, 3])]
    vectors = create_vectors_df(spark, rows)
    assert sorted(
        collect_tuples(top_k_inner_products(vectors, vectors))
    ) == brute_force_top_k(rows, rows, 10)
    assert top_k_inner_products(vectors.limit(0), vectors).count() == 0
    assert top_k_inner_products(vectors, vectors.limit(0)).count() == 0


def test_large_magnitude_vectors_are_ranked_with_saturated_scores(spark):
    vectors = create_vectors_df(
        spark,
        [
            (0, [2**40, 2**40]),
            (1, [2**40, 1 - 2**40]),
            (2, [2**40, 0]),
            (3, [0, -(2**40)]),
        ],
    )
    result_df = top_k_inner_products(vectors.filter("vec_id = 0"), vectors)
    assert sorted(collect_tuples(result_df)) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, 2**40),
        (0, 3, 3, 2 - 2**63),
    ]


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    result_df = create_vectors_df(spark, enumerate(vectors), "float32").select(
        "vec_id", quantize("embedding", 1024)
    )
    assert [vector for _, vector in sorted(collect_tuples(result_df))] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
        [2**63 - 1],
    ]


def test_nearest_embeddings_query_matches_brute_force(spark):
    embeddings = read_sample_rows("sf0.1", "embeddings")
    rows = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in embeddings
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 100 == 0], rows, 10)
    assert (
        sorted(
            collect_tuples(
                queries.nearest_embeddings(spark, get_sample_data_dir("sf0.1"))
            )
        )
        == expected
    )


def test_prunes_duplicate_vectors_that_cannot_reach_top_k(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id", "array(1L, 2L) AS vector"
    )
    assert sorted(row.id for row in prune_duplicate_vectors(df, k=3).collect()) == [
        0,
        0,
        0,
        1,
        2,
        4,
    ]
    result_df = top_k_inner_products(
        df.filter("id < 2"), df, k=3, id_column="id", vector_column="vector"
    )
    assert [row.id for row in result_df.orderBy("query_id", "rank").collect()] == [
        1,
        2,
        4,
        0,
        0,
        0,
    ]
