"""Compare queries that have an exact SQL specification with the results of running that SQL in DuckDB."""

import math

import duckdb
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, write_corpus
from tests.support import SPARK_TYPES, assert_rows_equal, get_sample_data_dir
from tillhouse.llm import queries
from tillhouse.sql_specs import sql_spec


@pytest.fixture(params=["sample", "odd"])
def folder(request, tmp_path):
    if request.param == "sample":
        return get_sample_data_dir("sf0.001")
    texts = [*EDGE_CASE_TEXTS, "One, two; ONE two!"]
    vectors = [[1, 0.5], None, [math.nan, 1], [1, None], [-1e9, 0], [1, 0.5]]
    return write_corpus(
        tmp_path,
        documents=pa.table({"doc_id": range(len(texts)), "text": texts}),
        benchmark=pa.table(
            {
                "item_id": [10, 9, 9, None, 3],
                "text": ["one two", "two", "two", "x", None],
            }
        ),
        embeddings=pa.table(
            {
                "vec_id": range(0, 300, 50),
                "embedding": pa.array(vectors, pa.list_(pa.float32())),
            }
        ),
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlaps, queries.nearest_embeddings]
)
def test_query_matches_sql_spec(spark, folder, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    result = query(spark, folder)
    expected = connection.sql(sql_spec(query.__name__))
    assert result.dtypes == [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_rows_equal(result, expected.fetchall())
