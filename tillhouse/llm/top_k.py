"""Exact top-k search by inner product, with a ball tree for each shard of the vectors.

Queries are split into blocks, and a task searches one shard for one block, so neither side has to fit in memory.
Shards are searched in rounds that grow eightfold. After each round the results are merged, and each query's current
kth score becomes its pruning threshold for all shards in the next round.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.ball_tree import NO_SCORE, Search
from tillhouse.sources.scratch import materialize, scratch_folder

SHARD_ROWS, BLOCK_ROWS = 32_768, 16_384
ROUND_GROWTH_FACTOR = 8


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to the integer floor(scale * x), so that inner products are exact.

    Returns null if the vector is null or has a null or non-finite component. Values saturate at the bigint limits.
    """
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_shard(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(points):
        return pa.table(
            dict.fromkeys(["query_id", "id", "score"], np.empty(0, np.int64))
        )
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (queries, points)
    )
    query_ids = queries["query_id"].to_numpy()
    thresholds = queries["bar"].fill_null(NO_SCORE).to_numpy()
    search = Search(query_ids, _to_matrix(queries["vector"], dim), thresholds, k)
    search.run(points["id"].to_numpy(), _to_matrix(points["vector"], dim))
    hits = np.nonzero(search.scores > NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[hits[0]],
            "id": search.ids[hits],
            "score": search.scores[hits],
        }
    )


def _run_search_round(
    queries: DataFrame,
    points: DataFrame,
    offsets: range,
    n_shards: int,
    n_blocks: int,
    k: int,
) -> DataFrame:
    """For each query block, search the shards at the given offsets from its block number, modulo ``n_shards``."""
    offset = F.explode(F.sequence(F.lit(offsets[0]), F.lit(offsets[-1])))
    tiled_queries = queries.withColumn("step", offset).withColumn(
        "shard", F.expr(f"pmod(block + step, {n_shards})")
    )
    tiled_points = points.withColumn("step", offset).withColumn(
        "lowest", F.expr(f"pmod(shard - step, {n_shards})")
    )
    query_blocks = F.explode(F.expr(f"sequence(lowest, {n_blocks - 1}, {n_shards})"))
    tiled_points = tiled_points.filter(F.col("lowest") < n_blocks).withColumn(
        "block", query_blocks
    )
    # Tiles are compute-heavy for their size, so set the partition count explicitly to stop Spark coalescing them.
    n_tasks = min(
        n_blocks * len(offsets),
        8 * queries.sparkSession.sparkContext.defaultParallelism,
    )
    left, right = (
        df.select("shard", "block", "vector", *columns)
        .repartition(n_tasks, "shard", "block")
        .groupBy("shard", "block")
        for df, columns in (
            (tiled_queries, ["query_id", "bar"]),
            (tiled_points, ["id"]),
        )
    )
    output_schema = "query_id bigint, id bigint, score bigint"
    return left.cogroup(right).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k), output_schema
    )


def prune_duplicate_vectors(candidates: DataFrame, k: int) -> DataFrame:
    """Drop (``id``, ``vector``) rows whose duplicate vectors cannot appear in any query's top ``k``.

    For each distinct vector, keep the k smallest ids, plus one in case the query's own id is among them. Identical
    rows are capped at k copies, which is enough to fill the result.
    """
    id_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    eligible = (
        candidates.groupBy("id", "vector")
        .count()
        .withColumn("turn", id_rank)
        .filter(F.col("turn") <= k + 1)
    )
    copies = F.array_repeat("vector", F.least("count", F.lit(k)).cast("int"))
    return eligible.select("id", F.explode(copies).alias("vector"))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, one-based ``rank``, candidate id and ``score`` for each query's top ``k`` candidates.

    Both inputs need integer ids and vectors from ``quantize``. Rows where either is null are ignored. A query never
    matches its own id, ties are broken by the smaller id, and all candidates are returned if there are fewer than k.
    Shorter vectors are zero-padded. Duplicate candidates can appear multiple times, whereas queries are deduplicated
    by id, keeping the smallest vector. Scores saturate at the bigint limits.
    """
    spark = queries.sparkSession
    queries, candidates = (
        df.select(
            F.col(id_column).cast("bigint").alias("id"),
            F.col(vector_column).alias("vector"),
        ).dropna()
        for df in (queries, candidates)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )

    with scratch_folder(spark) as scratch:
        points = materialize(prune_duplicate_vectors(candidates, k), scratch)
        queries = materialize(
            queries.groupBy("id").agg(F.min("vector")).toDF("query_id", "vector"),
            scratch,
        )
        n_shards = max(math.ceil(points.count() / shard_rows), ROUND_GROWTH_FACTOR)
        n_blocks = max(math.ceil(queries.count() / block_rows), 1)
        points = points.withColumn(
            "shard", F.pmod(F.xxhash64("id", "vector"), F.lit(n_shards))
        )
        queries = queries.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))
        )

        top_k, shards_searched = None, 0
        while shards_searched < n_shards:
            offsets = range(
                shards_searched,
                min(max(shards_searched * ROUND_GROWTH_FACTOR, 1), n_shards),
            )
            if top_k is None:
                hits = _run_search_round(
                    queries.withColumn("bar", F.lit(NO_SCORE)),
                    points,
                    offsets,
                    n_shards,
                    n_blocks,
                    k,
                )
            else:
                thresholds = top_k.filter(F.col("rank") == k).select(
                    "query_id", F.col("score").alias("bar")
                )
                hits = _run_search_round(
                    queries.join(thresholds, "query_id", "left"),
                    points,
                    offsets,
                    n_shards,
                    n_blocks,
                    k,
                )
                hits = hits.union(top_k.drop("rank"))
            shards_searched = offsets.stop
            top_k = hits.withColumn("rank", rank).filter(F.col("rank") <= k)
            top_k = materialize(top_k, scratch if shards_searched < n_shards else None)
    return top_k.select("query_id", "rank", F.col("id").alias(id_column), "score")
