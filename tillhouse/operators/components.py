"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize, scratch_folder


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the leader it merges into: whichever of itself and its neighbours has the lowest sort key.

    The first step orders by id, which immediately contracts a star centred on its lowest id. Later steps order by a
    freshly seeded hash, so the id order along a long chain cannot slow convergence.
    """
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")

    def sort_key(name: str) -> Column:
        return F.struct(
            (F.xxhash64(F.lit(step), name) if step else F.lit(0)).alias("turn"),
            F.col(name).alias("id"),
        )

    return adjacency.groupBy("node").agg(
        F.min(F.least(sort_key("node"), sort_key("neighbour")))["id"].alias("leader")
    )


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    mapping = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_next")
    )
    joined = lookup(df, mapping, [column], spread_by=spread_by)
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace edge endpoints with their leaders, dropping self-loops and duplicate edges."""
    contracted = edges.withColumn("_edge", F.xxhash64("a", "b"))
    for endpoint in ("a", "b"):
        contracted = _replace_with_leaders(contracted, endpoint, leaders, "_edge")
    return (
        contracted.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another by an undirected edge (``a``, ``b``).

    The component id is an arbitrary member node. Each step merges nodes into neighbours and shrinks the graph by a
    constant factor on average, so chains of any length converge in a logarithmic number of progressively cheaper steps.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        edges = materialize(edges.filter("a <> b"), scratch)
        merges = []
        while (num_edges := edges.count()) or not merges:
            leaders = materialize(
                _select_leaders(edges, step=len(merges)), scratch, 2 * num_edges
            )
            merges.append((leaders, 2 * num_edges))
            edges = materialize(_contract_edges(edges, leaders), scratch, num_edges)

        # Compose the merges in reverse order so each join is only as large as the graph was at that step.
        components, max_nodes = merges.pop()
        for leaders, step_max_nodes in reversed(merges):
            components = _replace_with_leaders(
                leaders, "leader", materialize(components, scratch, max_nodes), "node"
            )
            max_nodes = step_max_nodes
        return materialize(
            components.withColumnRenamed("leader", "component"), known_bound=max_nodes
        )
