"""Exact maximum inner product search in one shard, by branch and bound on a ball tree (Ram and Gray, KDD 2012)."""

from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min + 1
LEAF_ROWS = 256

# Relative tolerance added to the floating-point bounds, so that rounding errors never prune a valid result.
_TOLERANCE = 1e-9


class Ball(NamedTuple):
    """A ball tree node. All points indexed by ``rows`` lie within ``radius`` of ``centre``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    halves: tuple["Ball", ...]


def build_tree(
    points: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS
) -> Ball:
    """Build a ball tree by splitting at the median along the axis between two distant pivots, down to leaf size."""
    node_points = points[rows].astype(np.float64)
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    radius = distances.max() + _TOLERANCE * (distances.max() + np.linalg.norm(centre))
    if len(rows) <= leaf_rows:
        return Ball(centre, radius, rows, ())
    left_pivot = node_points[distances.argmax()]
    right_pivot = node_points[np.linalg.norm(node_points - left_pivot, axis=1).argmax()]
    halves = np.array_split(
        rows[np.argsort(node_points @ (right_pivot - left_pivot))], 2
    )
    del node_points
    return Ball(
        centre,
        radius,
        rows,
        tuple(build_tree(points, half, leaf_rows) for half in halves),
    )


class Search:
    """Top-``k`` inner product search for a batch of queries. Queries and points are integer vectors.

    ``bars`` holds each query's pruning threshold, the minimum score a candidate must reach. Thresholds start at the
    kth best scores known from other shards and rise during the search. A point with the query's own id is excluded,
    and ties are broken by the smaller id.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.bars = thresholds.copy()
        self.k = k
        self.directions = queries.astype(np.float64)
        self.norms = np.linalg.norm(self.directions, axis=1)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.products = 0

    def run(
        self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> "Search":
        tree = build_tree(points, np.arange(len(points)), leaf_rows)
        # Use the fastest dtype that keeps the scores exact: float64, then int64, then Python integers.
        max_score = self.norms.max() * (np.linalg.norm(tree.centre) + tree.radius)
        exact_dtype = (
            np.float64
            if max_score < 2**52
            else np.int64 if max_score < 2**62 else object
        )
        queries, points = self.queries.astype(exact_dtype), points.astype(exact_dtype)

        def visit(node: Ball, query_idx: np.ndarray, bounds: np.ndarray) -> None:
            query_idx = query_idx[bounds >= self.bars[query_idx]]
            if not len(query_idx):
                return
            if not node.halves:
                scores = queries[query_idx] @ points[node.rows].T
                self._offer(
                    query_idx,
                    ids[node.rows],
                    scores.clip(NO_SCORE + 1, -NO_SCORE).astype(np.int64),
                )
                return
            # Each query visits the child with the higher bound first, which may raise its threshold enough to
            # prune the other child.
            left, right = node.halves
            left_bounds = self._bounds(left, query_idx)
            right_bounds = self._bounds(right, query_idx)
            left_first = left_bounds >= right_bounds
            visit(left, query_idx[left_first], left_bounds[left_first])
            visit(right, query_idx, right_bounds)
            visit(left, query_idx[~left_first], left_bounds[~left_first])

        all_query_idx = np.arange(len(queries))
        visit(tree, all_query_idx, self._bounds(tree, all_query_idx))
        return self

    def _bounds(self, node: Ball, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the score of any point in the node, by the Cauchy-Schwarz inequality."""
        return (
            self.directions[query_idx] @ node.centre
            + self.norms[query_idx] * node.radius
        ).clip(NO_SCORE + 1)

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self.products += scores.size
        scores[self.query_ids[query_idx, None] == ids] = NO_SCORE
        has_candidate = scores.max(axis=1) >= self.bars[query_idx]
        query_idx = query_idx[has_candidate]
        scores = scores[has_candidate]
        rows, columns = np.nonzero(scores >= self.bars[query_idx, None])
        all_rows = np.concatenate([np.repeat(np.arange(len(query_idx)), self.k), rows])
        all_scores = np.concatenate(
            [self.scores[query_idx].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[query_idx].ravel(), ids[columns]])
        order = np.lexsort((all_ids, -all_scores, all_rows))
        top_k = order[
            np.searchsorted(all_rows[order], np.arange(len(query_idx)))[:, None]
            + np.arange(self.k)
        ]
        self.scores[query_idx], self.ids[query_idx] = all_scores[top_k], all_ids[top_k]
        self.bars[query_idx] = np.maximum(
            self.bars[query_idx], self.scores[query_idx, -1]
        )
