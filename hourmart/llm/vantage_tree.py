"""A vantage-point tree (Yianilos, 1993) for batched nearest-neighbour search over unit vectors.

Chord distance between unit vectors is a metric that gives the same ranking as cosine similarity.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hourmart.llm.vectors import Vectors

VANTAGE_CANDIDATES = 5
# Allowance for floating-point error in a chord distance, or in a cosine from a matrix product.
ROUNDING_TOLERANCE = 1e-6


class Neighbours(NamedTuple):
    """Search results per query, nearest first. Missing neighbours have a score of -inf."""

    ids: np.ndarray
    scores: np.ndarray
    comparisons: int


class _Node:
    """A leaf holding `rows`, or a split of them at their median distance from a vantage point."""

    def __init__(
        self,
        units: np.ndarray,
        rows: np.ndarray,
        leaf_size: int,
        rng: np.random.Generator,
    ):
        self.rows = rows
        self.is_leaf = len(rows) <= leaf_size
        if self.is_leaf:
            return
        candidates = units[rng.choice(rows, VANTAGE_CANDIDATES)]
        distances = _chord_distance(candidates @ units[rows].T)
        best_idx = np.argmax(distances.var(axis=1))
        order = np.argsort(distances[best_idx], kind="stable")
        mid = len(rows) // 2
        self.vantage = candidates[best_idx]
        self.radius = distances[best_idx, order[mid]]
        self.inside = _Node(units, rows[order[:mid]], leaf_size, rng)
        self.outside = _Node(units, rows[order[mid:]], leaf_size, rng)

    def leaves(
        self, queries: np.ndarray, active: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's rows with the indices of the queries whose radius may overlap it.

        The caller may shrink `radii` in place during iteration.
        """
        if not len(active):
            return
        if self.is_leaf:
            yield self.rows, active
            return
        margin = _chord_distance(queries[active] @ self.vantage) - self.radius
        yield from self.inside.leaves(queries, active[margin <= radii[active]], radii)
        yield from self.outside.leaves(queries, active[-margin < radii[active]], radii)


class VantagePointTree:
    def __init__(self, ids: np.ndarray, vectors: Vectors, leaf_size: int):
        self._ids, self._vectors = ids, vectors
        self._root = _Node(
            vectors.units, np.arange(len(ids)), leaf_size, np.random.default_rng(0)
        )

    def search(self, queries: Vectors, k: int, relaxation: float) -> Neighbours:
        """Return each query's top `k` neighbours by cosine similarity, breaking ties by smaller id.

        A branch is pruned if the triangle inequality puts it beyond the current k-th distance
        divided by `relaxation`. At 1 the search is exact; above 1, the k-th neighbour returned is
        at most `relaxation` times as far as the true one.
        """
        indices = np.arange(len(queries.units))
        ids = np.zeros((len(indices), k), np.int64)
        scores = np.full((len(indices), k), -np.inf)
        radii = np.full(len(indices), np.inf)
        comparisons = 0
        # The first pass visits only each query's own leaf, to get an initial search radius.
        for pass_radii in np.zeros(len(indices)), radii:
            for rows, active in self._root.leaves(queries.units, indices, pass_radii):
                self._improve(ids, scores, queries, active, rows)
                radii[active] = (
                    _chord_distance(scores[active, -1]) / relaxation
                    + ROUNDING_TOLERANCE
                )
                comparisons += len(active) * len(rows)
        return Neighbours(ids, scores, comparisons)

    def _improve(
        self,
        ids: np.ndarray,
        scores: np.ndarray,
        queries: Vectors,
        active: np.ndarray,
        rows: np.ndarray,
    ) -> None:
        """Merge a leaf's `rows` into the top-k `ids` and `scores` of `active` queries, in place."""
        k = scores.shape[1]
        approx_scores = queries.units[active] @ self._vectors.units[rows].T
        can_improve = (
            approx_scores.max(axis=1) >= scores[active, -1] - ROUNDING_TOLERANCE
        )
        active = active[can_improve]
        approx_scores = approx_scores[can_improve]
        threshold = scores[active, -1:]
        if len(rows) > k:
            threshold = np.maximum(
                threshold, np.partition(approx_scores, -k, axis=1)[:, -k, None]
            )
        query, row = np.nonzero(approx_scores >= threshold - ROUNDING_TOLERANCE)
        in_top_k = (ids[active[query]] == self._ids[rows[row], None]) & (
            scores[active[query]] > -2
        )
        query = query[~in_top_k.any(axis=1)]
        row = row[~in_top_k.any(axis=1)]

        exact_scores = np.full(approx_scores.shape, -np.inf)
        exact_scores[query, row] = queries.cosines(
            active[query], self._vectors, rows[row]
        )
        all_scores = np.hstack([scores[active], exact_scores])
        all_ids = np.hstack(
            [ids[active], np.broadcast_to(self._ids[rows], approx_scores.shape)]
        )
        top_k = np.lexsort((all_ids, -all_scores))[:, :k]
        ids[active] = np.take_along_axis(all_ids, top_k, axis=1)
        scores[active] = np.take_along_axis(all_scores, top_k, axis=1)


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
