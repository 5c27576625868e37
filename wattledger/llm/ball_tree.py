"""Per-shard ball tree for maximum inner product search (Ram and Gray, 2012)."""

import heapq
from dataclasses import dataclass

import numpy as np

# Bounds are widened by this fraction of the vector norm so that rounding error never prunes a true result.
_ROUNDING_TOLERANCE = 1e-12

_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Ball:
    """A tree node: the bounding sphere of a slice of the vectors, with two children unless it is a leaf."""

    rows: slice
    centre: np.ndarray
    radius: float
    halves: tuple["Ball", ...]

    def bound(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any vector in the sphere."""
        return queries @ self.centre + norms * self.radius


class TopKMatches:
    """The running top ``k`` matches per query, best first, and the minimum score needed to qualify (``floors``)."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), -np.inf)
        self.ids = np.full((len(min_scores), k), _NO_ID)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge a ``query_indices`` by ``ids`` score matrix into the top ``k``. Ties go to the smaller id."""
        kth_scores = self.scores[query_indices, -1:]
        kth_ids = self.ids[query_indices, -1:]
        is_better = (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))
        rows, columns = np.nonzero(
            is_better & (scores >= self.floors[query_indices, None])
        )
        updated = np.unique(query_indices[rows])
        k = self.scores.shape[1]
        all_queries = np.concatenate([np.repeat(updated, k), query_indices[rows]])
        all_scores = np.concatenate(
            [self.scores[updated].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[updated].ravel(), ids[columns]])
        order = np.lexsort((all_ids, -all_scores, all_queries))
        top_indices = order[
            np.searchsorted(all_queries[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )
        self.floors[updated] = np.maximum(
            self.floors[updated], self.scores[updated, -1]
        )


class BallTree:
    """A binary tree of bounding spheres, each split at the median along the axis between two distant vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> None:
        self._ids = ids.copy()
        self._vectors = vectors.copy()
        self._leaf_size = leaf_size
        self._root = self._enclose(slice(0, len(ids)))
        self.scored_pairs = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> TopKMatches:
        """Return each query's top ``k`` vectors that meet its minimum score, excluding its own id.

        Each query first descends to its most promising leaf for an initial pruning threshold. All queries
        then share a best-first traversal: the node with the highest upper bound is visited next, and a query
        prunes a subtree as soon as its bound there falls below its current ``k``-th score.
        """
        norms = np.linalg.norm(queries, axis=1)
        query_indices = np.arange(len(queries))
        top_k = TopKMatches(min_scores, k)

        def score_leaf(leaf: Ball, active: np.ndarray) -> np.ndarray:
            scores = queries[active] @ self._vectors[leaf.rows].T
            scores[query_ids[active, None] == self._ids[leaf.rows]] = -np.inf
            self.scored_pairs += scores.size
            return scores

        def seed_min_scores(node: Ball, active: np.ndarray) -> None:
            if node.halves:
                choices = np.argmax(
                    [
                        child.bound(queries[active], norms[active])
                        for child in node.halves
                    ],
                    axis=0,
                )
                for choice in np.unique(choices):
                    seed_min_scores(node.halves[choice], active[choices == choice])
            elif node.rows.stop - node.rows.start >= k:
                kth_scores = np.partition(score_leaf(node, active), -k, axis=1)[:, -k]
                tolerance = (
                    _ROUNDING_TOLERANCE
                    * norms[active]
                    * (np.linalg.norm(node.centre) + node.radius)
                )
                top_k.floors[active] = np.maximum(
                    top_k.floors[active], kth_scores - tolerance
                )

        seed_min_scores(self._root, query_indices)
        frontier = [
            (0.0, 0, self._root, query_indices, self._root.bound(queries, norms))
        ]
        while frontier:
            _, _, node, active, bounds = heapq.heappop(frontier)
            active = active[bounds >= top_k.floors[active]]
            if len(active) and not node.halves:
                top_k.offer(active, score_leaf(node, active), self._ids[node.rows])
            elif len(active):
                for child in node.halves:
                    bounds = child.bound(queries[active], norms[active])
                    heapq.heappush(
                        frontier,
                        (-bounds.max(), child.rows.start, child, active, bounds),
                    )
        return top_k

    def _enclose(self, rows: slice) -> Ball:
        vectors = self._vectors[rows]
        ids = self._ids[rows]
        centre = vectors.mean(axis=0)
        distances = np.linalg.norm(vectors - centre, axis=1)
        radius = distances.max() + _ROUNDING_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(ids) <= self._leaf_size:
            return Ball(rows, centre, radius, ())
        pivot_a = vectors[distances.argmax()]
        pivot_b = vectors[np.linalg.norm(vectors - pivot_a, axis=1).argmax()]
        order = np.lexsort((ids, vectors @ (pivot_a - pivot_b)))
        vectors[:], ids[:] = vectors[order], ids[order]
        middle = (rows.start + rows.stop) // 2
        children = self._enclose(slice(rows.start, middle)), self._enclose(
            slice(middle, rows.stop)
        )
        return Ball(rows, centre, radius, children)
