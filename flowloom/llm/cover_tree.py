"""Dual-tree maximum inner product search between one block of queries and one block of data.

Both blocks are indexed by cover trees. For nodes with centres q and r and covering radii a and b, no pair of
their points scores above <q, r> + a|r| + b|q| + ab (Curtin and Ram, 2014). A pair of nodes is pruned when
this upper bound is below the lowest k-th best score among the queries in its query node.
"""

from __future__ import annotations

import numpy as np

from flowloom.llm.arrays import chunk_bounds, expand_run_indices

COVER_BASE = 1.3
LEAF_SIZE = 128

# Score groups of queries against batches of leaves, so that inner products become matrix multiplications.
QUERY_GROUP_SIZE = 256
SCAN_POINTS = 2048

# Pad every radius by this fraction of the largest norm, so that rounding errors never prune a true result.
ROUNDING_TOLERANCE = 1e-6

NO_ID = np.iinfo(np.int64).max


def greedy_cover(
    points: np.ndarray,
    origin: np.ndarray,
    radius: float = 0.0,
    max_centres: float = np.inf,
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Select centres by farthest-first traversal, starting from the centre ``origin``.

    Stops once every point is within ``radius`` of a centre or ``max_centres`` is reached. Returns the indices
    of the added centres and, for every point, the index of its nearest centre and the squared distance to it.
    """
    centred = points - origin
    sq_norms = np.einsum("ij,ij->i", centred, centred)
    new_centres = []
    nearest = np.zeros(len(points), int)
    min_sq_dists = sq_norms.copy()
    while (
        min_sq_dists[farthest := min_sq_dists.argmax()] > radius**2
        and len(new_centres) + 1 < max_centres
    ):
        new_centres.append(farthest)
        sq_dists = np.maximum(
            0, sq_norms + sq_norms[farthest] - 2 * (centred @ centred[farthest])
        )
        is_closer = sq_dists < min_sq_dists
        nearest[is_closer], min_sq_dists[is_closer] = (
            len(new_centres),
            sq_dists[is_closer],
        )
    return new_centres, nearest, min_sq_dists


class CoverTree:
    """Array-backed cover tree with the root at index 0. A node holds the rows ``order[start : start + size]``.

    The children of a node with radius r cover it with radius r / `COVER_BASE`, and their centres are farther
    apart than that. The first child shares its parent's centre.
    """

    def __init__(self, points: np.ndarray, leaf_points: int = LEAF_SIZE):
        self.order = np.arange(len(points))
        nodes = [(0, 0, len(points), np.linalg.norm(points - points[0], axis=1).max())]
        child_offsets = []
        for centre, start, size, radius in nodes:
            child_offsets.append(len(nodes))
            if size > leaf_points and radius > 0:
                nodes += self._split(points, centre, start, size, radius / COVER_BASE)
        centres, self.start, self.size, radii = map(np.array, zip(*nodes))
        self.first_child = np.array(child_offsets)
        self.n_children = np.diff(self.first_child, append=len(nodes))
        self.centre = points[centres]
        self.norm = np.linalg.norm(self.centre, axis=1)
        self.radius = radii + ROUNDING_TOLERANCE * (self.norm[0] + radii[0])

    def children(self, nodes: np.ndarray) -> np.ndarray:
        parent_indices, offsets = expand_run_indices(self.n_children[nodes])
        return self.first_child[nodes][parent_indices] + offsets

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        node_indices, offsets = expand_run_indices(self.size[nodes])
        return self.order[self.start[nodes][node_indices] + offsets]

    def _split(
        self,
        points: np.ndarray,
        centre: int,
        start: int,
        size: int,
        child_radius: float,
    ) -> list[tuple]:
        """Partition a node's rows into child nodes and sort the rows by child."""
        rows = self.order[start : start + size].copy()
        new_centres, nearest, sq_dists = greedy_cover(
            points[rows], points[centre], child_radius
        )
        centres = [centre, *rows[new_centres]]
        by_child = np.argsort(nearest, kind="stable")
        self.order[start : start + size] = rows[by_child]
        sizes = np.bincount(nearest)
        starts = np.cumsum(sizes) - sizes
        return list(
            zip(
                centres,
                start + starts,
                sizes,
                np.sqrt(np.maximum.reduceat(sq_dists[by_child], starts)),
            )
        )


class DualTreeSearch:
    """Finds the top ``k`` ``scores`` and their ``ids`` for each query, best first, with ties to the smaller id.

    A query never matches its own id. Its entry in ``floors`` is the minimum score to search for, and is also
    the score of any unfilled result slots.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        data_ids: np.ndarray,
        data: np.ndarray,
        k: int,
        leaf_points: int = LEAF_SIZE,
        floors: np.ndarray | float = -np.inf,
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._query_tree = CoverTree(queries, leaf_points)
        self._data_ids = data_ids
        self._data = data
        self._data_tree = CoverTree(data, leaf_points)
        self.scores = np.full((len(queries), k), np.reshape(floors, (-1, 1)))
        self.ids = np.full((len(queries), k), NO_ID)
        self.n_scored = 0
        root = np.zeros(1, int)
        stack = [(root, root)]
        while stack:
            stack += self._visit(*stack.pop())

    def _visit(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Search ``data_nodes`` for the leaf query nodes, and return the pairs to visit below the internal ones."""
        tree = self._query_tree
        leaves = query_nodes[tree.n_children[query_nodes] == 0]
        for start, length in chunk_bounds(tree.size[leaves], QUERY_GROUP_SIZE):
            self._search(leaves[start : start + length], data_nodes)
        internal = query_nodes[tree.n_children[query_nodes] > 0].reshape(-1, 1)
        return [
            (
                tree.children(node),
                self._descend(self._prune(node, data_nodes), tree.radius[node]),
            )
            for node in internal
        ]

    def _search(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> None:
        """Expand or scan data nodes best-first, pruning the remaining nodes as the scores improve."""
        tree = self._data_tree
        query_rows = self._query_tree.rows(query_nodes)
        point_budget = self.scores.shape[1]
        while len(data_nodes := self._prune(query_nodes, data_nodes)):
            _, length = next(chunk_bounds(tree.size[data_nodes], point_budget))
            best_nodes = data_nodes[:length]
            data_nodes = data_nodes[length:]
            data_rows = tree.rows(best_nodes[tree.n_children[best_nodes] == 0])
            for start in range(0, len(data_rows), SCAN_POINTS):
                self._score(query_rows, data_rows[start : start + SCAN_POINTS])
            data_nodes = np.concatenate([tree.children(best_nodes), data_nodes])
            point_budget += 3 * len(data_rows)

    def _descend(self, data_nodes: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Replace the internal data nodes whose radius exceeds ``radius`` with their children."""
        tree = self._data_tree
        should_expand = (tree.radius[data_nodes] > radius) & (
            tree.n_children[data_nodes] > 0
        )
        return np.concatenate(
            [data_nodes[~should_expand], tree.children(data_nodes[should_expand])]
        )

    def _prune(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> np.ndarray:
        """Return the data nodes that may improve the results of ``query_nodes``, highest centre score first."""
        query_tree = self._query_tree
        data_tree = self._data_tree
        sizes = query_tree.size[query_nodes]
        thresholds = np.minimum.reduceat(
            self.scores[query_tree.rows(query_nodes), -1], np.cumsum(sizes) - sizes
        )
        centre_scores = query_tree.centre[query_nodes] @ data_tree.centre[data_nodes].T
        bounds = centre_scores + np.outer(
            query_tree.radius[query_nodes],
            data_tree.norm[data_nodes] + data_tree.radius[data_nodes],
        )
        bounds += np.outer(query_tree.norm[query_nodes], data_tree.radius[data_nodes])
        is_candidate = (bounds >= thresholds[:, None]).any(axis=0)
        return data_nodes[is_candidate][
            np.argsort(-centre_scores.max(axis=0)[is_candidate])
        ]

    def _score(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        k = self.scores.shape[1]
        new_scores = self._queries[query_rows] @ self._data[data_rows].T
        new_scores[self._query_ids[query_rows, None] == self._data_ids[data_rows]] = (
            -np.inf
        )
        self.n_scored += new_scores.size
        query_indices, data_indices = np.nonzero(
            new_scores >= self.scores[query_rows, -1:]
        )
        scores = np.concatenate(
            [self.scores[query_rows].ravel(), new_scores[query_indices, data_indices]]
        )
        ids = np.concatenate(
            [self.ids[query_rows].ravel(), self._data_ids[data_rows[data_indices]]]
        )
        query_indices = np.concatenate(
            [np.repeat(np.arange(len(query_rows)), k), query_indices]
        )
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], np.arange(len(query_rows)))[:, None]
            + np.arange(k)
        ]
        self.scores[query_rows], self.ids[query_rows] = scores[top_k], ids[top_k]
