"""A k-d tree for spatial partitioning and for nearest-neighbour search within a task."""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value with task closures so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEARCH_LEAF_SIZE = 128
_QUERY_BATCH_SIZE = 2048


class KDTree:
    """A median-split k-d tree whose splits leave at least ``min_points`` points in every leaf."""

    def __init__(self, points: np.ndarray, min_points: int):
        self.cuts: dict[int, tuple[int, float, int]] = {}
        stack, next_node = [(0, points)], 1
        while stack:
            node, node_points = stack.pop()
            split = _find_best_split(node_points, min_points)
            if split:
                axis, threshold = split
                self.cuts[node] = (axis, threshold, next_node)
                is_left = node_points[:, axis] <= threshold
                stack += [
                    (next_node, node_points[is_left]),
                    (next_node + 1, node_points[~is_left]),
                ]
                next_node += 2

    def touched(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf, indices of overlapping query balls); radius 0 matches the containing leaf."""
        stack = [(0, np.arange(len(centres)))]
        while stack:
            node, indices = stack.pop()
            if not indices.size:
                continue
            if node not in self.cuts:
                yield node, indices
                continue
            axis, threshold, left_child = self.cuts[node]
            offset = centres[indices, axis] - threshold
            padded_radii = radii[indices] * (1 + 1e-9)
            stack.append((left_child, indices[offset <= padded_radii]))
            stack.append((left_child + 1, indices[offset > -padded_radii]))


def knn_search(
    points: np.ndarray, ids: np.ndarray, queries: np.ndarray, radii: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and ids of each query's ``k`` nearest points within its radius.

    Ties are broken by the smaller id. Unfilled slots have an infinite distance.
    """
    tree = KDTree(points, max(_SEARCH_LEAF_SIZE, k))
    indices_by_leaf = dict(tree.touched(points, np.zeros(len(points))))
    distances = np.full((len(queries), k), np.inf)
    neighbour_ids = np.zeros((len(queries), k), dtype=ids.dtype)

    def search_leaf(leaf: int, query_indices: np.ndarray) -> None:
        point_indices = indices_by_leaf[leaf]
        for batch in np.split(
            query_indices,
            range(_QUERY_BATCH_SIZE, len(query_indices), _QUERY_BATCH_SIZE),
        ):
            candidate_dists = np.linalg.norm(
                queries[batch, None] - points[point_indices], axis=2
            )
            candidate_ids = np.hstack(
                [
                    neighbour_ids[batch],
                    np.broadcast_to(ids[point_indices], candidate_dists.shape),
                ]
            )
            candidate_dists = np.hstack([distances[batch], candidate_dists])
            top_k = np.lexsort((candidate_ids, candidate_dists))[:, :k]
            distances[batch] = np.take_along_axis(candidate_dists, top_k, axis=1)
            neighbour_ids[batch] = np.take_along_axis(candidate_ids, top_k, axis=1)

    containing_leaf = np.zeros(len(queries), dtype=int)
    for leaf, query_indices in tree.touched(queries, np.zeros(len(queries))):
        containing_leaf[query_indices] = leaf
        search_leaf(leaf, query_indices)
    for leaf, query_indices in tree.touched(
        queries, np.minimum(radii, distances[:, -1])
    ):
        search_leaf(leaf, query_indices[containing_leaf[query_indices] != leaf])
    return np.where(distances <= radii[:, None], distances, np.inf), neighbour_ids


def _find_best_split(points: np.ndarray, min_points: int) -> tuple[int, float] | None:
    """Find a median split on the highest-variance axis that leaves enough points on both sides."""
    if len(points) < 2 * min_points:
        return None
    for axis in np.argsort(-points.std(axis=0)):
        median = np.median(points[:, axis])
        for threshold in (median, np.nextafter(median, -np.inf)):
            if (
                min_points
                <= np.sum(points[:, axis] <= threshold)
                <= len(points) - min_points
            ):
                return int(axis), float(threshold)
    return None
