"""Exact nearest-centroid search in a vantage-point tree (Yianilos, SODA 1993).

Each internal node holds one centroid, its vantage point, and splits the remaining centroids into a near and a far
subtree. By the triangle inequality, a vector's distance to the vantage point gives a lower bound on its distance to
every centroid in either subtree.

The search is best-first: each vector has a priority queue of subtrees and expands the one with the smallest lower
bound until that bound exceeds the best distance found. Each step is vectorized across the batch with NumPy. Square
roots are used only to order and prune subtrees; centroids are compared by their exact integer squared distances.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Relative slack subtracted from lower bounds. It far exceeds any rounding error, so rounding never prunes a centroid.
_TOLERANCE = 1e-12

_NO_CHILDREN = (-1, -1)


class NearestResult(NamedTuple):
    """Per-vector search results: nearest centroid index, squared distance and number of distance computations."""

    cluster: np.ndarray
    distance: np.ndarray
    compared: np.ndarray


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


@dataclass(frozen=True)
class VantageTree:
    """A vantage-point tree over integer ``centroids``, stored as arrays with one row per node. Node 0 is the root.

    Attributes:
        members: A leaf's sorted centroid indices, padded by repeating the last, or an internal node's vantage point.
        children: The node indices of the near and far subtrees.
        shells: The minimum and maximum distance from a node's centroids to its parent's vantage point.
    """

    centroids: np.ndarray
    members: np.ndarray
    children: np.ndarray
    shells: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> VantageTree:
        """Build a balanced tree. Each leaf holds about sqrt(n) centroids, which keeps the search queues short."""
        leaf_size = max(math.isqrt(len(centroids)), 2)
        members, children, shells = [], [], []

        def build_subtree(indices: np.ndarray, parent_distances: np.ndarray) -> int:
            node = len(members)
            shells.append((parent_distances.min(), parent_distances.max()))
            children.append(_NO_CHILDREN)
            if len(indices) <= leaf_size:
                members.append(
                    np.pad(np.sort(indices), (0, leaf_size - len(indices)), "edge")
                )
                return node
            # Use the farthest centroid as the vantage point: boundary points give the widest spread of distances.
            vantage = indices[parent_distances.argmax()]
            others = np.delete(indices, parent_distances.argmax())
            members.append(np.full(leaf_size, vantage))
            distances = np.sqrt(_squared_norms(centroids[others] - centroids[vantage]))
            halves = np.array_split(np.argsort(distances, kind="stable"), 2)
            children[node] = tuple(
                build_subtree(others[half], distances[half]) for half in halves
            )
            return node

        build_subtree(
            np.arange(len(centroids)), np.sqrt(_squared_norms(centroids - centroids[0]))
        )
        return cls(centroids, np.array(members), np.array(children), np.array(shells))

    def nearest(self, vectors: np.ndarray) -> NearestResult:
        """Find the nearest centroid for each vector, breaking ties by lowest centroid index."""
        num_vectors = len(vectors)
        num_leaves = (len(self.members) + 1) // 2
        best = NearestResult(
            np.zeros(num_vectors, np.int32),
            np.full(num_vectors, np.iinfo(np.int64).max),
            np.zeros(num_vectors, np.int64),
        )
        queue = np.zeros((num_vectors, num_leaves), np.int32)
        bounds = np.full((num_vectors, num_leaves), np.inf)
        bounds[:, 0] = 0
        active_rows = np.arange(num_vectors)
        next_free_slot = np.ones(num_vectors, np.int64)
        while len(active_rows):
            slots = bounds[active_rows].argmin(axis=1)
            min_bounds = bounds[active_rows, slots]
            # The radius is inclusive: a subtree at exactly that distance may hold a tie with a lower index.
            in_radius = min_bounds <= np.sqrt(best.distance[active_rows])
            active_rows = active_rows[in_radius]
            slots = slots[in_radius]
            min_bounds = min_bounds[in_radius]
            nodes = queue[active_rows, slots]
            bounds[active_rows, slots] = np.inf

            is_internal = self.children[nodes, 0] >= 0
            self._offer(
                best,
                vectors,
                active_rows[~is_internal],
                self.members[nodes[~is_internal]],
            )
            rows = active_rows[is_internal]
            nodes = nodes[is_internal]
            distances = np.sqrt(
                self._offer(best, vectors, rows, self.members[nodes, :1])
            )
            for child, slot in zip(
                self.children[nodes].T, (slots[is_internal], next_free_slot[rows])
            ):
                near, far = self.shells[child].T
                child_bounds = np.maximum(
                    near - distances, distances - far
                ) - _TOLERANCE * (distances + far)
                queue[rows, slot], bounds[rows, slot] = child, np.maximum(
                    child_bounds, min_bounds[is_internal]
                )
            next_free_slot[rows] += 1
        return best

    def _offer(
        self,
        best: NearestResult,
        vectors: np.ndarray,
        rows: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Update ``best`` in place from each row's candidates and return each row's minimum squared distance."""
        distances = _squared_norms(self.centroids[candidates] - vectors[rows, None])
        closest = np.arange(len(rows)), distances.argmin(axis=1)
        cluster = candidates[closest]
        distance = distances[closest]
        best_distance = best.distance[rows]
        is_better = (distance < best_distance) | (
            (distance == best_distance) & (cluster < best.cluster[rows])
        )
        best.cluster[rows[is_better]], best.distance[rows[is_better]] = (
            cluster[is_better],
            distance[is_better],
        )
        best.compared[rows] += candidates.shape[1]
        return distance
