"""Random-projection trees over unit vectors, searched through one shared priority queue."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ProjectionForest:
    """A forest of complete binary trees. A hyperplane splits node n (1-based) into 2n and 2n + 1.

    Leaf ids are global, numbered consecutively across the trees.
    """

    normals: np.ndarray
    offsets: np.ndarray

    @property
    def trees(self) -> int:
        """The number of trees."""
        return self.offsets.shape[0]

    @property
    def width(self) -> int:
        """The number of leaves in each tree."""
        return self.offsets.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        leaves = np.empty((len(vectors), self.trees), np.int64)
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            nodes = np.ones(len(vectors), np.int64)
            for _ in range(self.width.bit_length() - 1):
                projections = np.einsum("ij,ij->i", vectors, normals[nodes])
                nodes = 2 * nodes + (projections > offsets[nodes])
            leaves[:, tree] = (tree - 1) * self.width + nodes
        return leaves

    def nearest_leaves(self, vector: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order.

        Each unexplored branch is queued with a cost equal to the sum of squared distances to the
        hyperplanes that must be crossed to reach it.
        """
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        width = self.width
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < width:
                margin = float(
                    self.normals[tree, node] @ vector - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * width + node


def build_projection_forest(
    sample: np.ndarray, trees: int, depth: int, seed: int = 0
) -> ProjectionForest:
    """Build a forest, splitting each node at the median along a line through two random members."""
    rng = np.random.default_rng(seed)
    width = 1 << depth
    normals = np.zeros((trees, width, sample.shape[1]), np.float32)
    offsets = np.zeros((trees, width))
    for tree in range(trees):
        node_rows = {1: np.arange(len(sample))}
        for node in range(1, width):
            rows = node_rows.pop(node)
            point_a, point_b = sample[rng.choice(rows, 2, replace=False)]
            # Add jitter so the direction is non-zero even if the two vectors are identical.
            direction = point_a - point_b + rng.normal(0, 1e-9, len(point_a))
            normals[tree, node] = direction / np.linalg.norm(direction)
            projections = sample[rows] @ normals[tree, node]
            offsets[tree, node] = np.median(projections)
            node_rows[2 * node], node_rows[2 * node + 1] = np.array_split(
                rows[np.argsort(projections)], 2
            )
    return ProjectionForest(normals, offsets)
