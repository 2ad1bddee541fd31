"""A random forest for two classes (Breiman, 2001), held in arrays so that tasks can apply it."""

from dataclasses import dataclass

import numpy as np

# A leaf leads to itself on both sides, and ``share`` is the fraction of its rows with label 1.
_NODE_DTYPE = np.dtype(
    [("feature", "i4"), ("limit", "f8"), ("low", "i4"), ("high", "i4"), ("share", "f8")]
)


@dataclass(frozen=True)
class RandomForest:
    """The nodes of all trees, and where each tree begins."""

    nodes: np.ndarray
    roots: np.ndarray
    depth: int

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """For each row, the mean share of label 1 in the leaves that it reaches."""
        at = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.nodes[at]
            values = np.take_along_axis(features, nodes["feature"], axis=1)
            at = np.where(values <= nodes["limit"], nodes["low"], nodes["high"])
        return self.nodes["share"][at].mean(axis=1)


def fit_random_forest(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 32,
    depth: int = 14,
    seed: int = 0,
) -> RandomForest:
    """Grow each tree on a bootstrap sample, trying a random third of the features at each split."""
    random, nodes = np.random.default_rng(seed), []
    count, width = features.shape

    def grow(rows: np.ndarray, levels: int) -> int:
        at, share = len(nodes), labels[rows].mean()
        nodes.append((0, 0.0, at, at, share))
        if levels and 0 < share < 1:
            tried = random.permutation(width)[: -(-width // 3)]
            if split := _find_best_split(features[np.ix_(rows, tried)], labels[rows]):
                feature, limit = tried[split[0]], split[1]
                is_low = features[rows, feature] <= limit
                low = grow(rows[is_low], levels - 1)
                high = grow(rows[~is_low], levels - 1)
                nodes[at] = (feature, limit, low, high, share)
        return at

    roots = [grow(random.integers(count, size=count), depth) for _ in range(trees)]
    return RandomForest(np.array(nodes, _NODE_DTYPE), np.array(roots), depth)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray
) -> tuple[int, float] | None:
    """The column and limit that leave the least Gini impurity; None if all rows are alike."""
    order = np.argsort(values, axis=0)
    values = np.take_along_axis(values, order, axis=0)
    low_rows = np.arange(1, len(labels))[:, None]
    low_ones = np.cumsum(labels[order], axis=0)[:-1]
    purity = low_ones**2 / low_rows + (labels.sum() - low_ones) ** 2 / (
        len(labels) - low_rows
    )
    limits = (values[:-1] + values[1:]) / 2
    purity[limits >= values[1:]] = -1
    row, column = np.unravel_index(purity.argmax(), purity.shape)
    return (column, limits[row, column]) if purity[row, column] >= 0 else None
