"""The NumPy isolation forest implementation that runs inside a task, on one small sample.

Based on Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008): random splits isolate an outlier in
few steps. Trees are arrays indexed by node, with the root at 1 and node k's children at 2k and
2k + 1, so that a whole level of all trees is built or traversed in one vectorised step.
"""

from dataclasses import dataclass

import numpy as np

LEAF = -1
_POINTS_PER_BATCH = 256


@dataclass(frozen=True)
class Trees:
    """Isolation trees stored as arrays of shape (trees, nodes). Unused nodes have size 0."""

    feature: np.ndarray
    threshold: np.ndarray
    size: np.ndarray

    @classmethod
    def bare(cls, num_trees: int, sample_size: int) -> "Trees":
        """Allocate empty trees with a maximum depth of ceil(log2(sample_size))."""
        shape = (num_trees, 2 << (sample_size - 1).bit_length())
        return cls(
            np.full(shape, LEAF),
            np.full(shape, np.nan),
            np.zeros(shape, dtype=np.int32),
        )

    @property
    def depth(self) -> int:
        """The maximum allowed node depth."""
        return self.size.shape[1].bit_length() - 2

    @classmethod
    def grow(
        cls, points: np.ndarray, samples: np.ndarray, random_draws: np.ndarray
    ) -> "Trees":
        """Grow one tree per row of ``samples``, which holds row indices into ``points``.

        ``random_draws[tree, node]`` holds two uniform values that select the node's split feature
        and threshold.
        """
        trees = cls.bare(*samples.shape)
        num_trees, width = trees.size.shape
        point_idx = samples.ravel()
        node_idx = np.repeat(np.arange(num_trees) * width + 1, samples.shape[1])
        for depth in range(trees.depth + 1):
            order = np.argsort(node_idx, kind="stable")
            point_idx = point_idx[order]
            node_idx = node_idx[order]
            nodes, starts, sizes = np.unique(
                node_idx, return_index=True, return_counts=True
            )
            trees.size.flat[nodes] = sizes
            if depth == trees.depth or not len(nodes):
                break
            values = points[point_idx]
            low = np.minimum.reduceat(values, starts)
            high = np.maximum.reduceat(values, starts)
            feature, threshold = _choose_splits(
                low, high, random_draws[nodes // width, nodes % width]
            )
            trees.feature.flat[nodes], trees.threshold.flat[nodes] = feature, threshold

            is_internal = trees.feature.take(node_idx) != LEAF
            point_idx = point_idx[is_internal]
            node_idx = node_idx[is_internal]
            goes_right = points[
                point_idx, trees.feature.take(node_idx)
            ] > trees.threshold.take(node_idx)
            node_idx = node_idx + node_idx % width + goes_right
        return trees

    def raw_scores(self, points: np.ndarray) -> np.ndarray:
        """Return scores in [-1, 0), lower is more anomalous; NaN if fit on a single point."""
        num_trees, width = self.size.shape
        if self.size[0, 1] < 2:
            return np.full(len(points), np.nan)
        node_depth = np.log2(np.arange(width).clip(1)).astype(int)
        path_length = node_depth + average_path_length(self.size)
        tree_offsets = np.arange(num_trees) * width
        mean_length = np.empty(len(points))
        for start in range(0, len(points), _POINTS_PER_BATCH):
            batch = points[start : start + _POINTS_PER_BATCH]
            node = np.ones((len(batch), num_trees), dtype=np.intp)
            for _ in range(self.depth):
                feature = self.feature.take(tree_offsets + node)
                value = np.take_along_axis(batch, feature, axis=1)
                child = 2 * node + (value > self.threshold.take(tree_offsets + node))
                node = np.where(feature == LEAF, node, child)
            mean_length[start : start + len(batch)] = path_length.take(
                tree_offsets + node
            ).mean(axis=1)
        return -np.exp2(-mean_length / average_path_length(self.size[0, 1]))


def average_path_length(size: np.ndarray) -> np.ndarray:
    """Return the expected number of further splits needed to isolate one of ``size`` points."""
    clamped_size = np.maximum(size, 3)
    estimate = (
        2 * (np.log(clamped_size - 1) + np.euler_gamma)
        - 2 * (clamped_size - 1) / clamped_size
    )
    return np.where(size > 2, estimate, size == 2)


def _choose_splits(
    low: np.ndarray, high: np.ndarray, random_draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Choose a non-constant feature and a threshold in [low, high) for each node.

    A node whose features are all constant becomes a leaf.
    """
    cumulative_varying = np.cumsum(high > low, axis=1)
    num_varying = cumulative_varying[:, -1]
    feature = np.argmax(
        cumulative_varying > (random_draws[:, 0] * num_varying)[:, None], axis=1
    )
    low = low[np.arange(len(low)), feature]
    high = high[np.arange(len(high)), feature]
    threshold = np.minimum(
        low + random_draws[:, 1] * (high - low), np.nextafter(high, low)
    )
    return np.where(num_varying > 0, feature, LEAF), np.where(
        num_varying > 0, threshold, np.nan
    )
