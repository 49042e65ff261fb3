"""Gradient-boosted decision trees for tables of small numbers, in numpy.

Trees grow level by level from sums over the examples. The sums are whole numbers, so they can come from many
tasks: however the examples are dealt out, the same trees result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Most bins of a feature's values.
BINS = 33
#: Gradients are counted in parts of this size, which a double adds up exactly.
PARTS = 1 << 24


def cut_points(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Thresholds between a feature's bins, at equal shares of the examples: ascending values and how often each occurs."""
    places, ends = np.linspace(0, counts.sum() - 1, BINS)[:-1], np.cumsum(counts)
    low, high = (values[np.searchsorted(ends, near(places), "right")] for near in (np.floor, np.ceil))
    return np.unique(low + (high - low) * (places % 1))


def in_bins(rows: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """The number of each value's bin, for rows[example, feature]."""
    return np.stack([np.searchsorted(c, column, "right") for c, column in zip(cuts, rows.T)], axis=1).astype(np.uint8)


@dataclass
class BoostedTrees:
    """Binary classifier: a sum of shallow trees on the logit scale."""

    rounds: int = 40
    depth: int = 3
    rate: float = 0.3
    smooth: float = 1.0
    base: float = 0.0
    #: Feature and threshold of each inner node in heap order, and the leaves' values.
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    #: (feature, threshold) of the nodes so far of the tree that grows.
    nodes: list[tuple[int, int]] = field(default_factory=list)

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit rows[example, feature] to labels 0 and 1 by second-order boosting of the logistic loss."""
        self.begin(labels.sum(), len(labels))
        if not len(rows):
            return self
        cuts = [cut_points(*np.unique(column, return_counts=True)) for column in rows.T]
        binned, at, size = np.unique(in_bins(rows, cuts), axis=0, return_inverse=True, return_counts=True)
        right = np.bincount(at, labels)
        for _ in range(self.rounds * self.depth):
            self.grow(self.sums(binned, right, size))
        return self.with_cuts(cuts)

    def begin(self, right: float, size: float) -> None:
        """Start from the share of examples with label 1."""
        mean = np.clip(right / size if size else 0.5, 1e-3, 1 - 1e-3)
        self.base, self.trees, self.nodes = float(np.log(mean / (1 - mean))), [], []

    def sums(self, binned: np.ndarray, right: np.ndarray, size: np.ndarray) -> np.ndarray:
        """[node, feature, bin, gradient or weight] of examples for the level that grows next.

        Each row of bins stands for `size` equal examples, of which `right` have label 1.
        """
        chance = self.predict(binned)
        gradient = np.rint(chance * PARTS) * size - right * PARTS
        weight = np.rint(chance * (1 - chance) * PARTS) * size
        feature, threshold = np.array(self.nodes or [(0, 0)]).T
        node = np.zeros(len(binned), np.int64)
        level = (len(self.nodes) + 1).bit_length() - 1
        for _ in range(level):
            node = 2 * node + 1 + (binned[np.arange(len(binned)), feature[node]] >= threshold[node])
        first = (node - len(self.nodes)) * BINS
        parts = [[np.bincount(first + column, part, BINS << level) for part in (gradient, weight)] for column in binned.T]
        return np.array(parts).astype(np.int64).reshape(binned.shape[1], 2, 1 << level, BINS).transpose(2, 0, 3, 1)

    def grow(self, sums: np.ndarray) -> None:
        """Split each node of a level where the loss falls most; below the last level stand the leaves' values."""
        left = np.cumsum(sums, axis=2)
        whole = left[:, :, -1:]
        score = lambda part: (part[..., 0] / PARTS) ** 2 / (part[..., 1] / PARTS + self.smooth)
        gains = (score(left) + score(whole - left) - score(whole))[:, :, :-1]
        leaves = []
        for node, gain in enumerate(gains):
            feature, at = np.unravel_index(gain.argmax(), gain.shape)
            split = gain[feature, at] > 1e-6
            self.nodes.append((int(feature), int(at) + 1) if split else (0, 0))
            below = left[node, feature, at] if split else 0 * whole[node, 0, 0]
            leaves += [below, whole[node, 0, 0] - below]
        if len(self.nodes) == 2**self.depth - 1:
            gradient, weight = np.array(leaves).T / PARTS
            self.trees.append((*np.array(self.nodes).T, -self.rate * gradient / (weight + self.smooth)))
            self.nodes = []

    def with_cuts(self, cuts: list[np.ndarray]) -> BoostedTrees:
        """The same trees for values instead of bins."""
        value = lambda feature, at: cuts[feature][at - 1] if at else -np.inf
        trees = [(feature, np.array([value(*node) for node in zip(feature, at)]), leaves) for feature, at, leaves in self.trees]
        return BoostedTrees(self.rounds, self.depth, self.rate, self.smooth, self.base, trees)

    def _leaves(self, tree, rows: np.ndarray) -> np.ndarray:
        feature, threshold, _ = tree
        node = np.zeros(len(rows), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] >= threshold[node])
        return node - len(feature)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        logit = np.full(len(rows), self.base)
        for tree in self.trees:
            logit += tree[2][self._leaves(tree, rows)]
        return 1 / (1 + np.exp(-logit))
