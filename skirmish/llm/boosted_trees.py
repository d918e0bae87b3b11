"""Gradient-boosted trees for two classes, grown on histograms.

Every feature is cut into bins of about equal numbers of rows. A tree grows level by level: the
gradients are summed per node, feature and bin, and the best cut of each node is read off these
sums. All trees are complete and lie in flat arrays, so that numpy walks many rows through all
of them at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Node ``k`` of a tree has the children ``2k + 1`` and ``2k + 2``."""

    features: np.ndarray  # (trees, inner nodes)
    cuts: np.ndarray  # (trees, inner nodes); rows above the cut go right
    leaves: np.ndarray  # (trees, leaves)
    start: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2,
            bins: int = 64, least_weight: float = 3.0, smooth: float = 1.0) -> BoostedTrees:
        """Fit to features ``x`` (rows, features) and labels ``y`` (0 or 1).

        With one class only, or no rows, every score is the smoothed share of label 1.
        """
        share = (y.sum() + 0.5) / (len(y) + 1)
        start = float(np.log(share / (1 - share)))
        inner = (1 << depth) - 1
        model = cls(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
        if not 0 < y.sum() < len(y):
            return model
        limits = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        codes = np.stack([np.searchsorted(q, c) for q, c in zip(limits, x.T, strict=True)], 1)
        columns = codes + np.arange(x.shape[1]) * bins
        margin, width = np.full(len(y), start), x.shape[1] * bins
        for tree in range(trees):
            p = 1 / (1 + np.exp(-margin))
            slope, weight = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            for level in range(depth):
                count = 1 << level
                at = (node[:, None] * width + columns).ravel()
                sums = [np.bincount(at, np.repeat(v, x.shape[1]), count * width).reshape(count, -1, bins) for v in (slope, weight)]
                low = [s.cumsum(2) for s in sums]
                high = [s[:, :, -1:] - s for s in low]
                gain = low[0] ** 2 / (low[1] + smooth) + high[0] ** 2 / (high[1] + smooth)
                gain[(low[1] < least_weight) | (high[1] < least_weight)] = -1
                best = gain.reshape(count, -1).argmax(1)
                feature, code = best // bins, best % bins
                usable = gain.reshape(count, -1).max(1) > 0
                own = slice(count - 1, 2 * count - 1)
                model.features[tree, own] = feature
                model.cuts[tree, own] = [limits[f][c] if u and c < len(limits[f]) else np.inf
                                         for f, c, u in zip(feature, code, usable, strict=True)]
                node = 2 * node + (x[np.arange(len(y)), feature[node]] > model.cuts[tree, own][node])
            total = [np.bincount(node, v, inner + 1) for v in (slope, weight)]
            model.leaves[tree] = rate * total[0] / (total[1] + smooth)
            margin += model.leaves[tree][node]
        return model

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees, inner = self.features.shape
        node = np.zeros((len(x), trees), np.int64)
        tree, row = np.arange(trees), np.arange(len(x))[:, None]
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (x[row, self.features[tree, node]] > self.cuts[tree, node])
        return 1 / (1 + np.exp(-self.start - self.leaves[tree, node - inner].sum(1)))
