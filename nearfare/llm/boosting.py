"""Small gradient-boosted trees for tables of a few features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Trees of equal depth: per tree and inner node a feature and a cut, per leaf a value."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Chance of the positive class for each row."""
        score = np.zeros(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(leaves)))):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > cuts[node])
            score += leaves[node - len(features)]
        return 1 / (1 + np.exp(-score))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 30, depth: int = 3, rate: float = 0.3) -> Trees:
    """Boost trees on the logistic loss; each split takes the best of up to 32 cuts of any feature."""
    options = [np.unique(np.quantile(column, np.linspace(0, 1, 34)[1:-1], method="lower")) for column in rows.T]
    features = np.zeros((trees, 2**depth - 1), np.int64)
    cuts = np.full((trees, 2**depth - 1), np.inf)
    leaves = np.zeros((trees, 2**depth))
    score = np.zeros(len(rows))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for at in range(2**depth - 1):
            here = node == at
            best = 1e-9
            total = _gain(slope[here].sum(), bend[here].sum())
            for feature, possible in enumerate(options):
                for cut in possible:
                    right = here & (rows[:, feature] > cut)
                    s, b = slope[right].sum(), bend[right].sum()
                    gain = _gain(s, b) + _gain(slope[here].sum() - s, bend[here].sum() - b) - total
                    if gain > best:
                        best, features[tree, at], cuts[tree, at] = gain, feature, cut
            node[here] = 2 * at + 1 + (rows[here, features[tree, at]] > cuts[tree, at])
        for leaf in range(2**depth):
            here = node == 2**depth - 1 + leaf
            leaves[tree, leaf] = rate * slope[here].sum() / (bend[here].sum() + 1)
            score[here] += leaves[tree, leaf]
    return Trees(features, cuts, leaves)


def _gain(slope: float, bend: float) -> float:
    return slope**2 / (bend + 1)
