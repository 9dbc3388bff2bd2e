"""Gradient-boosted decision trees for two classes, in numpy.

Features are cut into at most 32 bins, so a split is found from histograms of
gradients.  A tree is complete: every node of a level is split, with a split
that changes nothing where none helps, and a leaf's number follows from the
comparisons on the way to it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class Trees:
    """``features`` and ``cuts``: trees x inner nodes; ``leaves``: trees x leaves."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        out = np.full(len(rows), self.base)
        levels = int(np.log2(self.leaves.shape[1]))
        each = np.arange(len(rows))
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves, strict=True):
            at = np.zeros(len(rows), np.int64)
            for _ in range(levels):
                at = 2 * at + 1 + (rows[each, feature[at]] > cut[at])
            out += leaf[at - len(feature)]
        return out


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 40, levels: int = 4,
        rate: float = 0.3, penalty: float = 1.0) -> Trees:
    """Boost ``trees`` trees on log loss; ``penalty`` shrinks leaves with few rows."""
    edges = [np.unique(np.quantile(rows[:, i], np.linspace(0, 1, BINS)[1:-1]))
             for i in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(e, rows[:, i]) for i, e in enumerate(edges)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    odds = np.full(len(rows), base)
    inner = 2 ** levels - 1
    features = np.zeros((trees, inner), np.int64)
    cuts = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = labels - chance, chance * (1 - chance)
        at = np.zeros(len(rows), np.int64)
        for level in range(levels):
            first, width = 2 ** level - 1, 2 ** level
            gains = np.zeros((width, rows.shape[1], BINS))
            for i in range(rows.shape[1]):
                cell = (at - first) * BINS + binned[:, i]
                g, h = (np.bincount(cell, w, width * BINS).reshape(width, BINS).cumsum(axis=1)
                        for w in (slope, bend))
                g_all, h_all = g[:, -1:], h[:, -1:]
                gains[:, i] = (g ** 2 / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty)
                               - g_all ** 2 / (h_all + penalty))
            for node in range(width):
                i, cut = np.unravel_index(int(gains[node].argmax()), gains[node].shape)
                if gains[node, i, cut] > 1e-6 and cut < len(edges[i]):
                    features[t, first + node], cuts[t, first + node] = i, edges[i][cut]
            each = np.arange(len(rows))
            at = 2 * at + 1 + (rows[each, features[t, at]] > cuts[t, at])
        leaf = at - inner
        leaves[t] = rate * (np.bincount(leaf, slope, inner + 1)
                            / (np.bincount(leaf, bend, inner + 1) + penalty))
        odds += leaves[t, leaf]
    return Trees(features, cuts, leaves, base)
