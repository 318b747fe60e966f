"""Gradient-boosted two-level trees for small feature tables."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Log-odds of a binary label as a sum of shallow regression trees."""

    def __init__(self, start: float):
        self.start = start
        #: (feature, threshold, then for each side: feature, threshold, low, high)
        self.trees: list[tuple] = []

    def chance(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for tree in self.trees:
            total += _apply(tree, x)
        return 1 / (1 + np.exp(-np.clip(total, -60, 60)))


def _apply(tree: tuple, x: np.ndarray) -> np.ndarray:
    feature, threshold, *sides = tree
    low, high = (np.where(x[:, f] <= t, a, b) for f, t, a, b in sides)
    return np.where(x[:, feature] <= threshold, low, high)


def _split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple:
    """Best (feature, threshold, low value, high value) by reduction of the loss."""
    gain_of = lambda g, h: g * g / (h + 1.0)
    g_all, h_all = slope.sum(), curve.sum()
    flat = g_all / (h_all + 1.0)
    best, found = 1e-9, (0, np.inf, flat, flat)
    for f in range(x.shape[1]):
        for t in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17)))[:-1] if len(x) else ():
            low = x[:, f] <= t
            g, h = slope[low].sum(), curve[low].sum()
            gain = gain_of(g, h) + gain_of(g_all - g, h_all - h) - gain_of(g_all, h_all)
            if gain > best:
                best = gain
                found = (f, float(t), g / (h + 1.0), (g_all - g) / (h_all - h + 1.0))
    return found


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, rate: float = 0.3) -> BoostedTrees:
    """Fit ``trees`` trees, each to what the ones before it leave unexplained."""
    share = np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    total = np.full(len(x), model.start)
    for _ in range(trees if 0 < y.sum() < len(y) else 0):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        feature, threshold, _, _ = _split(x, slope, curve)
        low = x[:, feature] <= threshold
        sides = []
        for part in (low, ~low):
            f, t, a, b = _split(x[part], slope[part], curve[part])
            sides.append((f, t, rate * a, rate * b))
        model.trees.append((feature, threshold, *sides))
        total += _apply(model.trees[-1], x)
    return model
