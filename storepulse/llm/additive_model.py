"""Generalised additive model with pairwise interactions for two classes.

Boosting goes round the features again and again and fits a shallow tree to one
feature at a time; the trees of a feature add up to a lookup table over its
bins.  Afterwards the strongest pairs of features get tables of their own.  A
score is a sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 250, 80, 8
RATE = 0.1
SMOOTHING = 5.0  # hessian mass that shrinks the leaves


def _tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
    """Leaf value for each bin of a tree over binned sums, and its gain."""
    def leaf_gain(g, h):
        return g * g / (h + SMOOTHING)

    g, h = np.cumsum(gradient), np.cumsum(hessian)
    own = leaf_gain(g[-1], h[-1])
    if depth and len(g) > 1:
        gains = leaf_gain(g[:-1], h[:-1]) + leaf_gain(g[-1] - g[:-1], h[-1] - h[:-1]) - own
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > 1e-6:
            left, left_gain = _tree(gradient[:cut], hessian[:cut], depth - 1)
            right, right_gain = _tree(gradient[cut:], hessian[cut:], depth - 1)
            return np.append(left, right), left_gain + right_gain
    return np.full(len(g), g[-1] / (h[-1] + SMOOTHING)), own


def _pair_tree(gradient: np.ndarray, hessian: np.ndarray) -> tuple[np.ndarray, float]:
    """One cut along the first feature and one along the second on either side."""
    best = (np.zeros_like(gradient), -1.0)
    for cut in range(1, len(gradient)):
        parts = [_tree(gradient[side].sum(axis=0), hessian[side].sum(axis=0), 1)
                 for side in (slice(None, cut), slice(cut, None))]
        if (gain := parts[0][1] + parts[1][1]) > best[1]:
            best = (np.concatenate([np.tile(parts[0][0], (cut, 1)),
                                    np.tile(parts[1][0], (len(gradient) - cut, 1))]), gain)
    return best


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature and a table per chosen pair."""
    intercept: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: np.ndarray

    def margin(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.intercept)
        coarse = {}
        for k, edges in enumerate(self.edges):
            total += self.tables[k][np.searchsorted(edges, features[:, k], "right")]
            coarse[k] = np.searchsorted(self.pair_edges[k], features[:, k], "right")
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[a], coarse[b]]
        return total

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _probability(self.margin(features))


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the model to rows of ``features`` and their ``labels`` (0 or 1)."""
    n, width = features.shape
    rate = (labels.sum() + 1) / (n + 2)
    intercept = float(np.log(rate / (1 - rate)))

    def quantiles(bins: int) -> list[np.ndarray]:
        inner = np.linspace(0, 1, bins + 1)[1:-1]
        return [np.unique(np.quantile(column, inner)) if n else np.zeros(0) for column in features.T]

    edges, pair_edges = quantiles(BINS), quantiles(PAIR_BINS)
    bins = [np.searchsorted(e, c, "right") for e, c in zip(edges, features.T)]
    coarse = [np.searchsorted(e, c, "right") for e, c in zip(pair_edges, features.T)]
    tables = np.zeros((width, BINS))
    margin = np.full(n, intercept)

    for _ in range(ROUNDS if n else 0):
        for k in range(width):
            p = _probability(margin)
            step, _ = _tree(np.bincount(bins[k], labels - p, BINS), np.bincount(bins[k], p * (1 - p), BINS), 2)
            tables[k] += RATE * step
            margin += RATE * step[bins[k]]

    def pair_sums(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        cell, p = coarse[a] * PAIR_BINS + coarse[b], _probability(margin)
        return tuple(np.bincount(cell, w, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS)
                     for w in (labels - p, p * (1 - p)))

    gains = {(a, b): _pair_tree(*pair_sums(a, b))[1] for a in range(width) for b in range(a)} if n else {}
    pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    pair_tables = np.zeros((len(pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(PAIR_ROUNDS):
        for k, (a, b) in enumerate(pairs):
            step, _ = _pair_tree(*pair_sums(a, b))
            pair_tables[k] += RATE * step
            margin += RATE * step[coarse[a], coarse[b]]
    return AdditiveModel(intercept, edges, tables, pairs, pair_edges, pair_tables)
