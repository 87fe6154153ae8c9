"""Gradient-boosted trees in flat numpy arrays, with monotonic constraints."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """A classifier for 0 and 1. Node ``i`` of a tree has its children at ``2 i + 1`` and ``2 i + 2``.

    ``signs`` has one entry for each feature: with 1 the score never falls as the feature rises, with -1 it never
    rises, 0 leaves it free. Every tree splits down to ``depth``; a node that doesn't split sends all rows left.
    """

    def __init__(self, signs: list[int], rounds: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, least: float = 5.0) -> None:
        self.signs, self.rounds, self.depth, self.rate, self.bins, self.least = np.array(signs), rounds, depth, rate, bins, least
        self.start = 0.0
        self.feature = np.zeros((0, 2**depth - 1), np.int64)
        self.limit = np.zeros((0, 2**depth - 1))
        self.value = np.zeros((0, 2**depth))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Learn from rows of features and their classes. Without rows of both classes, every score is the share of ones (1 without rows)."""
        share = (y.sum() + 1) / (len(y) + 1)
        self.start = float(np.log(share / max(1 - share, 1e-6)))
        if not len(y) or y.min() == y.max():
            return self
        count = x.shape[1]
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], 1)
        base = np.arange(count) * self.bins
        score = np.full(len(y), self.start)
        trees = []
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-score))
            slope, bend = y - p, p * (1 - p)
            node, low, high = np.zeros(len(y), np.int64), np.array([-np.inf]), np.array([np.inf])
            features, limits = [], []
            for level in range(self.depth):
                n = 2**level
                cell = ((node * count * self.bins)[:, None] + base + binned).ravel()
                g, h = (np.bincount(cell, np.repeat(w, count), n * count * self.bins).reshape(n, count, self.bins) for w in (slope, bend))
                gl, hl = g.cumsum(2)[..., :-1], h.cumsum(2)[..., :-1]
                gr, hr = g.sum(2, keepdims=True) - gl, h.sum(2, keepdims=True) - hl
                bound = low[:, None, None], high[:, None, None]
                left, right = np.clip(gl / (hl + 1), *bound), np.clip(gr / (hr + 1), *bound)
                gain = gl * left - (hl + 1) * left**2 / 2 + gr * right - (hr + 1) * right**2 / 2
                whole = np.clip(g.sum(2) / (h.sum(2) + 1), low[:, None], high[:, None])[..., None]
                gain -= (gl + gr) * whole - (hl + hr + 1) * whole**2 / 2
                gain[(hl < self.least / 4) | (hr < self.least / 4) | (self.signs[:, None] * (right - left) < 0)] = 0
                best = gain.reshape(n, -1).argmax(1)
                feature, cut = np.divmod(best, self.bins - 1)
                splits = gain.reshape(n, -1)[np.arange(n), best] > 1e-6
                limit = np.array([edges[f][c] if s and c < len(edges[f]) else np.inf for f, c, s in zip(feature, cut, splits)])
                at = np.arange(n), feature, cut
                middle, sign = (left[at] + right[at]) / 2, np.where(np.isfinite(limit), self.signs[feature], 0)
                low = np.stack([np.where(sign < 0, middle, low), np.where(sign > 0, middle, low)], 1).ravel()
                high = np.stack([np.where(sign > 0, middle, high), np.where(sign < 0, middle, high)], 1).ravel()
                node = 2 * node + (x[np.arange(len(y)), feature[node]] > limit[node])
                features.append(feature)
                limits.append(limit)
            g, h = (np.bincount(node, w, 2**self.depth) for w in (slope, bend))
            leaves = self.rate * np.clip(g / (h + 1), low, high)
            score += leaves[node]
            trees.append((np.concatenate(features), np.concatenate(limits), leaves))
        self.feature, self.limit, self.value = (np.stack(part) for part in zip(*trees))
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row, all trees walked at once."""
        node, tree, row = np.zeros((len(x), len(self.feature)), np.int64), np.arange(len(self.feature)), np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.limit[tree, node])
        return 1 / (1 + np.exp(-self.start - self.value[tree, node - 2**self.depth + 1].sum(1)))
