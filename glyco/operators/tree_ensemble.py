"""Boosted trees for log-loss, fitted on counted cells instead of rows.

A cell stands for all rows that share one combination of binned inputs: how many
are positive and negative, and the mean of each feature. The number of cells is
bounded by the bins whatever the number of rows, so a fit is a small task, and a
search over many settings runs one fit per task.

A tree is a full binary tree: node i has children 2i + 1 and 2i + 2, and a node
that isn't split sends everything left.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

#: Thresholds tried per feature and node.
BINS = 64
#: Combinations of bins up to which features are summed together.
TOGETHER = 1024
#: Weight that any row exceeds; both classes weigh half a row at least.
LEAST = 0.1


@dataclass(frozen=True)
class BoostedPreset:
    """Settings of one ensemble: trees, learning rate, depth, row and column
    subsample, and whether both classes weigh the same."""

    trees: int
    rate: float
    depth: int
    subsample: float = 1.0
    balanced: bool = False
    columns: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted ensemble: log-odds are ``base`` plus one leaf of each tree."""

    names: tuple[str, ...]
    base: float
    features: np.ndarray    # trees x inner nodes
    thresholds: np.ndarray  # a value above goes right
    leaves: np.ndarray      # trees x leaves, learning rate included
    covers: np.ndarray      # trees x leaves: weight of the training rows there

    def parts(self) -> tuple[np.ndarray, ...]:
        """All arrays, one row per tree."""
        return self.features, self.thresholds, self.leaves, self.covers

    def leaf_of(self, tree: int, x: np.ndarray) -> np.ndarray:
        """Number of the leaf that each row of ``x`` reaches."""
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        inner = self.features.shape[1]
        while inner:
            node = 2 * node + 1 + (x[rows, self.features[tree][node]] > self.thresholds[tree][node])
            inner >>= 1
        return node - self.features.shape[1]

    def margins(self, x: np.ndarray, after: tuple[int, ...] = ()) -> list[np.ndarray]:
        """Log-odds after each number of trees in ``after`` (all of them by default)."""
        after = after or (len(self.leaves),)
        total, found = np.full(len(x), self.base), []
        codes, limits = self.coded(x)
        for tree in range(max(after)):
            right = codes[self.features[tree]] > limits[tree][:, None]
            # From the lowest nodes up: the leaf that a row reaches below each node.
            leaf, half = right[len(right) // 2:].view(np.uint8).astype(np.min_scalar_type(len(right))), 2
            while len(leaf) > 1:
                above = right[len(leaf) // 2 - 1:len(leaf) - 1]
                leaf = leaf[::2] + above * (leaf[1::2] + leaf.dtype.type(half) - leaf[::2])
                half *= 2
            total = total + self.leaves[tree][leaf[0]]
            if tree + 1 in after:
                found.append(total)
        return found

    def coded(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each feature's values as how many of the ensemble's thresholds lie below them,
        and the thresholds as the code that a value above them exceeds.

        Small whole numbers are compared many at a time.
        """
        cuts = [np.unique(self.thresholds[self.features == f]) for f in range(x.shape[1])]
        kind = np.min_scalar_type(max(map(len, cuts), default=0))
        codes, limits = np.zeros(x.shape[::-1], kind), np.zeros(self.features.shape, kind)
        for f, own in enumerate(cuts):
            codes[f] = np.where(np.isnan(x[:, f]), 0, np.searchsorted(own, x[:, f]))
            here = self.features == f
            limits[here] = np.searchsorted(own, self.thresholds[here])
        return codes, limits

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margins(x)[0]))

    def first(self, trees: int) -> TreeEnsemble:
        """The ensemble as it was after ``trees`` trees."""
        return TreeEnsemble(self.names, self.base, *[p[:trees] for p in self.parts()])


def thresholds(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Up to BINS - 1 cuts between the values of one feature, at even shares of the rows."""
    order = np.argsort(x, kind="stable")
    values, first = np.unique(x[order], return_index=True)
    below = np.cumsum(weight[order])[np.append(first[1:], len(x)) - 1]
    if len(values) > BINS:
        picked = np.unique(np.searchsorted(below, below[-1] * np.arange(1, BINS) / BINS))
        picked = picked[picked < len(values) - 1]
    else:
        picked = np.arange(len(values) - 1)
    return (values[picked] + values[picked + 1]) / 2


def summed_together(codes: np.ndarray, most: int = TOGETHER) -> list[tuple[np.ndarray, dict[int, np.ndarray]]]:
    """Groups of features with few combinations of bins: each row's combination,
    and the bin of each feature in every combination.

    Cells are summed once for a group, and its features' sums follow from there.
    """
    groups: list[tuple[np.ndarray, dict[int, np.ndarray]]] = []
    for f, own in enumerate(codes):
        for g, (rows, members) in enumerate(groups):
            both = rows * BINS + own
            taken = np.zeros(both.max(initial=0) + 1, bool)
            taken[both] = True
            found = np.flatnonzero(taken)
            if len(found) <= most:
                groups[g] = (taken.cumsum() - 1)[both], {**{k: c[found // BINS] for k, c in members.items()}, f: found % BINS}
                break
        else:
            groups.append((own, {f: np.arange(BINS)}))
    return groups


def binned_sums(groups: list[tuple[np.ndarray, dict[int, np.ndarray]]], node: np.ndarray, values: Sequence[np.ndarray],
                nodes: int, features: int) -> np.ndarray:
    """Sums of each of ``values`` by node, feature and bin."""
    sums = np.empty((len(values), nodes, features, BINS))
    for rows, members in groups:
        size = len(next(iter(members.values())))
        place = np.multiply(node, size, dtype=np.int64)
        place += rows
        for total, v in zip(sums, values):
            found = np.bincount(place, v, nodes * size)
            for f, bins in members.items():
                at = (np.arange(nodes)[:, None] * BINS + bins).ravel()
                total[:, f] = np.bincount(at, found, nodes * BINS).reshape(nodes, BINS)
    return sums


def split_gains(r: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Gain of cutting after each bin, from residuals and weights by node, feature and bin; -1 for an empty side."""
    r, w = r.cumsum(axis=2), w.cumsum(axis=2)
    all_r, all_w = r[:, :1, -1:], w[:, :1, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = r ** 2 / w + (all_r - r) ** 2 / (all_w - w) - all_r ** 2 / all_w
    gain[~((w > 1e-9) & (all_w - w > 1e-9))] = -1
    return gain


def fit_trees(x: np.ndarray, positives: np.ndarray, negatives: np.ndarray, names: tuple[str, ...],
              preset: BoostedPreset, seed: int = 42) -> TreeEnsemble:
    """Gradient boosting: each tree is fitted to the residuals, each leaf takes a Newton step."""
    return fit_and_follow(x, positives, negatives, names, preset, seed=seed)[0]


def fit_and_follow(x: np.ndarray, positives: np.ndarray, negatives: np.ndarray, names: tuple[str, ...],
                   preset: BoostedPreset, after: tuple[int, ...] = (), seed: int = 42) -> tuple[TreeEnsemble, list[np.ndarray]]:
    """As :func:`fit_trees`, with the log-odds of all cells after each number of trees in ``after``.

    Cells without any row to learn from only follow: they don't change the ensemble.
    """
    rng = np.random.default_rng(seed)
    d, learned = x.shape[1], positives + negatives > 0
    cuts = [thresholds(x[learned, f], (positives + negatives)[learned]) for f in range(d)]
    by_feature = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)])
    groups, by_feature = summed_together(by_feature), by_feature.astype(np.uint8)
    # Features that order the rows alike, such as a value and its square, always tie.
    own = np.array([not any(np.array_equal(by_feature[e], by_feature[f]) for e in range(f)) for f in range(d)])
    weights = (1.0, 1.0)
    if preset.balanced:
        total = positives.sum() + negatives.sum()
        weights = tuple(total / (2 * max(c.sum(), 1)) for c in (positives, negatives))
    heavy_p, heavy_n = positives * weights[0], negatives * weights[1]
    share = np.clip(heavy_p.sum() / (heavy_p.sum() + heavy_n.sum()), 1e-9, 1 - 1e-9)
    base = float(np.log(share / (1 - share)))
    margin, inner = np.full(len(x), base), (1 << preset.depth) - 1
    features, limits = np.zeros((preset.trees, inner), np.int64), np.full((preset.trees, inner), np.inf)
    leaves, covers = np.zeros((preset.trees, inner + 1)), np.zeros((preset.trees, inner + 1))
    filled = np.flatnonzero(positives), np.flatnonzero(negatives)
    groups, followed = [(rows.astype(np.uint16), members) for rows, members in groups], []
    for tree in range(preset.trees):
        p, n = heavy_p, heavy_n
        if preset.subsample < 1:
            p, n = np.zeros((2, len(x)))
            for drawn, counts, at, w in zip((p, n), (positives, negatives), filled, weights):
                drawn[at] = rng.binomial(counts[at], preset.subsample) * w
        chance = 1 / (1 + np.exp(-margin))
        weight = p + n
        rest = p - weight * chance
        values = rest, weight
        barred = np.zeros(d, bool)
        if preset.columns < 1:
            barred[rng.permutation(d)[max(1, round(preset.columns * d)):]] = True
        node = np.zeros(len(x), np.uint8 if preset.depth < 8 else np.int64)
        for level in range(preset.depth):
            nodes = 1 << level
            if level < 2:
                sums = binned_sums(groups, node, values, nodes, d)
            else:  # only the smaller half of each node is summed: the other one has the rest
                some = np.flatnonzero(fewer)
                part = binned_sums([(rows[some], members) for rows, members in groups], node[some] >> 1,
                                   [v[some] for v in values], nodes // 2, d)
                whole, sums = sums, np.empty((2, nodes, d, BINS))
                sums[:, smaller], sums[:, smaller ^ 1] = part, whole - part
                sums[:, sums[1] < LEAST] = 0  # no row, only rounding
            gain = split_gains(*sums)
            gain[:, barred] = -1
            # Splits this close may differ by rounding only: sum each feature by itself to choose.
            most = gain.max(axis=2)
            top = most.max(axis=1, keepdims=True)
            close = (most >= top - 1e-8 * (1 + top)) & (top >= 0)
            tied = (close & own).sum(axis=1) > 1
            if tied.any():
                some, again = np.flatnonzero(tied[node]), np.flatnonzero(close[tied].any(axis=0) | (np.arange(d) == 0))
                start, exact = node[some].astype(np.int64) * BINS, np.empty((2, nodes, len(again), BINS))
                held = [v[some] for v in values]
                for k, f in enumerate(again):
                    place = start + by_feature[f][some]
                    for total, v in zip(exact, held):
                        total[:, k] = np.bincount(place, v, nodes * BINS).reshape(nodes, BINS)
                gain[np.ix_(tied, again)] = split_gains(*exact)[tied]
                gain[:, barred] = -1
            best = gain.reshape(nodes, -1).argmax(axis=1)
            good = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-12
            feature, code = best // BINS, np.where(good, best % BINS, BINS)
            at = nodes - 1 + np.arange(nodes)
            features[tree, at] = feature
            limits[tree, at] = [cuts[f][c] if g else np.inf for f, c, g in zip(feature, code, good)]
            right, fewer, smaller = np.zeros(len(x), bool), np.zeros(len(x), bool), 2 * np.arange(nodes) + 1
            # Plain numbers: one of an array's own would widen all the codes that it is compared with.
            for k, f, c in zip(np.flatnonzero(good).tolist(), feature[good].tolist(), code[good].tolist()):
                here = node == k
                half = here & (by_feature[f] > c)
                right |= half
                if 2 * np.count_nonzero(half) > np.count_nonzero(here):
                    half ^= here
                    smaller[k] -= 1
                fewer |= half
            node = 2 * node + right
        covers[tree] = np.bincount(node, weight, inner + 1)
        up = np.bincount(node, rest, inner + 1)
        down = np.bincount(node, weight * chance * (1 - chance), inner + 1)
        leaves[tree] = preset.rate * np.divide(up, down, out=np.zeros_like(up), where=down > 1e-12)
        margin = margin + leaves[tree][node]
        if tree + 1 in after:
            followed.append(margin)
    return TreeEnsemble(names, base, features, limits, leaves, covers), followed


def counted_auc(score: np.ndarray, positives: np.ndarray, negatives: np.ndarray) -> float | None:
    """Area under the ROC curve of counted rows, ties counting half."""
    _, group = np.unique(score, return_inverse=True)
    p, n = np.bincount(group, positives), np.bincount(group, negatives)
    pairs = p.sum() * n.sum()
    return float((p * (np.cumsum(n) - n / 2)).sum() / pairs) if pairs else None
