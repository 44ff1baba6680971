"""Regression trees over arrays: growing one tree and averaging the predictions of many.

A tree is three arrays with one entry per node.  An inner node sends a row with
``x[feature] > cut`` to node ``left + 1`` and others to ``left``.  A leaf points
to itself, and its ``cut`` is the predicted value.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


# Cuts of a feature with at most so many values, such as the hour, are found from sums per value, without ordering rows.
FEW_VALUES = 32
# Keeps the gain of a possible cut above zero, which stands for none.
TINY = 1e-300
# Gains that differ by less than this share do so by rounding; the first feature then wins.
EQUAL = 1e-9


def grown(x: np.ndarray, y: np.ndarray, weight: np.ndarray, max_depth: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """``(depth, left, feature, cut)`` of the tree with the least squared error at each split.

    All open nodes of a level are split together.  ``level`` lists the rows node
    after node, first those of all left children and then of all right ones.
    ``ordered[f]`` does so too, but within each node in the order of feature
    ``f``, so running sums along it give the error of every possible cut.
    """
    features, columns, weight = x.shape[1], np.ascontiguousarray(x.T), weight.astype("float64")
    known = [np.unique(column) for column in columns]
    coded = {f: np.searchsorted(known[f], columns[f]) for f in range(features) if len(known[f]) <= FEW_VALUES}
    ordered = {f: np.argsort(columns[f], kind="stable") for f in range(features) if f not in coded}
    level, sizes, number, levels, first, depth = np.arange(len(y)), np.array([len(y)]), np.array([0]), [], 0, 0
    parts = 1j * weight  # each row's weighted distance from its node's mean, and its weight, to be summed in one go
    side = np.ones(len(y), "int8")  # 1 and 2 for rows that go left and right, 0 for rows that have reached a leaf
    while True:
        count, starts, values, weights = len(sizes), np.cumsum(sizes) - sizes, y[level], weight[level]
        totals = np.add.reduceat(weights, starts)
        mean = np.add.reduceat(weights * values, starts) / totals
        left, feature, cut = np.arange(first, first + count), np.full(count, features), np.empty(count)
        cut[number] = mean
        levels.append((left, feature, cut))
        unequal = (np.maximum.reduceat(values, starts) > np.minimum.reduceat(values, starts)) & np.isfinite(mean)
        if depth == max_depth or not unequal.any():
            break
        if not unequal.all():
            goes_on = np.repeat(unequal, sizes)
            side[level[np.flatnonzero(~goes_on)]] = 0
            goes_on = np.flatnonzero(goes_on)
            level, values, weights = level[goes_on], values[goes_on], weights[goes_on]
            sizes, totals, mean, number = sizes[unequal], totals[unequal], mean[unequal], number[unequal]
        if depth:
            ordered = {f: _divided(order, side) for f, order in ordered.items()}
        node, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
        away = weights * (values - mean[node])
        parts.real[level] = away
        gains, cuts = np.zeros((2, features, len(sizes)))
        for f, codes in coded.items():
            gains[f], cuts[f] = _best_of_few(known[f], node * len(known[f]) + codes[level], away, weights, totals)
        after = np.cumsum(totals)
        before, after = (after - totals)[node], after[node]
        after[ends - 1] += 1  # no cut behind the last row, but no division by zero either
        for f, order in ordered.items():
            gains[f], cuts[f] = _best_of_many(columns[f][order], parts[order].cumsum(), before, after, sizes, ends)
        top = gains.max(axis=0)
        by, split = (gains >= top * (1 - EQUAL)).argmax(axis=0), top > 0
        if not split.any():
            break
        at = cuts[by, np.arange(len(by))].astype(columns.dtype)
        number, first, depth = number[split], first + count, depth + 1
        left[number], feature[number], cut[number] = first + 2 * np.arange(len(number)), by[split], at[split]
        right = columns.ravel()[(by * len(y))[node] + level] > at[node]
        side[level] = (right + np.int8(1)) * split[node]
        rights = np.add.reduceat(right, ends - sizes, dtype=int)
        sizes = np.concatenate([(sizes - rights)[split], rights[split]])
        number = np.concatenate([np.arange(0, len(sizes), 2), np.arange(1, len(sizes), 2)])
        level = _divided(level, side)
    left, feature, cut = (np.concatenate(part) for part in zip(*levels))
    return depth, left.astype("int32"), feature.astype("int8"), cut.astype("float32")


def _best_of_few(known, cell, away, weights, totals) -> tuple[np.ndarray, np.ndarray]:
    """Gain and place of each node's best cut by a feature with the values ``known``; ``cell`` numbers node and value."""
    shape = len(totals), len(known)
    sums, passed = (np.bincount(cell, part, shape[0] * shape[1]).reshape(shape).cumsum(axis=1) for part in (away, weights))
    spread = passed * (totals[:, None] - passed)
    gain = np.where(spread > 0, sums * sums + TINY, 0) / np.maximum(spread, 1)
    nodes, low = np.arange(len(gain)), gain.argmax(axis=1)
    high = (passed <= passed[nodes, low][:, None]).sum(axis=1)  # the next value that the node has
    return gain[nodes, low], _middle(known[low], known[np.minimum(high, len(known) - 1)])


def _best_of_many(along, sums, before, after, sizes, ends) -> tuple[np.ndarray, np.ndarray]:
    """Gain and place of each node's best cut between the values ``along``; the distances of each node add up to zero."""
    gain = sums.real * sums.real
    gain += TINY
    gain /= (sums.imag - before) * (after - sums.imag)
    gain[np.flatnonzero(along[1:] == along[:-1])] = 0
    gain[ends - 1] = 0
    top = np.maximum.reduceat(gain, ends - sizes)
    low = np.flatnonzero(gain == np.repeat(top, sizes))
    low = low[np.searchsorted(low, ends - sizes)]
    return top, _middle(along[low], along[np.minimum(low + 1, len(along) - 1)])


def _middle(low, high) -> np.ndarray:
    middle = low + (high - low) / 2
    return np.where(middle < high, middle, low)


def _divided(order, side) -> np.ndarray:
    """The rows of ``order`` that go left, then those that go right, their order kept."""
    goes = side[order]
    return np.concatenate([order[np.flatnonzero(goes == 1)], order[np.flatnonzero(goes == 2)]])


def average(trees: Iterable[tuple[int, np.ndarray, np.ndarray, np.ndarray]], x: np.ndarray) -> np.ndarray:
    """Mean prediction of the trees for every row of ``x``."""
    # Leaves look at one more column that is never above a cut, so rows stay there.
    width = x.shape[1] + 1
    flat = np.column_stack([x, np.full(len(x), -np.inf, x.dtype)]).ravel()
    begin, total, number = np.arange(len(x)) * width, np.zeros(len(x)), 0
    for depth, left, feature, cut in trees:
        left, feature, node = left.astype("int64"), feature.astype("int64"), np.zeros(len(x), "int64")
        for _ in range(depth):
            node = left[node] + (flat[begin + feature[node]] > cut[node])
        total += cut[node]
        number += 1
    return total / number
