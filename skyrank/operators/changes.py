"""Lasting changes in a series of monthly values."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Costs this close, against the series' whole spread, count as equal.
SAME_COST = 1e-12


def stretches(values: Sequence[float]) -> list[tuple[int, int]]:
    """Cut the values into stretches (first, end) of about equal level.

    The cut minimises the squared distances from each stretch's mean plus
    ``2 * V * ln(count)`` per stretch, with the noise ``V`` half the mean
    squared difference of neighbours; among equals it has fewest stretches.
    Exact, by the best cut of every beginning of the series.
    """
    x = np.asarray(values, dtype=float)
    x, count = x - x.mean(), len(x)
    price = np.mean(np.diff(x) ** 2) * np.log(count) if count > 1 else 0.0
    equal = SAME_COST * float(x @ x)
    sums, squares = (np.concatenate([[0.0], np.cumsum(part)]) for part in (x, x * x))
    best, parts, cut = np.zeros(count + 1), np.zeros(count + 1, int), np.zeros(count + 1, int)
    for end in range(1, count + 1):
        first = np.arange(end)
        inside = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - first)
        costs = best[:end] + np.maximum(inside, 0) + price
        close = np.flatnonzero(costs <= costs.min() + equal)
        cut[end] = close[np.argmin(parts[close])]
        best[end], parts[end] = costs[cut[end]], parts[cut[end]] + 1
    found, end = [], count
    while end:
        found.append((int(cut[end]), end))
        end = int(cut[end])
    return found[::-1]
