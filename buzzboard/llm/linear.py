"""Fitting small linear models on a bounded sample: sparse rows and a quasi-Newton minimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from copy import copy

import numpy as np

from buzzboard.llm.features import BUCKETS

ENTRIES_AT_ONCE = 1 << 20


class SparseRows:
    """Rows of hashed features: bucket numbers with values."""

    def __init__(self, columns: list[np.ndarray], values: list[np.ndarray]):
        self.size = len(columns)
        self.row = np.repeat(np.arange(self.size, dtype="i4"), [len(c) for c in columns])
        self.column = np.concatenate([*columns, np.zeros(0, "i4")]).astype("i4", copy=False)
        self.value = np.concatenate([*values, np.zeros(0, "f4")]).astype("f4", copy=False)

    def parts(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows, columns and values of some entries at a time, which bounds what sums over all need."""
        for at in range(0, len(self.row), ENTRIES_AT_ONCE):
            part = slice(at, at + ENTRIES_AT_ONCE)
            yield self.row[part], self.column[part], self.value[part]

    def scaled(self, factors: np.ndarray) -> SparseRows:
        """The same rows with every value times its bucket's factor."""
        other = copy(self)
        other.value = self.value * factors.astype("f4")[self.column]
        return other

    def times(self, weights: np.ndarray) -> np.ndarray:
        total = np.zeros(self.size)
        for row, column, value in self.parts():
            # Entries are ordered by row, so that a part adds to a few rows in a row.
            first, last = int(row[0]), int(row[-1]) + 1
            total[first:last] += np.bincount(row - first, value * weights[column], last - first)
        return total

    def summed(self, factors: np.ndarray) -> np.ndarray:
        """For each bucket, the sum of its values times the rows' factors."""
        total = np.zeros(BUCKETS)
        for row, column, value in self.parts():
            total += np.bincount(column, value * factors[row], BUCKETS)
        return total

    def found(self) -> np.ndarray:
        """For each bucket, how many rows have it."""
        return sum((np.bincount(column, minlength=BUCKETS) for _, column, _ in self.parts()), np.zeros(BUCKETS, "i8"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def minimize(
    cost: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, rounds: int = 60, memory: int = 8
) -> np.ndarray:
    """Limited-memory BFGS with a halving step; ``cost`` returns value and gradient."""
    x, (value, slope) = start, cost(start)
    steps: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=memory)
    for _ in range(rounds):
        move, used = -slope, []
        for s, y in reversed(steps):
            used.append(s @ move / (s @ y))
            move = move - used[-1] * y
        if steps:
            s, y = steps[-1]
            move = move * (s @ y) / (y @ y)
        for (s, y), a in zip(steps, reversed(used)):
            move = move + s * (a - y @ move / (s @ y))
        step, along = (1.0 if steps else 1 / max(1.0, np.abs(slope).sum())), slope @ move
        while step > 1e-10:
            new = x + step * move
            new_value, new_slope = cost(new)
            if new_value <= value + 1e-4 * step * along:
                break
            step /= 2
        else:
            break
        if (new - x) @ (new_slope - slope) > 1e-12:
            steps.append((new - x, new_slope - slope))
        done = value - new_value < 1e-6 * max(1.0, abs(value))
        x, value, slope = new, new_value, new_slope
        if done:
            break
    return x


def evidence(rows: SparseRows, label: np.ndarray) -> np.ndarray:
    """For each bucket, how far the label changes its frequency, as an absolute log ratio; 0 if found once.

    Features scaled by it need small weights where they tell much, so that a penalty on
    weights falls on features that tell little.
    """
    found = [rows.summed(share) for share in (label, 1 - label)]
    ratio = np.log((found[0] + 0.2) / (label.sum() + 1)) - np.log((found[1] + 0.2) / ((1 - label).sum() + 1))
    return np.where(rows.found() > 1, np.abs(ratio), 0)


def fit_logistic(rows: SparseRows, label: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Weights and intercept for labels or label probabilities; all zero without rows."""

    def cost(w: np.ndarray) -> tuple[float, np.ndarray]:
        x = rows.times(w[:-1]) + w[-1]
        error = sigmoid(x) - label
        loss = (np.logaddexp(0, x) - label * x).sum() + penalty / 2 * w[:-1] @ w[:-1]
        return loss, np.append(rows.summed(error) + penalty * w[:-1], error.sum())

    found = minimize(cost, np.zeros(BUCKETS + 1)) if rows.size else np.zeros(BUCKETS + 1)
    return found[:-1].astype("f4"), float(found[-1])
