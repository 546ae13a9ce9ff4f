"""A small kd-tree whose cells deal the rows of a large table to tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A complete kd-tree: the column and value that divide each inner node, and the box of each cell."""

    column: np.ndarray
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> Tree:
        """Divide at the median along the widest column, ``depth`` times; the cells cover all of space."""
        inner, width = (1 << depth) - 1, points.shape[1]
        column, value = np.zeros(inner, np.int64), np.zeros(inner)
        low, high = np.full((2 * inner + 1, width), -np.inf), np.full((2 * inner + 1, width), np.inf)
        members = {0: np.arange(len(points))}
        for node in range(inner):
            own = members.pop(node)
            if len(own):
                column[node] = np.ptp(points[own], axis=0).argmax()
                value[node] = np.median(points[own, column[node]])
            upper = points[own, column[node]] >= value[node]
            for child, side in ((2 * node + 1, ~upper), (2 * node + 2, upper)):
                members[child], low[child], high[child] = own[side], low[node], high[node]
            high[2 * node + 1, column[node]] = low[2 * node + 2, column[node]] = value[node]
        return cls(column, value, low[inner:], high[inner:])

    def cell(self, points: np.ndarray) -> np.ndarray:
        """Number of the cell that holds each point."""
        node = np.zeros(len(points), np.int64)
        for _ in range(len(self.value).bit_length()):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.column[node]] >= self.value[node])
        return node - len(self.value)


def away(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box."""
    gap = np.maximum(np.maximum(low[None] - points[:, None], points[:, None] - high[None]), 0)
    return (gap**2).sum(axis=2)
