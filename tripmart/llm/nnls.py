"""Non-negative least squares by an active set."""

from __future__ import annotations

import numpy as np


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """The x >= 0 that brings ``matrix @ x`` nearest to ``target``; at most as many entries as rows are above 0."""
    x = np.zeros(matrix.shape[1])
    active = np.zeros(matrix.shape[1], dtype=bool)
    for _ in range(4 * matrix.shape[0]):
        gain = matrix.T @ (target - matrix @ x)
        gain[active] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= tolerance * max(1.0, np.abs(target).max()):
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            solved = np.linalg.lstsq(matrix[:, chosen], target, rcond=None)[0]
            if (solved > 0).all():
                x[:] = 0
                x[chosen] = solved
                break
            low = solved <= 0
            step = np.min(x[chosen][low] / np.maximum(x[chosen][low] - solved[low], 1e-300))
            x[chosen] += step * (solved - x[chosen])
            out = chosen[low & (x[chosen] <= 1e-12 * max(1.0, x.max()))]
            if not len(out):
                out = chosen[low]
            x[out] = 0
            active[out] = False
            if not active.any():
                break
    return x
