"""The mixture of some series that varies least, found inside a task."""

import numpy as np

# The search ends when the variance is this close to its minimum, as a share of that of equal parts.
_TOLERANCE = 1e-9


def solve_min_variance_weights(series: np.ndarray) -> np.ndarray:
    """The column weights, none negative and summing to 1, that give the least variance.

    That is the point nearest to the origin in the hull of the centred columns, which Wolfe's method
    (1976) finds in finitely many steps even if columns repeat or outnumber the rows.
    """
    points = series - series.mean(axis=0)
    allowed_gap = _TOLERANCE * (points.mean(axis=1) ** 2).sum()
    weights = np.zeros(points.shape[1])
    weights[(points**2).sum(axis=0).argmin()] = 1
    while True:
        mixed = points @ weights
        slopes = mixed @ points
        if 2 * (mixed @ mixed - slopes.min()) <= allowed_gap:
            return weights
        trial = _add_to_active_set(points, weights, slopes.argmin())
        if not ((points @ trial) ** 2).sum() < (mixed**2).sum():
            return weights
        weights = trial


def _add_to_active_set(
    points: np.ndarray, weights: np.ndarray, newcomer: int
) -> np.ndarray:
    """Move to the best mixture of the used columns and one more, dropping those that reach zero."""
    weights, used = weights.copy(), np.union1d(np.flatnonzero(weights), [newcomer])
    while True:
        origin = points[:, used[0]]
        others = np.linalg.lstsq(points[:, used[1:]] - origin[:, None], -origin)[0]
        target = np.append(1 - others.sum(), others)
        if not (target < 0).any():
            weights[used] = target
            return weights
        falling = used[target < 0]
        steps = weights[falling] / (weights[falling] - target[target < 0])
        weights[used] = np.maximum(
            weights[used] + steps.min() * (target - weights[used]), 0
        )
        weights[falling[steps.argmin()]] = 0
        used = used[used != falling[steps.argmin()]]
