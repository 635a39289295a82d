"""A sparse simplex with bounded variables for the per-interval calibration programs.

Each grid cell is its own linear program: route flows within their bounds, against
the vehicles that the measured locations still have room for. The search starts at
any flows that keep the bounds and the counts, such as sampled ones, and only ever
improves on them. Which route passes which location is kept as pairs; only the
inverse of the basis, as wide as the cell has locations, is a full matrix. Spark
runs thousands of these programs in parallel, one per cell.
"""

from __future__ import annotations

import numpy as np

EPS = 1e-9
#: Steps after which the inverse of the basis is computed anew, so that errors do not add up.
REFRESH = 64


def maximize(gain: np.ndarray, route: np.ndarray, place: np.ndarray, room: np.ndarray,
             low: np.ndarray, high: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Flows x with the highest ``gain`` @ x, where low <= x <= high and no place exceeds its ``room``.

    ``route`` and ``place`` are the pairs of a route and a place that it passes, each
    once. ``start`` has to keep all limits. Every route needs a place or a finite
    upper bound. A step moves one flow that raises the gain until it, or a flow or
    place that depends on it, meets a limit.
    """
    n, m = len(gain), len(room)
    columns = np.split(place[np.argsort(route, kind="stable")], np.cumsum(np.bincount(route, minlength=n))[:-1])
    # Behind the flows stand the rooms left at the places; at first these are the basis.
    x = np.concatenate([start, room - np.bincount(place, start[route], m)])
    low, high = np.concatenate([low, np.zeros(m)]), np.concatenate([high, np.full(m, np.inf)])
    worth = np.concatenate([gain, np.zeros(m)])
    basis, inverse, in_basis = np.arange(n, n + m), np.eye(m), np.arange(n + m) >= n
    steps, stuck = 0, False
    while True:
        price = worth[basis] @ inverse
        better = worth - np.concatenate([np.bincount(route, price[place], n), price])
        ways = np.where(in_basis, False, ((better > EPS) & (x < high - EPS)) | ((better < -EPS) & (x > low + EPS)))
        if not ways.any():
            return x[:n]
        # The steepest way is fast; the first one, taken after a step of length 0, never goes in circles.
        enters = int(np.argmax(ways)) if stuck else int(np.argmax(np.where(ways, np.abs(better), 0)))
        column = inverse[:, columns[enters]].sum(axis=1) if enters < n else inverse[:, enters - n]
        up = better[enters] > 0
        slope = column if up else -column
        value, falls, rises = x[basis], slope > EPS, slope < -EPS
        reach = np.full(m, np.inf)
        reach[falls] = (value - low[basis])[falls] / slope[falls]
        reach[rises] = (high[basis] - value)[rises] / -slope[rises]
        reach = np.maximum(reach, 0)
        own = high[enters] - x[enters] if up else x[enters] - low[enters]
        length = min(own, reach.min(initial=np.inf))
        if not np.isfinite(length):
            raise ValueError("a route without a limit")
        x[basis] -= length * slope
        x[enters] += length if up else -length
        stuck = length <= EPS
        if own <= length:
            continue
        tied = np.flatnonzero(reach <= length + EPS)
        leaves = tied[np.argmin(basis[tied])]
        x[basis[leaves]] = low[basis[leaves]] if falls[leaves] else high[basis[leaves]]
        in_basis[[basis[leaves], enters]] = False, True
        basis[leaves], steps = enters, steps + 1
        if steps % REFRESH:
            inverse[leaves] /= column[leaves]
            others = np.arange(m) != leaves
            inverse[others] -= np.outer(column[others], inverse[leaves])
        else:
            matrix = np.zeros((m, m))
            for k, b in enumerate(basis.tolist()):
                matrix[columns[b] if b < n else b - n, k] = 1
            inverse = np.linalg.inv(matrix)
