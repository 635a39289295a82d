"""The simplex against all corners of small programs."""

import itertools

import numpy as np
import pytest

from turnflow.operators import lp


def best_corner(gain, passes, room, low, high):
    n = len(gain)
    sides = np.vstack([passes, np.eye(n), -np.eye(n)])
    limits = np.concatenate([room, high, -low])
    finite = np.flatnonzero(np.isfinite(limits))
    best = -np.inf
    for rows in itertools.combinations(finite, n):
        corner = sides[list(rows)]
        if abs(np.linalg.det(corner)) > 1e-9:
            x = np.linalg.solve(corner, limits[list(rows)])
            if np.all(sides[finite] @ x <= limits[finite] + 1e-7):
                best = max(best, gain @ x)
    return best


@pytest.mark.parametrize("seed", range(60))
def test_optimum_is_the_best_corner(seed, monkeypatch):
    monkeypatch.setattr(lp, "REFRESH", 2)
    rng = np.random.default_rng(seed)
    m, n = 4, 4
    passes = (rng.random((m, n)) < 0.5).astype(float)
    passes[rng.integers(0, m, n), np.arange(n)] = 1.0
    gain = rng.integers(-1, 4, n).astype(float)
    start = rng.integers(0, 4, n).astype(float)
    room = passes @ start + rng.integers(0, 4, m)  # often no room at all
    bound = rng.integers(1, 4)
    low, high = np.maximum(start - bound, 0), start + bound
    if seed % 3 == 0:
        low, high = np.zeros(n), np.full(n, np.inf)
    place, route = np.nonzero(passes)
    x = lp.maximize(gain, route, place, room, low, high, start)
    assert np.all(x >= low - 1e-7) and np.all(x <= high + 1e-7) and np.all(passes @ x <= room + 1e-7)
    assert gain @ x >= gain @ start - 1e-9
    assert gain @ x == pytest.approx(best_corner(gain, passes, room, low, high))


def test_larger_programs_keep_their_limits():
    rng = np.random.default_rng(5)
    m, n = 60, 150
    passes = rng.random((m, n)) < 0.1
    passes[rng.integers(0, m, n), np.arange(n)] = True
    room = rng.integers(0, 200, m).astype(float)
    place, route = np.nonzero(passes)
    gain = passes.sum(axis=0).astype(float)
    x = lp.maximize(gain, route, place, room, np.zeros(n), np.full(n, np.inf), np.zeros(n))
    left = room - passes @ x
    assert x.min() > -1e-7 and left.min() > -1e-6
    # No exchange of prices can beat it: with every location worth 1, all that is left lies where no route can go.
    again = lp.maximize(gain, route, place, room, np.zeros(n), np.full(n, np.inf), np.maximum(x, 0) * (1 - 1e-6))
    assert gain @ again == pytest.approx(gain @ x)


def test_a_route_without_any_limit_is_an_error():
    with pytest.raises(ValueError, match="without a limit"):
        lp.maximize(np.ones(1), np.zeros(0, int), np.zeros(0, int), np.ones(1), np.zeros(1), np.full(1, np.inf), np.zeros(1))
