"""Test per-block training steps against the general solver. No Spark session is required."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.kernels import least_squares
from reelrank.kernels.least_squares import solve, solve_normal_equations


def make_random_ratings(n_rows: int) -> tuple[np.ndarray, ...]:
    """Generate arrays of user IDs, movie IDs, split IDs and ratings.

    Some movies have few ratings, and user 0 has duplicate (user, movie) pairs.
    """
    rng = np.random.default_rng(n_rows)
    user_ids = rng.integers(0, 400, n_rows) * (rng.random(n_rows) < 0.9)
    movie_ids = (900 * rng.random(n_rows) ** 2).astype(np.int64)
    return (
        user_ids,
        movie_ids,
        (user_ids + movie_ids) % 3,
        rng.integers(1, 11, n_rows) / 2,
    )


def test_batch_of_small_systems_is_solved_without_linalg_solve(monkeypatch):
    rng = np.random.default_rng(0)
    design = rng.random((500, 7, 10))
    target = rng.normal(size=(500, 1, 7))
    systems = design.mT @ design, (target @ design)[:, 0], np.full(500, 0.01)
    expected = [
        solve_normal_equations(*(a[[n]] for a in systems))[0] for n in range(500)
    ]
    monkeypatch.setattr(least_squares, "_LOCKSTEP_OWNERS", 1)
    monkeypatch.delattr(np.linalg, "solve")
    np.testing.assert_allclose(solve_normal_equations(*systems), expected, atol=1e-8)
