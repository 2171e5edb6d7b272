"""Test numerical kernels against brute-force references. No Spark session is required."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.kernels import least_squares
from reelrank.kernels.least_squares import Evidence, compress_ratings, solve
from reelrank.kernels.selection import top_k_per_row, sample_without_replacement
from tests.helpers import solve_nonnegative_ridge

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)
seeds = st.integers(0, 2**32)


def make_random_evidence(
    rng: np.random.Generator, counts: list[int], rank: int
) -> Evidence:
    entity = rng.permutation(np.arange(len(counts)).repeat(counts))
    factors = rng.random((40, rank)) * (rng.random((40, rank)) < 0.6)
    weight = rng.integers(1, 4, len(entity))
    rating = rng.integers(-2, 11, len(entity)) / 2
    return Evidence(
        entity, rng.integers(0, 40, len(entity)), weight.astype(float), rating, factors
    )


@deterministic_settings
@given(seeds, st.integers(1, 700), st.integers(1, 40), st.sampled_from([2, 10, 10_000]))
def test_top_k_per_row_matches_full_sort(seed, n_columns, k, n_values):
    rng = np.random.default_rng(seed)
    scores = rng.integers(-n_values, n_values, (5, n_columns)).astype(float)
    scores[rng.random(scores.shape) < np.array([[0], [0.1], [0.9], [0.99], [1]])] = (
        -np.inf
    )
    expected = [
        (row, position, column)
        for row, values in enumerate(scores)
        for position, column in enumerate(
            np.argsort(-values, kind="stable")[:k], start=1
        )
        if values[column] > -np.inf
    ]
    assert list(zip(*top_k_per_row(scores, k))) == expected


@deterministic_settings
@given(seeds, st.integers(0, 50), st.integers(1, 30))
def test_sampled_indices_are_distinct_and_in_range(seed, size, n):
    sample = sample_without_replacement(np.array([seed]), np.array([size]), n)[0, :size]
    assert len(set(sample)) == min(size, n)
    assert set(sample) <= set(range(size))


def test_ordered_samples_are_uniformly_distributed():
    samples = sample_without_replacement(
        np.arange(-30_000, 30_000), np.full(60_000, 5), 3
    )
    counts = Counter(map(tuple, samples))
    assert len(counts) == 60
    assert all(abs(count - 1000) < 130 for count in counts.values())


@deterministic_settings
@given(seeds, st.integers(1, 12))
def test_solve_matches_coordinate_descent(seed, rank):
    counts = [1, 2, 0, 3, rank, rank + 1, 11, 12, 90]
    observations = make_random_evidence(np.random.default_rng(seed), counts, rank)
    vectors = solve(observations, len(counts), 0.1)
    assert np.isnan(vectors[2]).all()
    for entity in np.flatnonzero(counts):
        group = observations.take(observations.owner == entity)
        rows = np.arange(counts[entity]).repeat(group.weight.astype(int))
        expected = solve_nonnegative_ridge(
            group.partner_vectors[group.partner[rows]], group.rating[rows]
        )
        np.testing.assert_allclose(vectors[entity], expected, atol=1e-6)


@pytest.mark.parametrize("rank", [50, 200])
@pytest.mark.parametrize("reg_param", [0.001, 0.1])
def test_solutions_are_optimal_at_hyperparameter_extremes(rank, reg_param):
    counts = [1, 5, 30, 60, 150, 400]
    observations = make_random_evidence(np.random.default_rng(rank), counts, rank)
    for entity, vector in enumerate(solve(observations, len(counts), reg_param)):
        group = observations.take(observations.owner == entity)
        factors = group.partner_vectors[group.partner]
        residuals = group.weight * (factors @ vector - group.rating)
        gradient = residuals @ factors / group.weight.sum() + reg_param * vector
        assert np.abs(np.minimum(vector, gradient)).max() < 1e-7


@deterministic_settings
@given(seeds, st.integers(1, 40), st.floats(0, 1))
def test_warm_start_does_not_change_solution(seed, rank, positive_fraction):
    rng = np.random.default_rng(seed)
    observations = make_random_evidence(rng, [1, 3, 3, 20, 20, 90], rank)
    warm_started = solve(
        observations, 6, 0.01, rng.random((6, rank)) < positive_fraction
    )
    np.testing.assert_allclose(warm_started, solve(observations, 6, 0.01), atol=1e-7)


@pytest.mark.parametrize("rank", [10, 100])
def test_unconverged_pivoting_falls_back_to_active_set_and_warns(monkeypatch, rank):
    observations = make_random_evidence(
        np.random.default_rng(rank), [5, 30, 30, 60, 400], rank
    )
    optimal = solve(observations, 5, 0.001)
    monkeypatch.setattr(least_squares, "PIVOT_STEPS", 1)
    with pytest.warns(RuntimeWarning, match=r"\d vectors needed the active-set method"):
        fallback_solution = solve(observations, 5, 0.001)
    np.testing.assert_allclose(fallback_solution, optimal, atol=1e-7)


@pytest.mark.filterwarnings("ignore:.*active-set method")
@pytest.mark.parametrize("scale", [0, 1e10, 1e20])
def test_extreme_magnitudes_give_finite_nonnegative_vectors(scale):
    observations = make_random_evidence(
        np.random.default_rng(3), [1, 5, 9, 12, 30] * 20, 10
    )
    observations.rating[::7] *= scale
    observations.partner_vectors[::5] *= scale
    vectors = solve(compress_ratings(observations), 100, 0.001)
    assert np.isfinite(vectors).all() and (vectors >= 0).all()


@deterministic_settings
@given(seeds, st.integers(1, 8))
def test_compression_bounds_row_count_and_preserves_solution(seed, rank):
    observations = make_random_evidence(
        np.random.default_rng(seed), [3, 5000, 20, 300], rank
    )
    observations.partner_vectors[:, 0] = 0
    compressed = compress_ratings(observations)
    assert np.bincount(compressed.owner).max() <= 2 * (rank + 1)
    np.testing.assert_allclose(
        solve(compressed, 4, 0.01), solve(observations, 4, 0.01), atol=1e-7
    )


def test_small_active_set_changes_do_not_rebuild_gram_matrix():
    matmul_costs = []

    class CountingArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs, **kwargs):
            if "out" in kwargs:
                kwargs["out"] = tuple(map(np.asarray, kwargs["out"]))
            result = getattr(ufunc, method)(*map(np.asarray, inputs), **kwargs)
            if ufunc is np.matmul:
                matmul_costs.append(result.size * inputs[0].shape[-1])
            return result.view(CountingArray) if result.ndim else result

    observations = make_random_evidence(np.random.default_rng(0), [30] * 20, 200)
    optimal = solve(observations, 20, 0.01)
    initial_mask = optimal > optimal.min(
        axis=1, where=optimal > 0, initial=np.inf, keepdims=True
    )
    instrumented = observations._replace(
        partner_vectors=observations.partner_vectors.view(CountingArray)
    )
    np.testing.assert_allclose(
        solve(instrumented, 20, 0.01, initial_mask), optimal, atol=1e-9
    )
    assert 1 <= sum(matmul_costs) / (20 * 30 * 30 * 200) < 1.5


@pytest.mark.parametrize("scale", [1e3, 1e9])
def test_dropping_large_component_preserves_precision(scale):
    rng = np.random.default_rng(0)
    factors = rng.random((8, 100))
    rating = np.append(-1.0, np.full(7, 4.0))
    factors[0], factors[:, 0] = factors[0] / 10, 0
    observations = Evidence(np.zeros(8, int), np.arange(8), np.ones(8), rating, factors)
    optimal = solve(observations, 1, 0.1)
    factors[0, 0] = scale
    initial_mask = (optimal > 0) | (np.arange(100) == 0)
    np.testing.assert_allclose(
        solve(observations, 1, 0.1, initial_mask), optimal, atol=1e-9
    )
