"""Test that fitted models satisfy their optimality conditions and predict held-out ratings."""

from collections import Counter

import numpy as np
import pytest
from reelrank.functions.ratings import rmse
from reelrank.operators import mllib
from reelrank.operators.mllib import fit_with_mllib
from reelrank.operators.sampling import (
    assign_folds,
    split_ratings,
    filter_usable_ratings,
)
from reelrank.queries import training
from reelrank.sources.dataset import Dataset
from tests.helpers import (
    assert_optimal_vectors,
    solve_nonnegative_ridge,
    transpose_triples,
    group_observations_by_entity,
    read_rows,
    get_usable_triples,
    read_vectors,
)
from tests.sample_data import GUEST_USER_ID, write_tables


def collect_by_side(result) -> tuple[dict, dict]:
    rows = result.collect()
    return tuple(
        {r.entity_id: r for r in rows if r.side == side} for side in ("user", "movie")
    )


def features(rows: dict) -> dict[int, np.ndarray]:
    return {key: np.array(row.features) for key, row in rows.items()}


def assert_optimal_users(
    triples: list, users: dict, movies: dict, tolerance: float
) -> None:
    observations_by_user = group_observations_by_entity(triples, features(movies))
    for side, rows in enumerate((users, movies)):
        assert rows.keys() == {triple[side] for triple in triples}
        assert all(
            len(row.features) == 10 and min(row.features) >= 0 for row in rows.values()
        )
    for user, vector in features(users).items():
        movie_factors, ratings = observations_by_user[user]
        gradient = (movie_factors @ vector - ratings) @ movie_factors / len(
            ratings
        ) + 0.1 * vector
        assert np.abs(np.minimum(vector, gradient)).max() < tolerance


def test_user_factors_are_optimal_given_movie_factors(spark, data_dir):
    triples = get_usable_triples(read_rows(data_dir, "ratings"))
    users, movies = collect_by_side(training.fit_factor_model(spark, data_dir))
    for side, rows in enumerate((users, movies)):
        counts = Counter(triple[side] for triple in triples)
        assert {key: row.n_ratings for key, row in rows.items()} == counts
    assert_optimal_users(triples, users, movies, 1e-5)


def test_mllib_factors_are_optimal_after_restoring_original_ids(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(mllib, "MAX_USER_ROWS", 50)
    train = split_ratings(Dataset(spark, awkward_dir).ratings)[0].drop("rated_at")
    users, movies = collect_by_side(training.fit_mllib_model(spark, awkward_dir))
    assert_optimal_users(train.collect(), users, movies, 1e-4)
    rows_per_index = Counter(
        row.user for row in mllib.index_ratings(train)[2].collect()
    )
    assert (
        max(rows_per_index.values())
        < 100
        < train.filter(f"user_id = {GUEST_USER_ID}").count()
    )


def test_backtest_is_empty_without_ratings(spark, empty_dir):
    assert training.temporal_backtest(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "data_dir", ["awkward", "awkward_as_if_huge", "empty"], indirect=True
)
def test_warm_start_matches_sequential_als(spark, data_dir):
    users, movies = read_vectors(data_dir, "user"), read_vectors(data_dir, "movie")
    triples = get_usable_triples(read_rows(data_dir, "ratings"))
    triples = [(u, m, rating) for u, m, rating in triples if u in users and m in movies]
    history = sorted(training.warm_start_refit(spark, data_dir).collect())
    assert [row.round_no for row in history] == list(range(11))
    for _, objective, train_rmse in history:
        squared_errors = [
            (rating - users[u] @ movies[m]) ** 2 for u, m, rating in triples
        ]
        penalty = 0.1 * sum(
            users[u] @ users[u] + movies[m] @ movies[m] for u, m, _ in triples
        )
        assert objective == pytest.approx(sum(squared_errors) + penalty, rel=1e-6)
        assert train_rmse == (
            pytest.approx(np.sqrt(np.mean(squared_errors)), rel=1e-6)
            if triples
            else None
        )
        observations_by_movie = group_observations_by_entity(
            transpose_triples(triples), users
        )
        movies = {
            m: solve_nonnegative_ridge(*obs) for m, obs in observations_by_movie.items()
        }
        users = {
            u: solve_nonnegative_ridge(*obs)
            for u, obs in group_observations_by_entity(triples, movies).items()
        }


def test_fold_in_vectors_minimise_loss(spark, data_dir):
    users = read_vectors(data_dir, "user")
    movies = read_vectors(data_dir, "movie")
    triples = get_usable_triples(read_rows(data_dir, "ratings"))
    new_users, new_movies = collect_by_side(training.fold_in_vectors(spark, data_dir))
    new_user_triples = [triple for triple in triples if triple[0] not in users]
    new_movie_triples = [
        triple for triple in transpose_triples(triples) if triple[0] not in movies
    ]
    assert_optimal_vectors(
        new_users, group_observations_by_entity(new_user_triples, movies)
    )
    assert_optimal_vectors(
        new_movies, group_observations_by_entity(new_movie_triples, users)
    )


@pytest.mark.parametrize("rank", [1, 15, 50])
def test_fold_in_supports_any_rank(spark, tmp_path, rank):
    rng = np.random.default_rng(rank)
    movies = dict(enumerate(rng.integers(0, 8, (30, rank)) / 8))
    triples = [(n % 3, n, 1 + n % 4) for n in range(30)]
    data_dir = write_tables(
        tmp_path,
        ratings=[(*triple, None) for triple in triples],
        movie_factors=[(movie, vector.tolist()) for movie, vector in movies.items()],
    )
    users, _ = collect_by_side(training.fold_in_vectors(spark, data_dir))
    assert_optimal_vectors(users, group_observations_by_entity(triples, movies))
