"""Test sampled and nested recommendations against a pure Python reference implementation."""

from collections import Counter

import numpy as np
import pytest

from reelrank.operators.serving import ListServer, answer_requests
from reelrank.queries import recommending, streams
from reelrank.sources.dataset import Dataset
from tests.helpers import (
    assert_same_rows,
    solve_nonnegative_ridge,
    read_unique_events,
    group_observations_by_entity,
    collect_ranked_lists,
    read_rows,
    get_usable_triples,
    read_vectors,
)
from tests.serving_rules import ServingValidator, entry_of


@pytest.mark.parametrize(
    "query",
    [
        recommending.batch_recommendations,
        recommending.serve_requests,
        streams.stream_serve_requests,
    ],
    ids=lambda query: query.__name__,
)
def test_every_request_gets_valid_response(spark, data_dir, query):
    ServingValidator(data_dir).check_answers(query(spark, data_dir))


@pytest.mark.parametrize("n, pool_size", [(5, 12), (30, 1)])
def test_responses_respect_list_length_and_pool_size(spark, awkward_dir, n, pool_size):
    data = Dataset(spark, awkward_dir)
    tables = data.requests, data.directory, data.ratings, data.movies
    statuses = ServingValidator(awkward_dir, n, pool_size).check_answers(
        answer_requests(*tables, data.model, n, pool_size)
    )
    assert ("no_candidates" in statuses) == (pool_size == 1)


def test_shuffled_recommendations_are_sampled_from_candidate_pool(spark, data_dir):
    validator = ServingValidator(data_dir)
    recs = collect_ranked_lists(
        "user_id", recommending.shuffled_recommendations(spark, data_dir)
    )
    assert recs.keys() == validator.users.keys() & validator.raters
    for user, rows in recs.items():
        validator.check_draw(user, rows)


def test_sampling_is_uniform_across_candidate_pool_deciles(spark, small_dir):
    validator = ServingValidator(small_dir)
    decile_counts = Counter()
    recs = collect_ranked_lists(
        "user_id", recommending.shuffled_recommendations(spark, small_dir)
    )
    for user, rows in recs.items():
        pool = validator.entries(user)
        decile_counts.update(
            pool.index(entry_of(row)) * 10 // len(pool) for row in rows
        )
    fractions = [decile_counts[decile] / decile_counts.total() for decile in range(10)]
    assert fractions == pytest.approx([0.1] * 10, abs=0.02)


def test_sampling_depends_on_seed_but_not_partitioning(spark, awkward_dir, request):
    data = Dataset(spark, awkward_dir)

    def sample_recommendations(seed: int, n_partitions: int):
        factors = data.model.movie_factors.repartition(n_partitions)
        movies = data.movies.repartition(n_partitions)
        return ListServer(factors, movies, seed=seed).shuffled(data.model.user_factors)

    expected = sample_recommendations(1, 1).toArrow()
    assert (
        not sample_recommendations(2, 1)
        .exceptAll(sample_recommendations(1, 1))
        .isEmpty()
    )
    request.getfixturevalue("as_if_huge")
    assert_same_rows(sample_recommendations(1, 5), expected)


def test_nested_and_exploded_pools_match_flat_pools(spark, data_dir):
    flat = collect_ranked_lists(
        "user_id", recommending.candidate_lists(spark, data_dir)
    )
    pools = {
        u: [(r["movie_id"], r["predicted_rating"]) for r in rows]
        for u, rows in flat.items()
    }
    assert dict(recommending.nested_candidate_lists(spark, data_dir).collect()) == pools
    exploded = collect_ranked_lists(
        "user_id", recommending.exploded_candidate_lists(spark, data_dir)
    )
    for user, pool in pools.items():
        assert [tuple(row["recommendation"].values()) for row in exploded[user]] == pool


def test_new_users_get_top_scoring_unseen_movies(spark, data_dir):
    movie_factors = read_vectors(data_dir, "movie")
    history = read_rows(data_dir, "ratings") + read_unique_events(data_dir)
    observations = group_observations_by_entity(
        get_usable_triples(history), movie_factors
    )
    candidates = movie_factors.keys() & {
        row["movie_id"] for row in read_rows(data_dir, "movies")
    }
    recs = collect_ranked_lists(
        "user_id", recommending.recommend_for_new_users(spark, data_dir)
    )
    assert recs.keys() == observations.keys() - read_vectors(data_dir, "user").keys()
    for user, rows in recs.items():
        vector = solve_nonnegative_ridge(*observations[user])
        unseen = candidates - {
            row["movie_id"] for row in history if row["user_id"] == user
        }
        scores = {movie: movie_factors[movie] @ vector for movie in unseen}
        predicted = [row["predicted_rating"] for row in rows]
        np.testing.assert_allclose(
            predicted, [scores[row["movie_id"]] for row in rows], atol=1e-5
        )
        np.testing.assert_allclose(
            predicted, sorted(scores.values(), reverse=True)[:30], atol=1e-5
        )
