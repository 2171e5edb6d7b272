"""Test that approximate results match exact results within their stated error bounds."""

import math

import numpy as np
import pytest

from reelrank.operators import clustering, neighbours, recommend
from reelrank.operators.model import FactorModel
from reelrank.operators.relational import create_local_dataframe
from reelrank.queries import common_sql, evaluation, profiling, recommending, similarity
from reelrank.sources.dataset import SCHEMAS
from tests.helpers import collect_ranked_lists, run_sql, read_vectors


def make_factor_table(spark, side: str, vectors: dict):
    rows = [(key, vector.tolist()) for key, vector in vectors.items()]
    return create_local_dataframe(spark, rows, SCHEMAS[f"{side}_factors"])


def make_random_vectors(count: int, rank: int, low: float = 0) -> dict[int, np.ndarray]:
    values = np.random.default_rng(count).uniform(low, 1, (count, rank))
    return dict(enumerate(values.astype(np.float32).astype(float)))


def normalise_vectors(vectors: dict) -> dict[int, np.ndarray]:
    return {key: v / np.linalg.norm(v) for key, v in vectors.items() if v.any()}


def compute_recall(
    result, id_column: str, score_column: str, queries: dict, candidates: dict, n: int
) -> float:
    """Validate each ranked list and return the fraction of rows in the exact top ``n``."""
    ranked_lists = collect_ranked_lists("user_id", result)
    assert ranked_lists.keys() == queries.keys()
    matrix = np.array(list(candidates.values()))
    hits = []
    for user, rows in ranked_lists.items():
        exact_scores = dict(zip(candidates, matrix @ queries[user]))
        if candidates is queries:
            del exact_scores[user]
        ids, scores = [row[id_column] for row in rows], [
            row[score_column] for row in rows
        ]
        assert len(set(ids)) == len(rows) == min(n, len(exact_scores))
        np.testing.assert_allclose(
            scores, [exact_scores[key] for key in ids], atol=1e-9
        )
        assert rows == sorted(
            rows, key=lambda row: (-row[score_column], row[id_column])
        )
        threshold = sorted(exact_scores.values())[-len(rows)]
        hits += [score >= threshold - 1e-6 for score in scores]
    return np.mean(hits) if hits else 1.0


def check_segments(result, vectors: dict, n_clusters: int = 20) -> float:
    """Validate a clustering and return the ratio of within-cluster to total sum of squares."""
    points = normalise_vectors(vectors)
    rows = result.collect()
    assert sorted(row.user_id for row in rows) == sorted(points)
    if not rows:
        return 0.0
    matrix = np.array([points[row.user_id] for row in rows])
    labels = np.array([row.segment for row in rows])
    unique_points, inverse = np.unique(matrix.round(9), axis=0, return_inverse=True)
    assert set(labels) == set(range(min(n_clusters, len(unique_points))))
    assert len(set(zip(inverse, labels))) == len(unique_points)
    centroids = np.array(
        [matrix[labels == k].mean(axis=0) for k in range(labels.max() + 1)]
    )
    distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    np.testing.assert_allclose(
        [row.distance for row in rows], assigned_distances, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    return (assigned_distances**2).sum() / max(
        1e-12, ((matrix - matrix.mean(axis=0)) ** 2).sum()
    )


def test_estimated_sparsity_is_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT period, {common_sql.MATRIX_SIZE} FROM (
            SELECT *, strftime(rated_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
                unnest([coalesce(month, 'undated'), 'all']) AS period FROM ratings)
        GROUP BY period"""
    exact = {row["period"]: row for row in run_sql(sql, data_dir).to_pylist()}
    estimates = profiling.approx_sparsity(spark, data_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(exact)
    for row in estimates:
        assert row.n_ratings == exact[row.period]["n_ratings"]
        for column in ("n_users", "n_movies"):
            assert row[column] == pytest.approx(exact[row.period][column], rel=0.05)
        n_cells = row.n_users * row.n_movies
        assert row.sparsity_pct == pytest.approx(100 * (1 - row.n_ratings / n_cells))


def test_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    select = "SELECT abs(error) FROM predicted WHERE error IS NOT NULL ORDER BY 1"
    errors = run_sql(
        common_sql.build_query(common_sql.PREDICTIONS_CTE, select), data_dir
    )[0].to_pylist()
    rows = sorted(evaluation.error_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (pct, len(errors)) for pct in (25, 50, 75, 90, 99)
    ]
    for pct, n, estimate in rows:
        low = math.floor((pct / 100 - 0.001) * n)
        high = math.ceil((pct / 100 + 0.001) * n)
        assert (
            errors[low - 1] <= estimate <= errors[high - 1]
            if errors
            else estimate is None
        )


def test_approximate_neighbours_meet_recall_target(spark, data_dir):
    users = normalise_vectors(read_vectors(data_dir, "user"))
    result = similarity.approx_similar_users(spark, data_dir)
    assert compute_recall(result, "neighbour_id", "similarity", users, users, 10) >= 0.9


@pytest.mark.parametrize("rank", [2, 10, 30])
def test_neighbour_recall_holds_for_unclustered_vectors(spark, rank):
    vectors = make_random_vectors(1500, rank)
    users = normalise_vectors(vectors)
    result = neighbours.find_approx_similar_users(
        make_factor_table(spark, "user", vectors)
    )
    assert compute_recall(result, "neighbour_id", "similarity", users, users, 10) >= 0.9


def test_full_reach_search_is_exact_with_many_duplicate_vectors(spark):
    vectors = make_random_vectors(900, 4)
    vectors |= dict.fromkeys(range(0, 900, 3), vectors[0])
    result = neighbours.find_approx_similar_users(
        make_factor_table(spark, "user", vectors), reach=1
    )
    users = normalise_vectors(vectors)
    assert compute_recall(result, "neighbour_id", "similarity", users, users, 10) == 1


def test_approximate_recommendations_meet_recall_target(spark, data_dir):
    users = read_vectors(data_dir, "user")
    movies = read_vectors(data_dir, "movie")
    result = recommending.approx_top_recommendations(spark, data_dir)
    assert (
        compute_recall(result, "movie_id", "predicted_rating", users, movies, 30) >= 0.9
    )


def test_candidate_set_grows_for_diverse_user_factors(spark):
    users = make_random_vectors(1500, 24, low=-1)
    movies = make_random_vectors(2000, 24, low=-1)
    model = FactorModel(
        make_factor_table(spark, "user", users),
        make_factor_table(spark, "movie", movies),
    )
    result = recommend.recommend_approx_top_movies(model, n=3)
    assert (
        compute_recall(result, "movie_id", "predicted_rating", users, movies, 3) >= 0.9
    )


def test_user_clusters_have_low_within_cluster_variance(spark, data_dir):
    result = similarity.taste_clusters(spark, data_dir)
    assert check_segments(result, read_vectors(data_dir, "user")) <= 0.45


@pytest.mark.parametrize("n_directions", [1, 7, 20, 21])
def test_cluster_count_is_capped_by_distinct_unit_vectors(spark, n_directions):
    vectors = make_random_vectors(n_directions, 3)
    vectors |= dict.fromkeys(range(100, 1100), 2 * vectors[0])
    check_segments(
        clustering.cluster_users(make_factor_table(spark, "user", vectors)), vectors
    )
