"""Every query with an exact result, against the same result stated in SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelrank.queries import (
    evaluation,
    evaluation_sql,
    ingestion,
    ingestion_sql,
    profiling,
    profiling_sql,
    recommending,
    recommending_sql,
    similarity,
    similarity_sql,
    streams,
    streams_sql,
    training,
    training_sql,
    users,
    users_sql,
)
from tests.helpers import assert_same_rows, run_sql

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython"
)

EXPECTED_SQL = {
    ingestion.scan_ratings_csv: ingestion_sql.RATING_TEXT,
    ingestion.scan_movies_csv: ingestion_sql.MOVIE_TEXT,
    ingestion.scan_users_csv: ingestion_sql.USER_TEXT,
    ingestion.cast_ratings: ingestion_sql.TYPED_RATINGS,
    ingestion.cast_movies: ingestion_sql.TYPED_MOVIES,
    ingestion.cast_users: ingestion_sql.TYPED_USERS,
    ingestion.ingest_ratings_csv: ingestion_sql.INGESTED_RATINGS,
    ingestion.ingest_movies_csv: ingestion_sql.INGESTED_MOVIES,
    ingestion.ingest_users_csv: ingestion_sql.INGESTED_USERS,
    ingestion.validate_rating_files: ingestion_sql.FILE_VALIDATION_REPORT,
    ingestion.replace_catalogue: ingestion_sql.CATALOGUE_CHANGES,
    ingestion.merge_rating_feed: ingestion_sql.MERGED_RATINGS,
    profiling.profile_dataset: profiling_sql.DATASET_PROFILE,
    profiling.preview_ratings: profiling_sql.RATINGS_PREVIEW,
    profiling.enrich_ratings: profiling_sql.ENRICHED_RATINGS,
    profiling.count_ratings: profiling_sql.RATINGS_COUNT,
    profiling.count_distinct_users: profiling_sql.USER_COUNT,
    profiling.count_distinct_movies: profiling_sql.MOVIE_COUNT,
    profiling.sparsity: profiling_sql.MATRIX_SPARSITY,
    profiling.sparsity_by_month: profiling_sql.MONTHLY_SPARSITY,
    profiling.sparsity_by_genre: profiling_sql.GENRE_SPARSITY,
    profiling.heavy_hitters: profiling_sql.HEAVY_HITTERS,
    profiling.user_activity: profiling_sql.USER_ACTIVITY,
    profiling.movie_rating_summary: profiling_sql.MOVIE_SUMMARY,
    profiling.ratings_quality_report: profiling_sql.RATINGS_QUALITY_REPORT,
    users.resolve_names: users_sql.RESOLVED_NAMES,
    users.resolve_requests: users_sql.RESOLVED_REQUESTS,
    users.user_history: users_sql.REQUESTER_HISTORY,
    users.register_users: users_sql.REGISTERED_DIRECTORY,
    users.directory_conflicts: users_sql.NAME_CONFLICTS,
    evaluation.predict_ratings: evaluation_sql.PREDICTIONS,
    evaluation.scored_test_set: evaluation_sql.SCORED_TEST_SET,
    evaluation.cold_start_pairs: evaluation_sql.COLD_START_PAIRS,
    evaluation.overall_rmse: evaluation_sql.OVERALL_ERROR,
    evaluation.holdout_evaluation: evaluation_sql.HOLDOUT_ERROR,
    evaluation.baseline_comparison: evaluation_sql.ERROR_BY_PREDICTOR,
    evaluation.rmse_by_activity: evaluation_sql.ERROR_BY_ACTIVITY,
    evaluation.prediction_calibration: evaluation_sql.CALIBRATION,
    evaluation.model_coverage: evaluation_sql.COVERAGE,
    evaluation.ranking_metrics: evaluation_sql.RANKING_METRICS,
    evaluation.recommendation_exposure: evaluation_sql.EXPOSURE,
    evaluation.top_list_quality: evaluation_sql.RECOMMENDATION_QUALITY,
    evaluation.recommendation_uptake: evaluation_sql.RECOMMENDATION_UPTAKE,
    recommending.candidate_lists: recommending_sql.CANDIDATE_POOLS,
    recommending.flattened_candidate_lists: recommending_sql.CANDIDATE_POOLS,
    recommending.titled_candidate_lists: recommending_sql.TITLED_POOLS,
    recommending.display_lists: recommending_sql.DISPLAY_RECOMMENDATIONS,
    recommending.top_recommendations: recommending_sql.TOP_RECOMMENDATIONS,
    recommending.unseen_recommendations: recommending_sql.UNSEEN_RECOMMENDATIONS,
    recommending.genre_recommendations: recommending_sql.GENRE_RECOMMENDATIONS,
    recommending.explain_recommendations: recommending_sql.EXPLAINED_RECOMMENDATIONS,
    recommending.movie_audiences: recommending_sql.AUDIENCES,
    recommending.popular_fallback: recommending_sql.POPULAR_RECOMMENDATIONS,
    similarity.similar_users: similarity_sql.NEAREST_USERS,
    similarity.neighbour_recommendations: similarity_sql.NEIGHBOUR_VOTES,
    similarity.similar_movies: similarity_sql.NEAREST_MOVIES,
    similarity.co_rated_movies: similarity_sql.RATER_OVERLAP,
    streams.stream_ingest_ratings: streams_sql.LOADED_RATINGS,
    streams.stream_latest_ratings: streams_sql.LATEST_RATINGS,
    streams.stream_sparsity: streams_sql.SPARSITY_WITH_FEED,
    streams.stream_prediction_error: streams_sql.DAILY_ERROR,
    streams.stream_trending_movies: streams_sql.TRENDING_MOVIES,
    streams.stream_refresh_unseen: streams_sql.REFRESHED_RECOMMENDATIONS,
    training.train_test_split: training_sql.SPLIT_RATINGS,
    training.assign_folds: training_sql.RATINGS_WITH_FOLDS,
    training.save_model: training_sql.MODEL_SIZE,
    training.load_model: training_sql.MODEL_WEIGHTS,
    training.bias_baseline: training_sql.BIASES,
    training.train_or_load: training_sql.SERVING_RUN_SUMMARY,
}


@pytest.mark.parametrize("module", sorted({query.__module__ for query in EXPECTED_SQL}))
def test_queries_match_their_sql(spark, data_dir, module, subtests, capsys):
    """A module's queries run side by side, which is faster and shows that they can."""

    def check(query):
        result = query(spark, data_dir)
        assert_same_rows(result, run_sql(EXPECTED_SQL[query], data_dir))
        return result

    with ThreadPoolExecutor(4) as pool:
        checks = {
            q.__name__: pool.submit(check, q)
            for q in EXPECTED_SQL
            if q.__module__ == module
        }
    for name, outcome in checks.items():
        with subtests.test(name):
            outcome.result().explain()
            plan = capsys.readouterr().out
            assert "Physical Plan" in plan
            assert not UNSCALABLE_OPERATOR_PATTERN.findall(plan)
