"""Recommendation queries, from candidate generation to request serving."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelrank import defaults
from reelrank.operators import recommend
from reelrank.operators.catalogue import attach_titles
from reelrank.operators.directory import lookup_requested_users
from reelrank.operators.explain import explain_lists
from reelrank.operators.feed import union_with_feed
from reelrank.operators.serving import ListServer, answer_requests
from reelrank.plans import serving
from reelrank.queries.training import install_model
from reelrank.runtime import new_work_folder, run_concurrently
from reelrank.sources.csv_files import unpack_archive
from reelrank.sources.dataset import Dataset


def candidate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each requesting user's top 1,000 movies as an array; return one row per candidate."""
    data = Dataset(spark, data_dir)
    path = new_work_folder(spark, "pools")
    return serving.publish_candidate_pools(
        _get_requester_factors(data), data.model.movie_factors, path
    )


def nested_candidate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requesting user's candidate pool as a sorted array of (movie, score) structs."""
    data = Dataset(spark, data_dir)
    return recommend.recommend_top_movies_nested(
        _get_requester_factors(data),
        data.model.movie_factors,
        defaults.CANDIDATE_POOL_SIZE,
    )


def exploded_candidate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the nested candidate pools into one row per candidate struct."""
    return recommend.explode_recommendations(nested_candidate_lists(spark, data_dir))


def flattened_candidate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the exploded candidate structs into top-level columns."""
    return recommend.flatten_recommendations(exploded_candidate_lists(spark, data_dir))


def titled_candidate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the candidate pools to the catalogue. Unmatched movies leave gaps in the ranking."""
    data = Dataset(spark, data_dir)
    candidates = recommend.recommend_top_movies(
        _get_requester_factors(data),
        data.model.movie_factors,
        defaults.CANDIDATE_POOL_SIZE,
    )
    return attach_titles(candidates, data.movies)


def display_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requesting user's top 30 titles and scores for display, without movie ids."""
    data = Dataset(spark, data_dir)
    return (
        ListServer(data.model.movie_factors, data.movies)
        .top(_get_requester_factors(data))
        .drop("movie_id")
    )


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 catalogue movies for each user with factors and a rating history."""
    data = Dataset(spark, data_dir)
    user_factors = recommend.filter_users_with_history(
        data.model.user_factors, data.ratings
    )
    return ListServer(data.model.movie_factors, data.movies).top(user_factors)


def shuffled_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 30 catalogue movies from the top 1,000 for each user with factors and ratings."""
    data = Dataset(spark, data_dir)
    user_factors = recommend.filter_users_with_history(
        data.model.user_factors, data.ratings
    )
    return ListServer(data.model.movie_factors, data.movies).shuffled(user_factors)


def unseen_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 catalogue movies that each user in the model has not rated."""
    data = Dataset(spark, data_dir)
    return recommend.recommend_unseen_movies(data.model, data.ratings, data.movies)


def genre_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five unseen movies per genre for each user in the model."""
    data = Dataset(spark, data_dir)
    return recommend.recommend_by_genre(data.model, data.ratings, data.movies)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each of a user's top 30 unseen movies with the most similar movie they liked."""
    data = Dataset(spark, data_dir)
    model = data.model
    recommendations = recommend.recommend_top_movies(
        model.user_factors, model.movie_factors, seen=data.ratings
    )
    return explain_lists(recommendations, data.ratings, model)


def movie_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each catalogue movie, return the 100 highest-scoring users who have not rated it."""
    data = Dataset(spark, data_dir)
    return recommend.recommend_users_for_movies(data.model, data.ratings, data.movies)


def popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most liked unseen movies for each directory user missing from the model."""
    data = Dataset(spark, data_dir)
    directory_users = data.directory.select("user_id").dropna().distinct()
    cold_start_users = directory_users.join(
        data.model.user_factors, "user_id", "left_anti"
    )
    return recommend.recommend_popular_movies(
        cold_start_users, data.ratings, data.movies
    )


def recommend_for_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 30 unseen movies to each user without factors, based on their initial ratings."""
    data = Dataset(spark, data_dir)
    history = union_with_feed(data.ratings, data.feed)
    return recommend.newcomer_recommendations(data.model, history, data.movies)


def approx_top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate top 30 for each user in the model, scoring only a subset of movies."""
    return recommend.recommend_approx_top_movies(Dataset(spark, data_dir).model)


def batch_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute responses to all requests directly from the input tables, without writing output."""
    data = Dataset(spark, data_dir)
    return answer_requests(
        data.requests, data.directory, data.ratings, data.movies, data.model
    )


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving job on a saved copy of the pretrained model; return the stored responses."""
    data = Dataset(spark, data_dir)
    return serving.serve_requests(
        data, install_model(data).path, new_work_folder(spark, "serve")
    )


def train_then_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh job: fit and save a model, then write 30 unseen catalogue movies per user."""
    data = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "refresh")
    return serving.refresh_recommendations(
        data, f"{work_dir}/model", work_dir, run_id=work_dir
    )


def csv_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three CSV sources, train a model and return the top 30 for each named user."""
    data = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "delivery")
    unpack_actions = (
        partial(unpack_archive, data.table(name), f"{work_dir}/landing/{name}")
        for name in ("rating_files", "movie_files", "user_files")
    )
    landing_dirs = run_concurrently(spark, *unpack_actions)
    return serving.csv_to_recommendations(
        spark, *landing_dirs, f"{work_dir}/model", work_dir
    )


def _get_requester_factors(data: Dataset) -> DataFrame:
    requesters = lookup_requested_users(data.requests, data.directory)
    return data.model.user_factors.join(requesters, "user_id", "left_semi")
