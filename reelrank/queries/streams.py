"""Queries that run each streaming job over all available input and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.relational import skew_aware_join
from reelrank.queries.training import install_model
from reelrank.runtime import new_work_folder
from reelrank.sources.csv_files import archive_file_id, unpack_archive
from reelrank.sources.dataset import Dataset
from reelrank.sources.versions import publish_table
from reelrank.streaming import monitoring, personalisation, tables
from reelrank.streaming.serving import LiveRecommender


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rating files from the landing folder and return the successfully parsed rows."""
    work_dir = new_work_folder(spark, "stream")
    landing_dir = unpack_archive(
        Dataset(spark, data_dir).table("rating_files"), f"{work_dir}/landing"
    )
    ratings = tables.ingest_ratings(spark, landing_dir, work_dir).final_output()
    return ratings.select(archive_file_id(), "*").drop("file_name")


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating feed and return the latest rating per user and movie."""
    feed = Dataset(spark, data_dir).stream("rating_feed")
    return tables.upsert_latest_ratings(
        feed, new_work_folder(spark, "stream")
    ).final_output()


def stream_register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream signups into a stored copy of the user directory and return the new users."""
    data = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "stream")
    existing_ids = (
        publish_table(data.directory, f"{work_dir}/directory")
        .select("user_id")
        .distinct()
    )
    job = tables.register_users(
        data.stream("signups"), data.ratings, f"{work_dir}/directory", work_dir
    )
    new_users = skew_aware_join(
        job.final_output().dropna(), existing_ids, "user_id", "left_anti"
    )
    return new_users.select("user_name", "user_id")


def stream_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and sparsity of the rating matrix, including ratings from the feed."""
    data = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "stream")
    return monitoring.track_sparsity(
        data.stream("rating_feed"), data.ratings, work_dir
    ).final_output()


def stream_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's daily prediction error on the feed and the number of scored events."""
    data = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "stream")
    job = monitoring.track_prediction_error(
        data.stream("rating_feed"), data.model, work_dir
    )
    return job.final_output().drop("squared_error")


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 movies liked by the most users in each seven-day sliding window of the feed."""
    feed = Dataset(spark, data_dir).stream("rating_feed")
    return monitoring.track_trending_movies(
        feed, new_work_folder(spark, "stream")
    ).final_output()


def stream_refresh_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the top 30 unseen movies for each user in the model with a rating in the feed."""
    data = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "stream")
    feed = data.stream("rating_feed")
    job = personalisation.refresh_unseen_recommendations(
        feed, data.model, data.ratings, data.movies, work_dir
    )
    return job.final_output()


def stream_update_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the factor vector of each user with a feed rating for a movie in the model."""
    data = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "stream")
    feed = data.stream("rating_feed")
    movie_factors = data.table("movie_factors")
    job = personalisation.update_user_vectors(
        feed, movie_factors, data.ratings, work_dir
    )
    return job.final_output()


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the request stream from a saved copy of the pretrained model; return the responses."""
    data = Dataset(spark, data_dir)
    recommender = LiveRecommender(
        data, install_model(data).path, new_work_folder(spark, "stream")
    )
    return (
        recommender.answer(data.stream("rec_requests"))
        .final_output()
        .drop("model_version")
    )
