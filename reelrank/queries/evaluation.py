"""Queries that evaluate the dataset's saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from reelrank.functions.ratings import rmse
from reelrank.operators import evaluation, list_metrics, rollout
from reelrank.operators.feed import union_with_feed
from reelrank.operators.sampling import split_ratings, filter_usable_ratings
from reelrank.operators.serving import TOP_MODE, ListServer, validate_request_batch
from reelrank.runtime import materialise
from reelrank.sources.dataset import Dataset


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ratings row that the model can score, with its prediction."""
    data = Dataset(spark, data_dir)
    return data.model.predict(data.ratings.drop("rated_at"))


def scored_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows with their predictions, dropping cold-start pairs."""
    data = Dataset(spark, data_dir)
    return data.model.predict(split_ratings(data.ratings)[1])


def cold_start_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated user-movie pairs that cannot be scored, and which vector is missing."""
    data = Dataset(spark, data_dir)
    return data.model.cold_pairs(data.ratings)


def overall_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's root mean squared error over all usable ratings that it can score."""
    data = Dataset(spark, data_dir)
    scored = data.model.predict(filter_usable_ratings(data.ratings))
    return scored.agg(count("*").alias("n_scored"), rmse().alias("rmse"))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's RMSE on the test set, with total and scored row counts."""
    data = Dataset(spark, data_dir)
    return evaluation.holdout_error(data.model, split_ratings(data.ratings)[1])


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with the global, user and movie mean baselines on the same test rows."""
    data = Dataset(spark, data_dir)
    return evaluation.compare_with_averages(data.model, *split_ratings(data.ratings))


def rmse_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE by user activity and movie popularity."""
    data = Dataset(spark, data_dir)
    return evaluation.rmse_by_activity(data.model, data.ratings)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings in half-star prediction buckets."""
    data = Dataset(spark, data_dir)
    return evaluation.calibration(data.model, data.ratings)


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of the absolute error."""
    data = Dataset(spark, data_dir)
    return evaluation.error_quantiles(data.model, data.ratings)


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's coverage of the users and movies in the ratings and the feed."""
    data = Dataset(spark, data_dir)
    return evaluation.model_coverage(
        data.model, union_with_feed(data.ratings, data.feed)
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's precision, recall and NDCG at 30 against relevant held-out movies."""
    data = Dataset(spark, data_dir)
    return list_metrics.ranking_metrics(data.model, *split_ratings(data.ratings))


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each catalogue movie's top-30 appearances and distinct raters."""
    data = Dataset(spark, data_dir)
    return list_metrics.recommendation_exposure(data.model, data.ratings, data.movies)


def top_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user's unfiltered top 30: seen and unlisted movies, diversity and popularity."""
    data = Dataset(spark, data_dir)
    return list_metrics.top_list_quality(data.model, data.ratings, data.movies)


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings of recommended and other movies in the week after each served top-N list."""
    data = Dataset(spark, data_dir)
    validated = validate_request_batch(
        data.requests, data.directory, data.ratings, data.model
    )
    top_requests = validated.filter(
        (col("status") == "ok") & (col("list_mode") == TOP_MODE)
    )
    user_factors = top_requests.select("user_id", "features").distinct()
    recommendations = ListServer(data.model.movie_factors, data.movies).top(
        user_factors
    )
    timestamps = data.requests.select("request_id", "requested_at").distinct()
    served = materialise(
        top_requests.select("request_id", "user_id").join(timestamps, "request_id")
    )
    return rollout.compute_recommendation_uptake(
        served, recommendations, data.feed, data.ratings
    )
