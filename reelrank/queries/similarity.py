"""User and movie similarity queries."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import clustering, co_rating, neighbours
from reelrank.operators.directory import lookup_requested_users
from reelrank.sources.dataset import Dataset

_VOTING_NEIGHBOURS = 50


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar users for each requesting user."""
    data = Dataset(spark, data_dir)
    requesters = lookup_requested_users(data.requests, data.directory)
    return neighbours.find_similar_users(data.model.user_factors, requesters)


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours per user, without comparing all pairs."""
    return neighbours.find_approx_similar_users(
        Dataset(spark, data_dir).model.user_factors
    )


def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the unseen movies most liked by each requesting user's 50 nearest neighbours."""
    data = Dataset(spark, data_dir)
    requesters = lookup_requested_users(data.requests, data.directory)
    nearest_neighbours = neighbours.find_similar_users(
        data.model.user_factors, requesters, _VOTING_NEIGHBOURS
    )
    return neighbours.recommend_from_neighbours(
        nearest_neighbours, data.ratings, data.movies
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the most similar factors for each catalogue movie."""
    data = Dataset(spark, data_dir)
    return neighbours.find_similar_movies(data.model.movie_factors, data.movies)


def co_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rated movie, return the top ten movies by Jaccard similarity of their raters."""
    return co_rating.find_co_rated_movies(Dataset(spark, data_dir).ratings)


def taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all users in the model into 20 segments by their factor vectors."""
    return clustering.cluster_users(Dataset(spark, data_dir).model.user_factors)
