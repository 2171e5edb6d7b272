"""User lookup, registration and audit queries."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import directory
from reelrank.plans import upkeep
from reelrank.runtime import new_work_folder
from reelrank.sources.dataset import Dataset
from reelrank.sources.versions import publish_table


def resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distinct user name in the requests to a user id, or null if unmatched."""
    data = Dataset(spark, data_dir)
    names = data.requests.select("user_name").distinct()
    return directory.resolve_names(names, data.directory).drop("n_matches")


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to a user id, with a match count to flag unknown or ambiguous names."""
    data = Dataset(spark, data_dir)
    distinct_requests = data.requests.select("request_id", "user_name").distinct()
    return directory.resolve_names(distinct_requests, data.directory)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings by users who requested recommendations."""
    data = Dataset(spark, data_dir)
    requesters = directory.lookup_requested_users(data.requests, data.directory)
    return directory.get_user_history(data.ratings, requesters)


def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next free ids to new signups and return an updated, stored directory copy."""
    data = Dataset(spark, data_dir)
    path = new_work_folder(spark, "directory")
    publish_table(data.directory, path)
    return upkeep.register_users(data.table("signups"), data.ratings, path)


def directory_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with duplicate names and whether a request can still resolve to each one."""
    data = Dataset(spark, data_dir)
    return directory.find_directory_conflicts(data.directory, data.ratings)
