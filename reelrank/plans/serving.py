"""Jobs that publish recommendations."""

from pyspark.sql import DataFrame, SparkSession

from reelrank import defaults
from reelrank.operators.directory import (
    build_name_index,
    get_recent_history,
    lookup_requested_users,
)
from reelrank.operators.recommend import (
    explode_recommendations,
    flatten_recommendations,
    recommend_top_movies_nested,
    recommend_unseen_movies,
)
from reelrank.operators.relational import skew_aware_join
from reelrank.operators.serving import ListServer, answer_requests
from reelrank.plans.ingest import ingest_csv
from reelrank.plans.training import fit_and_save, quarantine_unusable_ratings
from reelrank.runtime import run_concurrently
from reelrank.sources.csv_files import MOVIES_CSV, RATINGS_CSV, USERS_CSV, Layout
from reelrank.sources.dataset import Dataset
from reelrank.sources.model_store import ModelStore
from reelrank.sources.versions import publish_table


def serve_requests(
    dataset: Dataset,
    model_path: str,
    output_path: str,
    n: int = defaults.N_RECOMMENDATIONS,
    pool_size: int = defaults.CANDIDATE_POOL_SIZE,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Answer ``requests`` with the saved model, defaulting to the dataset's requests.

    Publishes and returns the ``answers`` table. Also publishes the latest ratings of each
    requesting user as ``history_preview``.
    """
    model = ModelStore(dataset.spark, model_path).load()
    requests = dataset.requests if requests is None else requests

    def publish_answers() -> DataFrame:
        tables = dataset.directory, dataset.ratings, dataset.movies
        answers = answer_requests(requests, *tables, model, n, pool_size)
        return publish_table(answers, f"{output_path}/answers")

    def publish_history() -> None:
        history = get_recent_history(
            dataset.ratings, lookup_requested_users(requests, dataset.directory)
        )
        publish_table(history, f"{output_path}/history_preview")

    answers, _ = run_concurrently(dataset.spark, publish_answers, publish_history)
    return answers


def publish_candidate_pools(
    users: DataFrame,
    movie_factors: DataFrame,
    path: str,
    pool_size: int = defaults.CANDIDATE_POOL_SIZE,
) -> DataFrame:
    """Publish each user's top movies as one row with an ordered array and return them flattened."""
    published = publish_table(
        recommend_top_movies_nested(users, movie_factors, pool_size), path
    )
    return flatten_recommendations(explode_recommendations(published))


def refresh_recommendations(
    dataset: Dataset,
    model_path: str,
    output_path: str,
    run_id: str,
    n: int = defaults.N_RECOMMENDATIONS,
) -> DataFrame:
    """Fit and save a model on all ratings, then publish unseen ``recommendations`` for all users.

    A rerun with the same ``run_id`` reuses the model if it was already saved.
    """
    model, _ = run_concurrently(
        dataset.spark,
        lambda: fit_and_save(dataset.ratings, model_path, run_id),
        lambda: quarantine_unusable_ratings(dataset.ratings, output_path),
    )
    recs = recommend_unseen_movies(model, dataset.ratings, dataset.movies, n)
    return publish_table(recs, f"{output_path}/recommendations")


def csv_to_recommendations(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    users_path: str,
    model_path: str,
    output_path: str,
    n: int = defaults.N_RECOMMENDATIONS,
) -> DataFrame:
    """Ingest three CSV inputs as typed tables, fit and save a model, and recommend top movies.

    Publishes and returns ``recommendations``, with one list per user name. Afterwards,
    ``output_path`` can itself be read as a dataset.
    """

    def ingest(csv_path: str, layout: Layout, table_name: str) -> DataFrame:
        paths = f"{output_path}/{table_name}", f"{output_path}/quarantine/{table_name}"
        return ingest_csv(spark, csv_path, layout, *paths).accepted

    model, movies, name_index = run_concurrently(
        spark,
        lambda: fit_and_save(ingest(ratings_path, RATINGS_CSV, "ratings"), model_path),
        lambda: ingest(movies_path, MOVIES_CSV, "movies"),
        lambda: build_name_index(ingest(users_path, USERS_CSV, "user_directory")),
    )
    users = model.user_factors.join(
        name_index.select("user_id").distinct(), "user_id", "left_semi"
    )
    recs = skew_aware_join(
        name_index, ListServer(model.movie_factors, movies, n).top(users), "user_id"
    )
    columns = [
        "user_name",
        "position",
        "user_id",
        "movie_id",
        "title",
        "predicted_rating",
    ]
    return publish_table(recs.select(columns), f"{output_path}/recommendations")
