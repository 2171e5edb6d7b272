"""Application entry point: train if there is no model yet, otherwise profile and serve."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from reelrank.operators.directory import build_name_index
from reelrank.operators.profile import build_dataset_profile
from reelrank.operators.relational import create_local_dataframe
from reelrank.operators.serving import build_account_index
from reelrank.operators.tuning import Grid
from reelrank.plans.profiling import profile_dataset
from reelrank.plans.serving import serve_requests
from reelrank.plans.training import train_and_save
from reelrank.runtime import run_concurrently
from reelrank.sources.dataset import Dataset
from reelrank.sources.model_store import ModelStore

_PROFILE_METRICS = ("n_ratings", "n_users", "n_movies", "sparsity_pct", "n_joined_rows")
_SUMMARY_SCHEMA = (
    "action string, model_rank int, n_user_vectors bigint, n_movie_vectors bigint, "
    "n_requests bigint, n_answered bigint, n_ratings bigint, n_users bigint, n_movies bigint, "
    "sparsity_pct double, n_joined_rows bigint, n_names bigint, n_servable bigint"
)


def train_or_load(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    output_path: str,
    grid: Grid = Grid(),
) -> DataFrame:
    """Run the application and return a single-row run summary.

    If ``model_path`` holds a complete model, training is skipped: the dataset is profiled and any
    requests are answered. If the directory is missing, empty or partially written, a model is tuned
    and saved, and requests are deferred to the next run. ``n_servable`` counts the names in the
    user directory whose user has both a rating history and a factor vector.
    """
    dataset = Dataset(spark, data_path)
    store = ModelStore(spark, model_path)
    if store.has_model():
        profile, answers = run_concurrently(
            spark,
            lambda: profile_dataset(dataset, output_path),
            lambda: serve_requests(dataset, model_path, output_path),
        )
        action = "loaded"
        request_counts = _count_requests(answers)
    else:
        train_and_save(dataset.ratings, model_path, output_path, grid)
        action, request_counts = "trained", (0, 0)
        profile = build_dataset_profile(
            dataset.ratings, dataset.table_or_empty("movies")
        )
    model = store.load()
    name_index = build_name_index(dataset.table_or_empty("user_directory"))
    account_index = build_account_index(name_index, dataset.ratings, model.user_factors)
    *vector_counts, profile_metrics, name_counts = run_concurrently(
        spark,
        model.user_factors.count,
        model.movie_factors.count,
        profile.select(*_PROFILE_METRICS).first,
        account_index.agg(count("*"), count("features")).first,
    )
    summary = (
        action,
        model.rank,
        *vector_counts,
        *request_counts,
        *profile_metrics,
        *name_counts,
    )
    return create_local_dataframe(spark, [summary], _SUMMARY_SCHEMA)


def _count_requests(answers: DataFrame) -> tuple[int, int]:
    """Count total and valid requests. A valid request counts as answered even with no results."""
    is_valid = col("status").isin("ok", "no_candidates")
    return (
        answers.filter(col("position") <= 1).agg(count("*"), count_if(is_valid)).first()
    )
