"""Model import and export in MLlib's folder format, for use with other Spark applications."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.operators.relational import union_all
from reelrank.operators.rollout import compare_models_by_user
from reelrank.plans import application, profiling, serving
from reelrank.runtime import new_work_folder, run_concurrently
from reelrank.sources.csv_files import unpack_archive
from reelrank.sources.dataset import Dataset
from reelrank.sources.filesystem import write_files
from reelrank.sources.mllib_folder import MllibFolder

_CSV_NAMES = {
    "rating_files": "ratings.csv",
    "movie_files": "movies.csv",
    "user_files": "users.csv",
}


def export_model_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved model and return the exported vectors with their id mapping."""
    folder = MllibFolder(spark, new_work_folder(spark, "export"))
    folder.export(Dataset(spark, data_dir).model)
    rank = lit(folder.rank()).alias("model_rank")
    return union_all(
        folder.vectors(side).select(
            lit(side).alias("side"),
            "entity_id",
            "folder_id",
            "renumbered",
            rank,
            "features",
        )
        for side in ("user", "movie")
    )


def import_mllib_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving job with the model in ``model_files`` and return the stored responses."""
    data = Dataset(spark, data_dir)
    return serving.serve_requests(
        data, _unpack_model(data), new_work_folder(spark, "serve")
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model with the candidate in ``model_files`` for each user."""
    data = Dataset(spark, data_dir)
    candidate_model = MllibFolder(spark, _unpack_model(data)).load()
    return compare_models_by_user(data.model, candidate_model, data.movies, data.feed)


def start_from_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application's quick start using only the three CSV inputs and a model folder.

    Shows the previews and the profile, and returns a one-row run summary.
    """
    data = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "start")
    unpack_tasks = (
        partial(unpack_archive, data.table(archive_name), f"{work_dir}/data/{csv_name}")
        for archive_name, csv_name in _CSV_NAMES.items()
    )
    model_path, *_ = run_concurrently(
        spark, partial(_unpack_model, data), *unpack_tasks
    )
    summary = application.train_or_load(
        spark, f"{work_dir}/data", model_path, f"{work_dir}/output"
    )
    profiling.show_profile(spark, f"{work_dir}/output")
    return summary.drop("n_user_vectors", "n_movie_vectors", "n_answered")


def _unpack_model(data: Dataset) -> str:
    return write_files(data.table("model_files"), new_work_folder(data.spark, "model"))
