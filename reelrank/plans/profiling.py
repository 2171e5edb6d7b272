"""Dataset profiling job."""

from pyspark.sql import DataFrame, SparkSession

from reelrank import defaults
from reelrank.operators.catalogue import enrich_ratings
from reelrank.operators.profile import build_dataset_profile, preview_table
from reelrank.runtime import run_concurrently
from reelrank.sources.dataset import Dataset
from reelrank.sources.versions import StoredTable, publish_table


def profile_dataset(
    dataset: Dataset, output_path: str, preview_rows: int = defaults.PREVIEW_ROWS
) -> DataFrame:
    """Publish the single-row ``profile`` and previews of ratings, movies and their join.

    Returns the profile.
    """

    def publish(table_name: str, df: DataFrame) -> DataFrame:
        return publish_table(df, f"{output_path}/{table_name}")

    def publish_rating_previews() -> None:
        preview = publish(
            "ratings_preview", preview_table(dataset.ratings, preview_rows)
        )
        publish(
            "joined_preview",
            preview_table(enrich_ratings(preview, dataset.movies), preview_rows),
        )

    profile, *_ = run_concurrently(
        dataset.spark,
        lambda: publish(
            "profile", build_dataset_profile(dataset.ratings, dataset.movies)
        ),
        lambda: publish("movies_preview", preview_table(dataset.movies, preview_rows)),
        publish_rating_previews,
    )
    return profile


def show_profile(
    spark: SparkSession, output_path: str, n_rows: int = defaults.PREVIEW_ROWS
) -> None:
    """Print the previews and the profile that :func:`profile_dataset` published."""
    for table_name in (
        "ratings_preview",
        "movies_preview",
        "joined_preview",
        "profile",
    ):
        print(table_name.replace("_", " ").capitalize())
        StoredTable(spark, f"{output_path}/{table_name}").read().show(
            n_rows, truncate=60
        )
