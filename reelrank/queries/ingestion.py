"""Queries that read, validate and load source data."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import quality
from reelrank.plans import ingest, upkeep
from reelrank.runtime import new_work_folder, run_concurrently
from reelrank.sources.csv_files import (
    MOVIES_CSV,
    RATINGS_CSV,
    USERS_CSV,
    Layout,
    archive_file_id,
    parse_archive_records,
    bind_fields,
    cast_fields,
    parse_records,
    read_records,
    unpack_archive,
)
from reelrank.sources.dataset import Dataset
from reelrank.sources.versions import publish_table


def scan_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating files as string columns, mapping fields by each file's own header."""
    return _scan(spark, data_dir, "rating_files", RATINGS_CSV)


def scan_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue files as string columns, keeping quoted titles intact."""
    return _scan(spark, data_dir, "movie_files", MOVIES_CSV)


def scan_users_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user files as string columns."""
    return _scan(spark, data_dir, "user_files", USERS_CSV)


def cast_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rating files and cast ids, rating and timestamp; unparseable values become null."""
    return _cast_archive(spark, data_dir, "rating_files", RATINGS_CSV)


def cast_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalogue files and cast the movie ids."""
    return _cast_archive(spark, data_dir, "movie_files", MOVIES_CSV)


def cast_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the user files and cast the user ids."""
    return _cast_archive(spark, data_dir, "user_files", USERS_CSV)


def ingest_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rating files and return all stored rows, both accepted and quarantined."""
    return _ingest_archive(spark, data_dir, "rating_files", RATINGS_CSV)


def ingest_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the catalogue files and return all stored rows, both accepted and quarantined."""
    return _ingest_archive(spark, data_dir, "movie_files", MOVIES_CSV)


def ingest_users_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the user files and return all stored rows, both accepted and quarantined."""
    return _ingest_archive(spark, data_dir, "user_files", USERS_CSV)


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per rating file that are malformed, unparseable or for unlisted movies."""
    data = Dataset(spark, data_dir)
    archive = data.table("rating_files")
    records = parse_records(parse_archive_records(archive), RATINGS_CSV).select(
        archive_file_id(), "*"
    )
    return quality.validate_rating_files(
        archive.select("file_id"), records, data.movies
    )


def replace_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a stored copy of the catalogue with the incoming one and report changes per movie."""
    data = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "catalogue")
    landing_dir, _ = run_concurrently(
        spark,
        lambda: unpack_archive(data.table("movie_files"), f"{work_dir}/landing"),
        lambda: publish_table(data.movies, f"{work_dir}/movies"),
    )
    return ingest.replace_catalogue(
        landing_dir, f"{work_dir}/movies", f"{work_dir}/quarantine", data.ratings
    )


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return the latest rating per user and movie, with its merge outcome."""
    data = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "merge")
    paths = f"{work_dir}/latest_ratings", f"{work_dir}/quarantine"
    return upkeep.merge_rating_feed(data.ratings, data.feed, *paths).drop("event_id")


def _scan(
    spark: SparkSession, data_dir: str, archive_name: str, layout: Layout
) -> DataFrame:
    files = Dataset(spark, data_dir).table(archive_name)
    landing_dir = unpack_archive(files, new_work_folder(spark, "landing"))
    fields = bind_fields(read_records(spark, landing_dir, layout), layout)
    return fields.select(archive_file_id(), *(field.header for field in layout))


def _cast_archive(
    spark: SparkSession, data_dir: str, archive_name: str, layout: Layout
) -> DataFrame:
    fields = bind_fields(
        parse_archive_records(Dataset(spark, data_dir).table(archive_name)), layout
    )
    columns = [field.column for field in layout]
    return cast_fields(fields, layout).select(archive_file_id(), *columns)


def _ingest_archive(
    spark: SparkSession, data_dir: str, archive_name: str, layout: Layout
) -> DataFrame:
    work_dir = new_work_folder(spark, "ingest")
    landing_dir = unpack_archive(
        Dataset(spark, data_dir).table(archive_name), f"{work_dir}/landing"
    )
    result = ingest.ingest_csv(
        spark, landing_dir, layout, f"{work_dir}/table", f"{work_dir}/quarantine"
    )
    return result.all_lines().select(archive_file_id(), "*").drop("file_name")
