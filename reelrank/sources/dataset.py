"""Load a movie-rating service's tables by name from a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from reelrank.operators.model import FactorModel
from reelrank.operators.relational import create_local_dataframe
from reelrank.sources.csv_files import (
    MOVIES_CSV,
    RATINGS_CSV,
    REQUESTS_CSV,
    USERS_CSV,
    read_csv,
)
from reelrank.sources.filesystem import FileSystem
from reelrank.sources.versions import StoredTable

_ARCHIVE_SCHEMA = "file_id bigint, content string"

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating float, rated_at timestamp",
    "movies": "movie_id bigint, title string, genres string",
    "user_directory": "user_id bigint, user_name string",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "rec_requests": "request_id bigint, user_name string, list_mode string, requested_at timestamp",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, rating float, "
        "rated_at timestamp, received_at timestamp"
    ),
    "signups": "user_name string, signed_up_at timestamp",
    "rating_files": _ARCHIVE_SCHEMA,
    "movie_files": _ARCHIVE_SCHEMA,
    "user_files": _ARCHIVE_SCHEMA,
    "model_files": "file_id bigint, path string, content binary",
}

_CSV_SOURCES = {
    "ratings": ("ratings.csv", RATINGS_CSV),
    "movies": ("movies.csv", MOVIES_CSV),
    "user_directory": ("users.csv", USERS_CSV),
    "rec_requests": ("requests.csv", REQUESTS_CSV),
}


class Dataset:
    """A directory of tables. Each table is loaded from the first of these sources that exists:

    - ``<table>``, a ``StoredTable`` written by the ingestion and maintenance jobs;
    - ``<table>.parquet``, a Parquet file or directory;
    - ``ratings.csv``, ``movies.csv``, ``users.csv`` or ``requests.csv``, a CSV file or directory,
      parsed into typed columns on read.

    Properties are cached on first access, whereas :meth:`table` resolves the source on every call.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = FileSystem(spark, self.folder)

    def table(self, name: str) -> DataFrame:
        """Read a table with the columns declared in ``SCHEMAS``."""
        path = f"{self.folder}/{name}"
        if (
            self._files.exists(path)
            and (stored_table := StoredTable(self.spark, path)).exists()
        ):
            return stored_table.read().select(
                [field.split()[0] for field in SCHEMAS[name].split(",")]
            )
        if self._files.exists(f"{path}.parquet"):
            return self.spark.read.schema(SCHEMAS[name]).parquet(f"{path}.parquet")
        if name in _CSV_SOURCES:
            file_name, layout = _CSV_SOURCES[name]
            if self._files.exists(f"{self.folder}/{file_name}"):
                return read_csv(self.spark, f"{self.folder}/{file_name}", layout)
        raise FileNotFoundError(f"{self.folder} holds no table {name}")

    def table_or_empty(self, name: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it does not exist."""
        try:
            return self.table(name)
        except FileNotFoundError:
            return create_local_dataframe(self.spark, [], SCHEMAS[name])

    def make_writable(self, name: str) -> str:
        """Return the ``StoredTable`` path, initialising it from Parquet or CSV if needed."""
        stored_table = StoredTable(self.spark, f"{self.folder}/{name}")
        if not stored_table.exists():
            stored_table.replace(self.table(name))
        return f"{self.folder}/{name}"

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a Parquet table as a stream of its existing and newly arriving files."""
        # A streaming source must be a directory or a glob; the braces allow a single file too.
        path = f"{self.folder}/{{{name}.parquet}}"
        return (
            create_file_stream_reader(self.spark, files_per_batch)
            .schema(SCHEMAS[name])
            .parquet(path)
        )

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @cached_property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @cached_property
    def directory(self) -> DataFrame:
        return self.table("user_directory")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table_or_empty("rec_requests")

    @cached_property
    def feed(self) -> DataFrame:
        return self.table("rating_feed")

    @cached_property
    def model(self) -> FactorModel:
        """The pretrained model, loaded from the dataset's user and movie factor tables."""
        return FactorModel(self.table("user_factors"), self.table("movie_factors"))


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that does not skip files with old modification times."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
