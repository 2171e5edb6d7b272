"""Streaming jobs that keep the base tables up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reelrank.functions.ratings import is_usable
from reelrank.operators.directory import assign_new_user_ids
from reelrank.operators.feed import PAIR_KEY, precedence
from reelrank.operators.relational import create_local_dataframe
from reelrank.operators.sampling import filter_unusable_ratings, filter_usable_ratings
from reelrank.plans.ingest import sort_lines
from reelrank.runtime import run_concurrently, task_count
from reelrank.sources.csv_files import (
    RATINGS_CSV,
    parse_records,
    tag_text_lines,
    with_headers,
)
from reelrank.sources.dataset import SCHEMAS, create_file_stream_reader
from reelrank.sources.key_index import KeyIndex
from reelrank.sources.versions import KeyedTable, StoredTable
from reelrank.streaming.runner import RunningJob, start

_LATEST_SCHEMA = (
    "user_id bigint, movie_id bigint, event_id bigint, rating float, rated_at timestamp"
)


def ingest_ratings(
    spark: SparkSession,
    csv_dir: str,
    output_path: str,
    interval: str | None = None,
    files_per_batch: int = 10_000,
) -> RunningJob:
    """Append valid lines from new CSV files to ``ratings`` and malformed ones to ``quarantine``."""
    table = StoredTable(
        spark, f"{output_path}/ratings", f"file_name string, {SCHEMAS['ratings']}"
    )
    quarantine = StoredTable(spark, f"{output_path}/quarantine")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = with_headers(batch_df, RATINGS_CSV)
        valid_df, rejected_df = sort_lines(
            parse_records(records, RATINGS_CSV), RATINGS_CSV
        )
        run_concurrently(
            spark,
            lambda: table.append(valid_df, batch_id),
            lambda: quarantine.append(rejected_df, batch_id),
        )

    file_stream = create_file_stream_reader(spark, files_per_batch).text(
        csv_dir, lineSep="\n"
    )
    lines_df = tag_text_lines(file_stream).coalesce(task_count(spark))
    return RunningJob(start(lines_df, ingest_batch, output_path, interval), table.read)


def upsert_latest_ratings(
    feed: DataFrame, output_path: str, interval: str | None = None
) -> RunningJob:
    """Upsert the latest rating for each (user, movie) pair into ``latest_ratings``.

    Unusable events go to ``quarantine``. The streaming state holds the highest-precedence event
    for each pair, so a late-arriving event never overwrites a newer rating.
    """
    spark = feed.sparkSession
    table = KeyedTable(spark, f"{output_path}/latest_ratings", PAIR_KEY, _LATEST_SCHEMA)
    quarantine = KeyedTable(spark, f"{output_path}/quarantine", ["event_id"])
    # Give each unusable event its own grouping key, so it is never compared with other events.
    latest_events = (
        feed.groupBy(
            *PAIR_KEY, when(~is_usable(), col("event_id")).alias("unusable_event")
        )
        .agg(F.max(precedence()).alias("winner"))
        .select(*PAIR_KEY, "winner.event_id", "winner.rating", "winner.rated_at")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: table.upsert(filter_usable_ratings(batch_df), batch_id),
            lambda: quarantine.upsert(filter_unusable_ratings(batch_df), batch_id),
        )

    return RunningJob(
        start(latest_events, upsert_batch, output_path, interval), table.read
    )


def register_users(
    signups: DataFrame,
    ratings: DataFrame,
    directory_path: str,
    output_path: str,
    interval: str | None = None,
) -> RunningJob:
    """Append each new user name to the user directory with the next available id.

    The directory is the only state: replayed or duplicate names are found there and skipped. It is
    indexed by name on startup, so a micro-batch reads only the buckets for its own names. This
    stream must be the directory's only writer while it runs.
    """
    spark = signups.sparkSession
    directory = StoredTable(
        spark, directory_path, SCHEMAS["user_directory"], sole_writer=True
    )
    existing_users = directory.read().select("user_id", "user_name")
    name_index = KeyIndex(existing_users, "user_name")
    user_ids = existing_users.select("user_id").union(ratings.select("user_id"))
    max_id_row = user_ids.agg(F.max("user_id")).first()

    def register_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal max_id_row
        max_id_df = create_local_dataframe(spark, [max_id_row], "user_id bigint")
        new_users = assign_new_user_ids(
            batch_df, name_index.rows_for(batch_df), max_id_df
        )
        directory.append(new_users)
        if not new_users.isEmpty():
            name_index.add(new_users)
            max_id_row = new_users.agg(F.max("user_id")).first()

    return RunningJob(
        start(signups, register_batch, output_path, interval), directory.read
    )
