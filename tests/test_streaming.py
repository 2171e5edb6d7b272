"""Test that streaming jobs produce correct output regardless of batching, and recover from crashes.

Each job receives its input in three out-of-order batches, with duplicates across batches. During
the second batch, the job crashes after writing its output but before Spark commits the batch, so
the restart replays a batch that has already been written.
"""

import threading
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from reelrank.queries import streams, streams_sql, users_sql
from reelrank.queries.common_sql import build_query
from reelrank.sources.dataset import Dataset
from reelrank.sources.filesystem import FileSystem
from reelrank.sources.versions import KeyedTable, StoredTable, publish_table
from reelrank.streaming import monitoring, personalisation, tables
from reelrank.streaming.runner import RunningJob
from tests.helpers import (
    assert_optimal_vectors,
    assert_same_rows,
    read_unique_events,
    group_observations_by_entity,
    read_rows,
    run_sql,
    get_usable_triples,
    read_vectors,
)
from tests.sample_data import NEW_YEAR, make_arrow_table, write_tables


@pytest.fixture
def data(spark, awkward_dir, session_settings):
    session_settings({"spark.sql.shuffle.partitions": "2"})
    return Dataset(spark, awkward_dir)


@pytest.fixture
def inbox(spark, tmp_path):
    return Dataset(spark, str(tmp_path / "inbox"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def write_input_batch(inbox: Dataset, table_name: str, rows: list[tuple]) -> None:
    input_dir = Path(inbox.folder, f"{table_name}.parquet")
    input_dir.mkdir(parents=True, exist_ok=True)
    if table_name == "rating_files":
        for file_id, content in rows:
            (input_dir / f"{file_id}.csv").write_bytes(content.encode())
    else:
        staging_path = input_dir / ".draft"
        pq.write_table(make_arrow_table(table_name, rows), staging_path)
        staging_path.rename(input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


def split_into_three_batches(data: Dataset, table_name: str) -> list[list[tuple]]:
    rows = [tuple(row.values()) for row in read_rows(data.folder, table_name)]
    return [rows[batch_index::3] for batch_index in range(3)]


@pytest.fixture
def run_with_crash(data, inbox, monkeypatch):
    """Return a function that runs a job with an injected crash and returns its output per batch."""
    original_create_text = FileSystem.create_text

    def commit_then_crash(fs, path, text):
        original_create_text(fs, path, text)
        raise OSError("crashed for the test")

    def run(table_name: str, start_job: Callable[[], RunningJob]) -> list[DataFrame]:
        outputs = []
        for rows in split_into_three_batches(data, table_name):
            write_input_batch(inbox, table_name, rows)
            if len(outputs) == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(FileSystem, "create_text", commit_then_crash)
                    with pytest.raises(
                        StreamingQueryException, match="crashed for the test"
                    ):
                        start_job().final_output()
            outputs.append(start_job().final_output())
        return outputs

    return run


def assert_new_users(new_users: list[tuple], data_dir: str) -> None:
    """Assert that the expected names and IDs are present, ignoring which ID each name has."""
    expected = run_sql(build_query(users_sql.NEW_USERS_CTE, "FROM new_users"), data_dir)
    assert sorted(row.user_name for row in new_users) == sorted(
        expected["user_name"].to_pylist()
    )
    assert sorted(row.user_id for row in new_users) == sorted(
        expected["user_id"].to_pylist()
    )


def assert_user_vectors(result_df: DataFrame, data_dir: str) -> None:
    movie_vectors = read_vectors(data_dir, "movie")
    events = get_usable_triples(read_unique_events(data_dir))
    observations = group_observations_by_entity(
        get_usable_triples(read_rows(data_dir, "ratings")) + events, movie_vectors
    )
    expected = {
        user_id: observations[user_id]
        for user_id in group_observations_by_entity(events, movie_vectors)
    }
    rows = result_df.collect()
    assert len(rows) == len(expected)
    assert_optimal_vectors({row.user_id: row for row in rows}, expected)


def test_ingests_ratings_and_quarantines_malformed_lines(
    spark, data, inbox, output, run_with_crash
):
    input_dir = f"{inbox.folder}/rating_files.parquet"
    *_, final_df = run_with_crash(
        "rating_files", lambda: tables.ingest_ratings(spark, input_dir, output)
    )
    expected = run_sql(streams_sql.LOADED_RATINGS, data.folder)
    assert_same_rows(final_df.drop("file_name"), expected.drop_columns("file_id"))
    rejected_lines = [
        row.line for row in StoredTable(spark, f"{output}/quarantine").read().collect()
    ]
    assert len(rejected_lines) == 12
    assert rejected_lines.count("userId,movieId,rating,timestamp") == 2


def test_upserts_latest_ratings_and_quarantines_invalid_events(
    spark, data, inbox, output, run_with_crash
):
    def start_job():
        return tables.upsert_latest_ratings(inbox.stream("rating_feed"), output)

    *_, final_df = run_with_crash("rating_feed", start_job)
    assert_same_rows(final_df, run_sql(streams_sql.LATEST_RATINGS, data.folder))
    events = read_unique_events(data.folder)
    quarantine = KeyedTable(spark, f"{output}/quarantine", ["event_id"])
    assert quarantine.read().count() == len(events) - len(get_usable_triples(events))


def test_tracks_sparsity(data, inbox, output, run_with_crash):
    def start_job():
        return monitoring.track_sparsity(
            inbox.stream("rating_feed"), data.ratings, output
        )

    *_, final_df = run_with_crash("rating_feed", start_job)
    assert_same_rows(final_df, run_sql(streams_sql.SPARSITY_WITH_FEED, data.folder))


def test_tracks_prediction_error(data, inbox, output, run_with_crash):
    def start_job():
        return monitoring.track_prediction_error(
            inbox.stream("rating_feed"), data.model, output
        )

    *_, final_df = run_with_crash("rating_feed", start_job)
    assert_same_rows(
        final_df.drop("squared_error"), run_sql(streams_sql.DAILY_ERROR, data.folder)
    )


def test_tracks_trending_movies(data, inbox, output, run_with_crash):
    def start_job():
        return monitoring.track_trending_movies(
            inbox.stream("rating_feed"), output, n=3
        )

    *_, final_df = run_with_crash("rating_feed", start_job)
    top_three_sql = f"FROM ({streams_sql.TRENDING_MOVIES}) WHERE position <= 3"
    assert_same_rows(final_df, run_sql(top_three_sql, data.folder))


def test_refreshes_unseen_recommendations(data, inbox, output, run_with_crash):
    def start_job():
        rating_stream = inbox.stream("rating_feed")
        return personalisation.refresh_unseen_recommendations(
            rating_stream, data.model, data.ratings, data.movies, output
        )

    *_, final_df = run_with_crash("rating_feed", start_job)
    assert_same_rows(
        final_df, run_sql(streams_sql.REFRESHED_RECOMMENDATIONS, data.folder)
    )


def test_deletes_recommendations_when_user_has_seen_all_movies(
    spark, tmp_path, inbox, output
):
    data_dir = write_tables(
        tmp_path / "data",
        movies=[(1, "A", None), (2, "B", None)],
        user_factors=[(7, [1.0])],
        movie_factors=[(1, [2.0]), (2, [1.0])],
    )
    data = Dataset(spark, data_dir)
    for movie_id, expected in ((1, [(7, 1, 2, 1.0)]), (2, [])):
        write_input_batch(
            inbox, "rating_feed", [(movie_id, 7, movie_id, None, None, NEW_YEAR)]
        )
        rating_stream = inbox.stream("rating_feed")
        job = personalisation.refresh_unseen_recommendations(
            rating_stream, data.model, data.ratings, data.movies, output
        )
        assert job.final_output().collect() == expected


def test_updates_user_vectors(data, inbox, output, run_with_crash):
    def start_job():
        rating_stream = inbox.stream("rating_feed")
        movie_factors = data.model.movie_factors
        return personalisation.update_user_vectors(
            rating_stream, movie_factors, data.ratings, output
        )

    *_, final_df = run_with_crash("rating_feed", start_job)
    assert_user_vectors(final_df, data.folder)


def test_updates_user_vectors_from_single_batch(spark, data_dir):
    assert_user_vectors(streams.stream_update_user_vectors(spark, data_dir), data_dir)


def test_assigned_user_ids_are_stable_across_batches(
    data, inbox, output, run_with_crash
):
    existing_users_df = publish_table(data.directory, f"{output}/users")

    def start_job():
        signups = inbox.stream("signups")
        return tables.register_users(signups, data.ratings, f"{output}/users", output)

    first_df, _, final_df = run_with_crash("signups", start_job)
    assert first_df.exceptAll(final_df).isEmpty()
    assert_new_users(final_df.exceptAll(existing_users_df).collect(), data.folder)


def test_registers_new_users_from_single_batch(spark, data_dir):
    assert_new_users(streams.stream_register_users(spark, data_dir).collect(), data_dir)
