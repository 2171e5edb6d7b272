"""Test work folders, checkpointing, and cleanup of caches and session settings."""

import time
from unittest.mock import MagicMock

import pyarrow as pa
import pytest
from pyspark import StorageLevel, TaskContext

from reelrank.runtime import (
    CheckpointQueue,
    cached,
    materialise,
    new_work_folder,
    session_defaults,
    get_shared_folder,
)


def mock_session_without_checkpoint_dir(master: str) -> MagicMock:
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_work_folder(spark, "job")
    second = new_work_folder(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_checkpoint_dir("yarn"))


def test_local_session_gets_default_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    folder = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_cached_dataframe_stays_persisted_until_context_exit(spark):
    df = spark.range(17)
    with cached(df):
        assert materialise(df).count() == 17
        assert df.storageLevel != StorageLevel.NONE
    assert df.storageLevel == StorageLevel.NONE


def test_session_defaults_respect_explicit_config_and_reset_on_exit(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_defaults(spark, {set_key: "3", unset_key: "3"}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


def test_checkpoint_queue_preserves_rows_and_partitioning(spark, capsys):
    queue = CheckpointQueue()
    first_df = queue.add(spark.range(100).repartition(5))
    counts = queue.add(first_df.repartition(3, "id")).groupBy("id").count()
    queue.wait()
    assert sorted(counts.collect()) == [(number, 1) for number in range(100)]
    counts.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_checkpoint_queue_does_not_recompute_upstream_partitions(
    spark, session_settings
):
    session_settings({"spark.sql.adaptive.enabled": "true"})
    n_computed = spark.sparkContext.accumulator(0)

    def delay_and_count(batches):
        time.sleep(1)
        n_computed.add(1)
        yield from batches

    queue = CheckpointQueue()
    first_df = queue.add(
        spark.range(100).repartition(2).mapInArrow(delay_and_count, "id bigint")
    )
    second_df = queue.add(first_df.repartitionByRange(3, "id"))
    queue.wait()
    assert sorted(row.id for row in second_df.collect()) == list(range(100))
    assert n_computed.value == 2
    assert spark.conf.get("spark.sql.adaptive.enabled", None) == "true"


def test_checkpoint_queue_propagates_background_errors(spark):
    queue = CheckpointQueue()
    queue.add(spark.range(3).selectExpr("1 / id"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        queue.wait()


def test_arrow_batch_byte_limit_is_disabled_only_for_short_rows(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def read_byte_limit(batches):
        for _ in batches:
            limit = TaskContext.get().getLocalProperty(config_key)
            yield pa.record_batch({"limit": pa.array([limit], pa.string())})

    queue, df = CheckpointQueue(), spark.range(1)
    short_rows_df = queue.add(
        df.mapInArrow(read_byte_limit, "limit string"), short_rows=True
    )
    default_df = queue.add(df.mapInArrow(read_byte_limit, "limit string"))
    queue.wait()
    assert (short_rows_df.first().limit, default_df.first().limit) == (
        str(2**31 - 1),
        None,
    )
    assert spark.sparkContext.getLocalProperty(config_key) is None
