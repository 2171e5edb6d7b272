"""Test table and model storage."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.recommendation import ALS
from reelrank.operators.relational import create_local_dataframe
from reelrank.sources import key_index, versions
from reelrank.sources.filesystem import FileSystem
from reelrank.sources.versions import KeyedTable, StoredTable

SCHEMA = "key bigint, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


def read_sorted_rows(table: StoredTable) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_replace_and_append(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path))
    table.replace(rows((1, "a")))
    table.append(rows((1, "a"), (2, None)))
    snapshot_df = table.read()
    table.replace(rows((3, "c")))
    assert read_sorted_rows(table) == [(3, "c")]
    assert snapshot_df.count() == 3
    assert len(table.superseded()) == 2


def test_reading_missing_table_raises_unless_schema_is_given(spark, tmp_path):
    assert read_sorted_rows(StoredTable(spark, str(tmp_path / "absent"), SCHEMA)) == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "absent")).read()


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path))
    table.replace(rows((1, "a")))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr("id AS key", "string(1 / (id - 7)) AS value")
        )
    table.append(rows((2, "b")))
    assert read_sorted_rows(table) == [(1, "a"), (2, "b")]


def test_append_is_idempotent_per_batch_id(spark, tmp_path, rows):
    for batch_id in (0, 0, 1, 1):
        StoredTable(spark, str(tmp_path)).append(rows((batch_id, "a")), batch_id)
    assert read_sorted_rows(StoredTable(spark, str(tmp_path))) == [(0, "a"), (1, "a")]


def test_upserts_keep_latest_row_across_compactions(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(versions, "MAX_PARTS", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for step in range(6):
        changes = {step % 2: f"step {step}", step + 10: None}
        table.upsert(rows(*changes.items()))
        expected |= changes
        assert read_sorted_rows(table) == sorted(expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_compaction_skips_large_base_and_detects_replays(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_PARTS", 2)
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value"))
    base_files = set(table.read().inputFiles())
    for batch_id in (0, 1, 1, 2, 2):
        table.append(rows((-1, "a")), batch_id)
    assert table.read().count() == 5003
    assert base_files < set(table.read().inputFiles())
    assert len(table.superseded()) == 4


def test_streaming_append_lists_files_only_for_first_batch(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_PARTS", 2)
    table = StoredTable(spark, str(tmp_path))
    table.append(rows((0, "a")), 0)
    with monkeypatch.context() as patch:
        patch.delattr(FileSystem, "list_names")
        for batch_id in (1, 2, 2, 3):
            table.append(rows((batch_id, "a")), batch_id)
        assert read_sorted_rows(table) == [(batch_id, "a") for batch_id in range(4)]
    assert read_sorted_rows(StoredTable(spark, str(tmp_path))) == read_sorted_rows(
        table
    )


def test_key_index_prunes_buckets_and_finds_added_rows(spark, rows, monkeypatch):
    monkeypatch.setattr(key_index, "BUCKET_ROWS", 50)
    monkeypatch.setattr(key_index, "MAX_ADDITIONS", 1)
    index = key_index.KeyIndex(rows(*((key, "old") for key in range(1000))), "key")
    lookup_rows = [(7, "old"), (2000, "new"), (3000, "newer")]
    for new_row in lookup_rows[1:]:
        index.add(rows(new_row))
    result = index.rows_for(rows(*lookup_rows)).collect()
    assert set(lookup_rows) <= set(result)
    assert len(result) < 250
