"""Test reading CSV files large enough to span multiple input splits. All data is synthetic."""

import gzip
from collections import Counter

import pytest

from reelrank.sources import csv_files
from reelrank.sources.csv_files import RATINGS_CSV, read_csv

HEADERS = {
    "a.csv": "userId,movieId,rating",
    "b.csv": "\ufeffrating,note,movieId,userId",
}


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_each_split_is_parsed_with_its_source_file_header(
    spark, tmp_path, monkeypatch, session_settings, newline
):
    monkeypatch.setattr(csv_files, "MAX_WHOLE_FILE_BYTES", 100)
    session_settings({"spark.sql.files.maxPartitionBytes": "1000"})
    records_by_file = {
        "a.csv": [f"{n},{n + 1},2.5" for n in range(400)],
        "b.csv": [f'4,"x, y",{n + 1},{n}' for n in range(400)],
    }
    for name, records in records_by_file.items():
        repeated_header = HEADERS[name].lstrip("\ufeff")
        lines = [HEADERS[name], *records[:300], repeated_header, "", *records[300:]]
        (tmp_path / name).write_bytes(newline.join(lines).encode())
    (tmp_path / "small.csv.gz").write_bytes(
        gzip.compress(b"movieId,rating,userId\n7,1,8\n")
    )

    ratings = read_csv(spark, str(tmp_path), RATINGS_CSV).drop("rated_at")
    rows = ratings.collect()
    expected = [(n, n + 1, rating) for n in range(400) for rating in (2.5, 4.0)] + [
        (8, 7, 1.0)
    ]
    assert ratings.rdd.getNumPartitions() > 10
    assert rows.count((None, None, None)) == 2
    assert sorted(row for row in rows if row.user_id is not None) == sorted(expected)


@pytest.mark.parametrize("whole_file_bytes", [100, 1 << 20])
def test_repeated_invalid_header_is_parsed_as_a_record_at_any_file_size(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(csv_files, "MAX_WHOLE_FILE_BYTES", whole_file_bytes)
    for name, header in {"faulty.csv": "userId,movieId,stars", **HEADERS}.items():
        (tmp_path / name).write_text(
            "\n".join([header, *["1,1,1,1"] * 50, header, header])
        )
    rows = read_csv(spark, str(tmp_path), RATINGS_CSV).drop("rated_at").collect()
    assert Counter(rows) == {(1, 1, None): 50, (1, 1, 1.0): 100, (None, None, None): 6}
