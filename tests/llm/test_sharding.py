import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, spark_partition_id, when

from reelrank.llm import queries
from reelrank.llm.running_totals import RunningTotals
from reelrank.llm.sharding import assign_shards, write_shards
from reelrank.operators.relational import create_local_dataframe
from tests.helpers import read_rows
from tests.llm import corpora


def assert_contiguous_and_balanced(rows, n_shards):
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    ids = [(row.doc_id is not None, row.doc_id) for row in rows]
    assert ids == sorted(ids)
    total_size = sum(row.size for row in rows)
    rows_per_shard = Counter()
    for row, end_offset in zip(rows, accumulate(row.size for row in rows)):
        assert row.shard == (2 * end_offset - row.size) * n_shards // (2 * total_size)
        assert row.slot == rows_per_shard[row.shard]
        rows_per_shard[row.shard] += 1


def test_running_totals_accumulate_across_partitions_of_a_hot_key(spark):
    rows = [
        (None if n < 5 else "hot" if n < 290 else "é", n, n % 7 or None)
        for n in range(300)
    ]
    df = create_local_dataframe(
        spark, rows, "name string, n int, amount int"
    ).repartition(5)
    marker = when(col("n") % 100 == 1, col("n"))
    totals = RunningTotals(df, ["name", "n"], {"sum": col("amount")}, {"mark": marker})
    result = (
        totals.add_to(df)
        .withColumn("task", spark_partition_id())
        .toArrow()
        .sort_by("n")
    )
    assert result["sum"].to_pylist() == list(accumulate(n % 7 for n in range(300)))
    assert result["mark"].to_pylist() == [None] + [
        n // 100 * 100 + 1 for n in range(299)
    ]
    assert max(Counter(result["task"].to_pylist()).values()) < 80


def test_sample_corpus_shard_layout(spark, medium_dir):
    rows = queries.shard_layout(spark, medium_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(medium_dir, "documents")
    }
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_contiguous_and_balanced(rows, 24)


def test_assigns_a_slot_to_every_edge_case_row(spark):
    docs = corpora.with_conflicting_columns(
        corpora.make_documents(spark, corpora.make_edge_case_rows())
    )
    rows = assign_shards(docs.withColumn("shard", lit("old")), 5).collect()
    assert corpora.to_multiset(row[:3] for row in rows) == corpora.to_multiset(
        corpora.make_edge_case_rows()
    )
    assert_contiguous_and_balanced(rows, 5)
    corpora.assert_conflicting_columns_preserved(rows)


def test_write_shards_preserves_document_order(spark, tmp_path):
    docs = corpora.make_documents(spark, [(n, "x" * (n % 13)) for n in range(200)])
    manifest = write_shards(assign_shards(docs, 3), str(tmp_path / "shards")).collect()
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()] == [
        *range(200)
    ]
    assert sum(row.n_documents for row in manifest) == 200
    assert (
        max(row.n_bytes for row in manifest) - min(row.n_bytes for row in manifest)
        <= 40
    )


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(corpora.make_documents(spark, []), 3).collect() == []
