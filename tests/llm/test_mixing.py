from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from reelrank.llm import queries
from reelrank.llm.mixing import mix_sources, plan_mix, assign_round_robin_weights
from tests.helpers import read_rows
from tests.llm import corpora


def compute_reference_targets(sizes, weights):
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_sample_corpus_mix_approximates_source_targets(spark, medium_dir):
    rows = {row.doc_id: row for row in queries.source_mix(spark, medium_dir).collect()}
    docs = read_rows(medium_dir, "documents")
    sizes = Counter()
    sampled_sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(doc["text"].encode().split())
        sampled_sizes[doc["source"]] += rows[doc["doc_id"]].taken
    targets = compute_reference_targets(
        sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes))}
    )
    assert len(rows) == len(docs)
    for doc in docs:
        row = rows[doc["doc_id"]]
        assert (row.size, row.source_size) == (
            len(doc["text"].split()),
            sizes[doc["source"]],
        )
        assert row.target == pytest.approx(targets[doc["source"]])
        assert row.taken in (0, row.size, 2 * row.size)
    max_doc_size = max(row.size for row in rows.values())
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_size
        for source in targets
    )
    assert abs(sampled_sizes.total() - 1.5 * sizes.total()) <= max_doc_size / 2


def test_every_prefix_preserves_proportions_regardless_of_partitioning(spark):
    rows = [(n, "two words", "hot" if n % 4 else "rare") for n in range(400)]
    first, second = (
        mix_sources(
            corpora.make_documents(spark, rows, n),
            {"hot": 2, "rare": 1},
            budget_ratio=1.125,
        )
        .orderBy("position")
        .collect()
        for n in (1, 7)
    )
    assert first == second
    assert [row.position for row in first] == list(range(450))
    for length in range(1, 451):
        assert (
            abs(sum(row.source == "rare" for row in first[:length]) - length / 3) <= 1
        )
    rare_ids = [row.doc_id for row in first if row.source == "rare"]
    assert len(set(rare_ids[:100])) == 100
    assert rare_ids[:100] != sorted(rare_ids[:100])


def test_samples_documents_with_null_ids_individually(spark):
    rows = [(None, f"text {n}", "hot" if n % 4 else "rare") for n in range(400)]
    mixed_df = mix_sources(
        corpora.make_documents(spark, rows), {"hot": 1, "rare": 1}, budget_ratio=0.25
    )
    assert corpora.to_multiset(mixed_df.select("source")) == {
        ("hot",): 50,
        ("rare",): 50,
    }


def test_plan_computes_size_per_row(spark):
    docs = corpora.make_documents(spark, corpora.make_edge_case_rows())
    plan = plan_mix(docs, assign_round_robin_weights(docs, (3, 1, 2)))
    assert corpora.to_multiset(
        plan.select("doc_id", "size", "source")
    ) == corpora.to_multiset(
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in corpora.make_edge_case_rows()
    )


def test_heavily_duplicated_row_does_not_skew_partitions(spark, session_settings):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = 900 * [(0, "again")] + [(n, "once") for n in range(1, 101)]
    mixed_df = mix_sources(
        corpora.make_documents(spark, rows, 8), {"web": 1}, budget_ratio=2
    )
    mixed_rows = mixed_df.select(
        "doc_id", "text", spark_partition_id().alias("task")
    ).collect()
    assert corpora.to_multiset(row[:2] for row in mixed_rows) == corpora.to_multiset(
        2 * rows
    )
    assert max(Counter(row.task for row in mixed_rows).values()) < len(mixed_rows) / 2


def test_handles_edge_case_rows(spark):
    docs = corpora.with_conflicting_columns(
        corpora.make_documents(spark, corpora.make_edge_case_rows())
    )
    weights = dict(assign_round_robin_weights(docs, (3, 1, 2)).collect())
    assert weights == {"Z": 3, "books": 1, "web": 2, "é": 3, None: 1}
    mixed_rows = mix_sources(
        docs, weights | {"Z": 0, "é": None}, budget_ratio=5
    ).collect()
    expected = [
        row for row in corpora.make_edge_case_rows() if row[2] not in ("Z", "é")
    ]
    assert corpora.to_multiset(row[:3] for row in mixed_rows) == corpora.to_multiset(
        2 * expected
    )
    corpora.assert_conflicting_columns_preserved(mixed_rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = corpora.make_documents(spark, rows)
    plan = plan_mix(docs, assign_round_robin_weights(docs, (3, 1, 2))).collect()
    assert [(row.size, row.target, row.positions) for row in plan] == [
        (0, 0.0, [])
    ] * len(rows)
