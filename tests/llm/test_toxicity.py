import zlib

import numpy as np
import pytest

from reelrank.llm import queries
from reelrank.llm.toxicity import count_ngrams, drop_toxic, fit_toxicity, score_toxicity
from reelrank.operators.relational import create_local_dataframe
from tests.helpers import read_rows
from tests.llm import corpora

# Made-up words that stand in for insults in these tests.
TOXIC_WORDS = "zorblat quuxwit"


def make_labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


def test_holdout_recall_and_precision_meet_thresholds(spark, large_dir):
    rows = queries.toxicity_scores(spark, large_dir).collect()
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    holdout = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert holdout.count((1, 1)) >= 0.85 * sum(toxic for toxic, _ in holdout)
    assert holdout.count((1, 1)) >= 0.9 * sum(predicted for _, predicted in holdout)


def test_holdout_labels_are_excluded_from_training(spark, tmp_path):
    ids = range(200)
    held_out = [zlib.crc32(b"%d" % n) % 5 == 0 for n in ids]
    texts = [
        (n, TOXIC_WORDS if held_out[n] else corpora.generate_text(n, 9)) for n in ids
    ]
    corpora.make_documents(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_labels(spark, zip(ids, map(int, held_out))).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert len(queries.toxicity_model(spark, str(tmp_path)).ngrams) == 0


def test_ngrams_respect_word_boundaries_and_are_independent_of_chunk_size(monkeypatch):
    assert count_ngrams("ab, AB")[1].tolist() == [2] * len([" ab", "ab ", " ab "])
    text = corpora.generate_text(1, 200)
    expected = count_ngrams(text)
    monkeypatch.setattr("reelrank.llm.row_functions.PIECE_SIZE", 13)
    np.testing.assert_array_equal(count_ngrams(text), expected)


def test_handles_edge_case_rows(spark):
    train_rows = [
        (100 + n, f"{corpora.generate_text(n, 30)} {TOXIC_WORDS * (n % 4 == 0)}")
        for n in range(200)
    ]
    labels = [(doc_id, int(TOXIC_WORDS in text)) for doc_id, text in train_rows]
    labels += [(1, 0), (2, 0), (3, None), (4, 7), (6, 0), (6, 0), (None, 1), (999, 1)]
    toxic_row = (8, f"{corpora.generate_text(999, 300)} ZORBLATS, quuxwitted!", "web")
    docs = corpora.with_conflicting_columns(
        corpora.make_documents(spark, [*corpora.make_edge_case_rows(), *train_rows])
    )
    model = fit_toxicity(docs, make_labels(spark, labels), max_examples=150)
    docs = corpora.with_conflicting_columns(
        corpora.make_documents(spark, [*corpora.make_edge_case_rows(), toxic_row])
    )
    non_toxic_rows = drop_toxic(docs, model).collect()
    assert corpora.to_multiset(
        row[:3] for row in non_toxic_rows
    ) == corpora.to_multiset(corpora.make_edge_case_rows())
    corpora.assert_conflicting_columns_preserved(non_toxic_rows)
    assert score_toxicity(corpora.make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize("marks, score", [([], 0.25), ([(1, 0), (2, 0)], 0.125)])
def test_score_is_constant_when_a_class_is_missing(spark, marks, score):
    docs = corpora.make_documents(spark, [(1, TOXIC_WORDS), (2, None)])
    scored = score_toxicity(
        docs, fit_toxicity(docs, make_labels(spark, marks))
    ).collect()
    assert [row.score for row in scored] == pytest.approx([score, score])
