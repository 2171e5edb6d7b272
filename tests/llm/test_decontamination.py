import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm import queries, queries_sql
from reelrank.llm.decontamination import decontaminate, find_contamination
from reelrank.llm.suffix_automaton import SuffixAutomaton
from reelrank.operators.relational import create_local_dataframe
from tests.helpers import assert_same_rows, run_sql
from tests.llm import corpora

# Synthetic benchmark items.
QUESTION = "Which of the seven bridges did the old ferryman cross twice on Monday?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Één, TWEE"),
    (3, "?!"),
    (4, None),
]


def make_benchmark(spark, items):
    return create_local_dataframe(spark, items, queries.SCHEMAS["benchmark"])


@given(
    st.lists(st.text("abc", max_size=12), max_size=6),
    st.text("abcd"),
    st.integers(1, 5),
)
def test_automaton_matches_brute_force(items, text, window):
    matched_positions, matched_ids = set(), set()
    for item_id, item in enumerate(items):
        size = min(window, len(item))
        for start in range(len(text) - size + 1):
            if size and text[start : start + size] in item:
                matched_positions |= set(range(start, start + size))
                matched_ids.add(item_id)
    ngrams = (text[start:end] for end in range(len(text) + 1) for start in range(end))
    longest = max(
        (len(ngram) for ngram in ngrams if any(ngram in item for item in items)),
        default=0,
    )
    result = SuffixAutomaton(list(enumerate(items)), window).scan(text)
    assert [pos for span in result.spans for pos in range(*span)] == sorted(
        matched_positions
    )
    assert (result.n_words, result.longest, result.item_ids) == (
        len(text),
        longest,
        matched_ids,
    )


def test_sample_corpus_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries_sql.BENCHMARK_OVERLAP_SQL, medium_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, medium_dir), expected)


@pytest.mark.parametrize("part_bytes", [40, 1 << 20])
def test_handles_edge_case_rows_with_single_or_multiple_automata(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr("reelrank.llm.decontamination.MAX_PART_BYTES", part_bytes)
    monkeypatch.setattr("reelrank.llm.row_functions.PIECE_SIZE", part_bytes)
    contaminated = (
        20,
        f"Zoë: {QUESTION.upper()} Één-twee and nameless één twee",
        "web",
    )
    docs = corpora.with_conflicting_columns(
        corpora.make_documents(spark, [*corpora.make_edge_case_rows(), contaminated])
    )
    rows = find_contamination(
        docs, make_benchmark(spark, [*BENCHMARK_ITEMS, (None, "nameless")])
    ).collect()
    assert corpora.to_multiset(row[:3] for row in rows) == corpora.to_multiset(
        [*corpora.make_edge_case_rows(), contaminated]
    )
    [hit] = [row for row in rows if row.n_hit or row.clean_text != row.text]
    assert (hit.n_words, hit.n_hit, hit.longest_match, hit.item_ids) == (
        20,
        16,
        13,
        [2, 9, 10],
    )
    assert hit.clean_text == "Zoë:  and  één twee"
    corpora.assert_conflicting_columns_preserved(rows)


def test_removes_matched_spans_and_drops_documents_above_max_coverage(spark):
    filler = corpora.generate_text(1, 20)
    rows = [(1, f"{QUESTION} {filler}"), (2, f"{QUESTION} No."), (3, None)]
    docs = corpora.make_documents(spark, rows)
    cleaned_df = decontaminate(docs, make_benchmark(spark, BENCHMARK_ITEMS))
    assert corpora.to_multiset(cleaned_df) == corpora.to_multiset(
        [(1, f"? {filler}", "web"), (3, None, "web")]
    )
    strict_df = decontaminate(
        docs, make_benchmark(spark, BENCHMARK_ITEMS), max_coverage=0
    )
    assert [row.doc_id for row in strict_df.collect()] == [3]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(
            corpora.make_documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    docs = corpora.make_documents(spark, [(1, QUESTION)])
    assert decontaminate(docs, make_benchmark(spark, [])).collect() == docs.collect()
