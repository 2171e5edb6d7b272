import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm import prefix_free, queries
from reelrank.llm.repeats import remove_repeats
from tests.helpers import read_rows
from tests.llm import corpora

two_letter_texts = st.text("ab", min_size=1, max_size=60).map(str.encode)


def brute_force_remove_repeats(texts, length):
    """Yield the removed spans and remaining bytes of each text, in corpus order."""
    seen = set()
    for text in ((text or "").encode() for text in texts):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if (window := text[start : start + length]) in seen:
                removed[start : start + length] = True
            seen.add(window)
        bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
        yield list(zip(bounds[::2], bounds[1::2])), np.frombuffer(text, np.uint8)[
            ~removed
        ].tobytes()


def get_removal_result(row):
    return [tuple(span) for span in row.removed_spans], row.kept_bytes


def make_repetitive_texts():
    rng = random.Random(1)
    passages = [corpora.generate_text(n, 60) for n in range(4)]
    texts = [
        "a" * 700,
        "ab" * 300,
        "\0" * 150,
        "é" * 99,
        "x" * 99,
        "x" * 100,
        "x" * 100,
    ]
    for _ in range(60):
        slices = [
            (rng.choice(passages), rng.randrange(80), rng.randrange(200))
            for _ in range(3)
        ]
        texts.append(
            "".join(text[start : start + length] for text, start, length in slices)
        )
    return [*texts, "".join(rng.choices("ab", k=3000)), *texts[5:20]]


@given(st.binary(max_size=200) | two_letter_texts, st.integers(1, 40))
def test_every_window_of_length_depth_contains_a_trigger(text, depth):
    triggers = prefix_free.find_triggers(text, depth)
    width = prefix_free.trigger_width(depth)
    for start in range(len(text) - depth + 1):
        assert ((triggers >= start) & (triggers + width <= start + depth)).any()


@given(st.lists(two_letter_texts, min_size=1, max_size=5))
def test_suffix_ranks_match_lexicographic_order(strings):
    lengths = np.array([len(string) for string in strings])
    ranks = prefix_free.compute_suffix_ranks(
        np.frombuffer(b"".join(strings), np.uint8), lengths
    )
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    assert [suffix for _, suffix in sorted(set(zip(ranks, suffixes)))] == sorted(
        set(suffixes)
    )
    assert len(set(ranks)) == len(set(suffixes))


def test_prefix_free_suffix_sort_matches_brute_force():
    text = "".join(make_repetitive_texts()).encode()
    depth = 30
    triggers = prefix_free.find_triggers(text, depth).tolist()
    contexts = [
        text[prev + 1 : pos + depth] for prev, pos in zip([-1, *triggers], triggers)
    ]
    contexts = [context for context in contexts if len(context) >= depth]
    context_ids, offsets, order, _ = prefix_free.sort_suffixes(contexts, depth)
    assert [contexts[context_ids[i]][offsets[i] :][:depth] for i in order] == sorted(
        text[start : start + depth] for start in range(len(text) - depth + 1)
    )


@pytest.mark.parametrize("length, tiny_limits", [(100, False), (100, True), (11, True)])
def test_repetitive_texts_match_brute_force(spark, monkeypatch, length, tiny_limits):
    if tiny_limits:
        monkeypatch.setattr("reelrank.llm.row_functions.PIECE_SIZE", 257)
        monkeypatch.setattr("reelrank.llm.parse_entries.COMBINED_ENTRIES", 40)
        monkeypatch.setattr("reelrank.llm.repeats.BUCKET_BYTES", 1000)
        monkeypatch.setattr("reelrank.llm.repeats.SHARD_PHRASES", 20)
        monkeypatch.setattr("reelrank.llm.repeats.MAX_TRIGGER_PHRASES", 6)
    texts = make_repetitive_texts()
    rows = remove_repeats(
        corpora.make_documents(spark, list(enumerate(texts))), length
    ).collect()
    assert [get_removal_result(row) for row in sorted(rows)] == list(
        brute_force_remove_repeats(texts, length)
    )
    assert all(row.clean_text == row.kept_bytes.decode(errors="ignore") for row in rows)


def test_sample_corpus_matches_brute_force(spark, medium_dir):
    texts = [row["text"] for row in read_rows(medium_dir, "documents")]
    sizes = [len(text.encode()) for text in texts]
    assert [
        row[1:]
        for row in sorted(queries.repeated_passages(spark, medium_dir).collect())
    ] == [
        (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (spans, kept_bytes) in zip(
            sizes, brute_force_remove_repeats(texts, 100)
        )
    ]


def test_handles_edge_case_rows(spark):
    input_rows = [
        *corpora.make_edge_case_rows(),
        (None, corpora.generate_text(6, 40), None),
    ]
    docs = corpora.with_conflicting_columns(corpora.make_documents(spark, input_rows))
    rows = remove_repeats(docs).collect()
    assert corpora.to_multiset(row[:3] for row in rows) == corpora.to_multiset(
        input_rows
    )
    assert [
        (row.doc_id, row.clean_text) for row in rows if row.clean_text != row.text
    ] == [(2**63 - 1, "")]
    corpora.assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, rows):
    result = remove_repeats(corpora.make_documents(spark, rows)).collect()
    assert [get_removal_result(row) for row in result] == [([], b"")] * len(rows)
