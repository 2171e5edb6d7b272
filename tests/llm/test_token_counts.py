import os
import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from reelrank.llm import queries
from reelrank.llm.token_counts import DEFAULT_MODEL, TokenCounter, count_tokens
from tests.helpers import read_rows
from tests.llm import corpora


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field. The payload must be under 128 bytes."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def unigram_model(scores):
    """Serialise a SentencePiece unigram model with <unk>, the given pieces and no byte fallback."""
    pieces = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score),
        )
        for piece, score in scores.items()
    )
    return encode_protobuf_field(
        1, encode_protobuf_field(1, b"<unk>") + b"\x18\x02"
    ) + b"".join(pieces)


def merge_model(scores):
    """Serialise a SentencePiece BPE model with the same vocabulary as ``unigram_model``."""
    return unigram_model(scores) + encode_protobuf_field(2, b"\x18\x02")


@pytest.fixture(scope="module")
def library_count():
    """Return a reference token counter backed by SentencePiece.

    With ``as_unigram``, it uses the ``tokenizers`` unigram encoder on the same vocabulary.
    """
    processor = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    pieces = [
        (processor.id_to_piece(n), processor.get_score(n))
        for n in range(len(processor))
    ]
    tokenizer = Tokenizer(
        models.Unigram(pieces, processor.unk_id(), byte_fallback=True)
    )

    def count(text, as_unigram=False):
        if as_unigram:
            return len(tokenizer.encode(processor.normalize(text or "")))
        return len(processor.encode(text or ""))

    return count


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.text("aabb  é", max_size=30),
)
def test_unigram_tie_breaking_and_consecutive_unknowns_match_sentencepiece(
    scores, text
):
    model = unigram_model(scores)
    expected = SentencePieceProcessor(model_proto=model).encode(text)
    assert TokenCounter(model).count(text.encode()) == len(expected)


@settings(max_examples=1000, deadline=None)
@given(
    st.dictionaries(
        st.text("aab▁", min_size=2, max_size=4),
        st.integers(-4, -1),
        min_size=5,
        max_size=40,
    ),
    st.text("aaabb  é", min_size=5, max_size=40),
)
def test_bpe_merge_order_and_tie_breaking_match_sentencepiece(merges, text):
    model = merge_model(dict.fromkeys("ab▁", -9) | merges)
    expected = SentencePieceProcessor(model_proto=model).encode(text)
    assert TokenCounter(model).count(text.encode()) == len(expected)


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.text("ab.]▁", min_size=2, max_size=3), st.integers(-4, -1)),
    st.text("ab.], ", max_size=30),
    st.sampled_from([unigram_model, merge_model]),
)
def test_splits_at_punctuation_only_when_no_token_spans_it(
    multichar_scores, text, build_model
):
    model = build_model(dict.fromkeys("ab.]▁", -9) | multichar_scores)
    expected = SentencePieceProcessor(model_proto=model).encode(text)
    assert TokenCounter(model).count(text.encode()) == len(expected)


def test_early_bpe_merge_can_prevent_shortest_segmentation():
    scores = dict.fromkeys("▁abcd", -9) | {"bc": -1, "ab": -2, "cd": -3}
    assert TokenCounter(merge_model(scores)).count(b"abcd") == len(
        ["▁", "a", "bc", "d"]
    )
    assert TokenCounter(unigram_model(scores)).count(b"abcd") == len(["▁", "ab", "cd"])


def test_cache_eviction_and_chunking_do_not_change_counts(monkeypatch, library_count):
    monkeypatch.setattr("reelrank.llm.row_functions.PIECE_SIZE", 50)
    monkeypatch.setattr("reelrank.llm.token_counts.MAX_REMEMBERED", 10)
    counter = TokenCounter(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    )
    text = 2 * f"{corpora.generate_text(1, 300)}  \n\n"
    assert counter.count(text.encode()) == library_count(text)


def test_unigram_tie_breaking_prefers_longest_final_token():
    scores = {"▁": -1, "a": -1, "b": -1, "c": -1, "▁ab": -3, "bc": -2}
    assert TokenCounter(unigram_model(scores)).count(b"abc") == len(["▁", "a", "bc"])


def test_sample_corpus_matches_reference_tokenizer(spark, small_dir, library_count):
    assert corpora.to_multiset(
        queries.token_counts(spark, small_dir)
    ) == corpora.to_multiset(
        (doc["doc_id"], len(doc["text"].encode()), library_count(doc["text"]))
        for doc in read_rows(small_dir, "documents")
    )


def test_unigram_mode_matches_reference_tokenizer(spark, small_dir, library_count):
    docs = queries.read_table(spark, small_dir, "documents")
    rows = count_tokens(docs, as_unigram=True).collect()
    assert [row.n_tokens for row in rows] == [
        library_count(row.text, True) for row in rows
    ]


@pytest.mark.parametrize("as_unigram", [False, True])
def test_handles_edge_case_rows(spark, monkeypatch, library_count, as_unigram):
    monkeypatch.setattr("reelrank.llm.row_functions.PIECE_SIZE", 50)
    monkeypatch.setattr("reelrank.llm.token_counts.MAX_REMEMBERED", 10)
    input_rows = [
        *corpora.make_edge_case_rows(),
        (8, "x" * 50_000),
        (9, "a" + " " * 99 + "▁b  \n\n🦩 "),
    ]
    docs = corpora.with_conflicting_columns(corpora.make_documents(spark, input_rows))
    rows = count_tokens(docs, as_unigram=as_unigram).collect()
    assert len(rows) == len(input_rows)
    assert [row.n_tokens for row in rows] == [
        library_count(row.text, as_unigram) for row in rows
    ]
    corpora.assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_counts(spark):
    assert count_tokens(corpora.make_documents(spark, [])).collect() == []
