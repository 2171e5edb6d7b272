"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pytest

from reelrank.llm import queries
from reelrank.llm.pii import find_pii, fit_pii_detector
from reelrank.llm.pii_examples import generate_synthetic_examples
from reelrank.operators.relational import create_local_dataframe
from reelrank.runtime import checkpoint
from tests.helpers import read_rows
from tests.llm import corpora


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    doubled = [sum(divmod(2 * digit, 10)) for digit in extract_digits(value)[-2::-2]]
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(extract_digits(value)[::-2] + doubled) % 10 == 0
    )


STRICT_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_strict_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    annotated_df = create_local_dataframe(
        spark,
        [(f"fax {100_000 + 997 * n}", [("phone", 4, 10)]) for n in range(200)],
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    return fit_pii_detector(
        corpora.with_conflicting_columns(corpora.make_documents(spark, [])),
        annotated_df,
    )


def detect_pii(spark, detector, texts):
    return sorted(
        find_pii(
            corpora.make_documents(spark, list(enumerate(texts))), detector
        ).collect()
    )


def test_detects_superset_of_strict_spans_in_sample_corpus(spark, medium_dir):
    rows = sorted(queries.personal_data(spark, medium_dir).collect())
    n_extra_spans = 0
    for row, doc in zip(rows, read_rows(medium_dir, "documents"), strict=True):
        spans = find_strict_spans(doc["text"])
        strict_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in STRICT_PII_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in strict_spans
        ] == strict_spans
        card_like_spans = {
            f"card:{m.start()}:{m.end()}"
            for m in re.finditer(r"\b\d{16}\b", doc["text"])
        }
        extra_spans = set(row.spans.split(",")) - {"", *strict_spans}
        assert {
            span for span in extra_spans if not span.startswith("secret")
        } == card_like_spans - {*strict_spans}
        n_extra_spans += len(extra_spans)
    assert n_extra_spans > 20


def test_certain_spans_match_reference_regexes_on_fuzzed_text(spark, detector):
    rng = random.Random(1)
    fragments = [*"a@.-+ (é😀_\n", "a@b.c", "1.2.", "255", "256", "0007", "+49 30"]
    fragments.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(fragments, k=k)) for k in [*range(150), 9000]]
    for row in detect_pii(spark, detector, texts):
        certain_spans = [span[:3] for span in row.pii_spans if span.certain]
        assert sorted(certain_spans) == sorted(find_strict_spans(row.text))


def test_precision_and_recall_on_held_out_synthetic_examples(spark, detector):
    context_docs = corpora.make_documents(
        spark, [(n, corpora.generate_text(n, 40)) for n in range(50)]
    )
    rows = find_pii(
        checkpoint(generate_synthetic_examples(context_docs, 2000, seed=7)), detector
    ).collect()
    expected = {(n, *span) for n, row in enumerate(rows) for span in row.spans}
    predicted = {(n, *span[:3]) for n, row in enumerate(rows) for span in row.pii_spans}
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_redacts_based_on_format_and_context(spark, detector):
    redactions = {
        "😀 ring (212) 555-0147 today": "😀 ring [PHONE] today",
        "\ufeffa@example.com\ufeff, 10.0.0.1": "\ufeff[EMAIL]\ufeff, [IP]",
        "write jo [at] example [dot] org": "write [EMAIL]",
        'password="x7Kq92mfPz41" set': 'password="[SECRET]" set',
        "paid with 4111 1111 1111 1112.": "paid with [CARD].",
        "+4111111111119@example.com": "[EMAIL]",
        "fax 314159": "fax [PHONE]",
    }
    non_pii = [
        "order 4111 1111 1111 1112",
        "on 2021-03-04 at 12:30:45",
        "Version 2.0.",
        "3.14159",
    ]
    rows = detect_pii(spark, detector, [*redactions, *non_pii])
    assert [row.redacted_text for row in rows] == [*redactions.values(), *non_pii]


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark, detector):
    long_texts = [
        "1" * 300_000 + ".1",
        "1 " * 100_000,
        "a" * 300_000 + "@",
        "+1" + "(" * 100_000,
    ]
    rows = detect_pii(
        spark, detector, [*long_texts, "a@" + "b." * 100_000 + "c", "a@b.c " * 20_000]
    )
    assert [sum(span.certain for span in row.pii_spans) for row in rows] == [0] * 4 + [
        1,
        20_000,
    ]
    assert rows[-1].redacted_text == "[EMAIL] " * 20_000


def test_edge_case_rows_pass_through_without_python_udfs_or_shuffles(spark, detector):
    docs = checkpoint(
        corpora.with_conflicting_columns(
            corpora.make_documents(spark, corpora.make_edge_case_rows())
        )
    )
    result = find_pii(docs, detector)
    rows = result.collect()
    assert corpora.to_multiset(row[:3] for row in rows) == corpora.to_multiset(
        corpora.make_edge_case_rows()
    )
    assert all(row.pii_spans == [] and row.redacted_text == row.text for row in rows)
    corpora.assert_conflicting_columns_preserved(rows)
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().simpleString()
    )
    assert detect_pii(spark, detector, []) == []
