import random
import re

import numpy as np
import pytest
import xxhash

from reelrank.llm import queries
from reelrank.llm.gray_index import find_hamming_edges
from reelrank.llm.simhash import drop_near_duplicates, fingerprint, simhash_groups
from reelrank.operators.relational import create_local_dataframe
from tests.helpers import read_rows
from tests.llm import corpora


def compute_reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit for bit, votes in enumerate(bits.sum(0)) if 2 * votes > len(hashes)
    )


def find_near_duplicate_pairs(hashes, max_distance):
    hashes = np.array([value % 2**64 for value in hashes], np.uint64)
    return np.argwhere(
        np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance
    ).tolist()


@pytest.mark.parametrize("piece_size", [1, 9, 1 << 20])
def test_fingerprints_are_independent_of_chunk_size(monkeypatch, piece_size):
    monkeypatch.setattr("reelrank.llm.row_functions.PIECE_SIZE", piece_size)
    for text in [
        "",
        " ",
        "One",
        "ÉA\x0bb",
        "a b c",
        "a b c d",
        "a\x1cb c",
        corpora.generate_text(1, 99),
    ]:
        assert fingerprint(text.encode(), 3) % 2**64 == compute_reference_simhash(text)


@pytest.mark.parametrize("max_distance, page_levels", [(3, 7), (3, 1), (6, 2), (0, 2)])
def test_gray_index_components_match_brute_force(
    spark, monkeypatch, max_distance, page_levels
):
    monkeypatch.setattr("reelrank.llm.gray_index.PAGE_LEVELS", page_levels)
    rng = random.Random(1)
    hashes = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(700):
        bits_to_flip = rng.sample(range(64), rng.randint(1, 7))
        hashes.append(rng.choice(hashes) ^ sum(1 << bit for bit in bits_to_flip))
    hashes = sorted(
        {value - 2**63 for value in hashes + [hashes[9] ^ n << 20 for n in range(300)]}
    )
    nodes = create_local_dataframe(spark, [(value,) for value in hashes], "node bigint")
    edges = [
        map(hashes.index, edge)
        for edge in find_hamming_edges(nodes, max_distance).collect()
    ]
    expected = corpora.compute_component_ids(
        hashes, find_near_duplicate_pairs(hashes, max_distance)
    )
    assert corpora.compute_component_ids(hashes, edges) == expected


def test_sample_corpus_matches_brute_force(spark, medium_dir, monkeypatch):
    monkeypatch.setattr("reelrank.operators.components.BUCKET_EDGES", 10)
    docs = read_rows(medium_dir, "documents")
    ids = [doc["doc_id"] for doc in docs]
    hashes = [compute_reference_simhash(doc["text"]) for doc in docs]
    components = corpora.compute_component_ids(
        ids, find_near_duplicate_pairs(hashes, 3)
    )
    assert corpora.to_multiset(
        queries.near_duplicate_texts(spark, medium_dir)
    ) == corpora.to_multiset(
        zip(ids, (f"{value:016x}" for value in hashes), components)
    )


def test_handles_edge_case_rows(spark):
    rows = [*corpora.make_edge_case_rows(), (None, "", None)]
    docs = corpora.with_conflicting_columns(corpora.make_documents(spark, rows))
    components = [1, 1, 1, 4, 5, 6, 6, 7, 7, None, -(2**63), -(2**63), 1]
    assert corpora.to_multiset(
        simhash_groups(docs).drop("fingerprint")
    ) == corpora.to_multiset(
        (row[0], component) for row, component in zip(rows, components, strict=True)
    )
    deduplicated = drop_near_duplicates(docs).collect()
    expected = [rows[i] for i in (0, 3, 4, 5, 7, 8, 9, 10)]
    assert corpora.to_multiset(row[:3] for row in deduplicated) == corpora.to_multiset(
        expected
    )
    corpora.assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(corpora.make_documents(spark, [])).collect() == []
