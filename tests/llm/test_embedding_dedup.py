import numpy as np
import pytest

from reelrank.llm import queries
from reelrank.llm.embedding_dedup import group_similar_embeddings
from reelrank.llm.product_quantiser import normalise_vectors, fit_quantiser
from reelrank.operators.relational import create_local_dataframe
from tests.helpers import read_rows
from tests.llm import corpora


def table(spark, rows):
    return create_local_dataframe(
        spark, rows, queries.SCHEMAS["embeddings"]
    ).repartition(3)


def brute_force_dedup(rows):
    ids, vectors, labels = zip(*rows)
    vectors = np.array(vectors, np.float32).astype(float)
    labels = np.array(labels)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & (
        labels == labels[:, None]
    )
    components = corpora.compute_component_ids(ids, np.argwhere(adjacency).tolist())
    return [
        (i, n - 1, c, i == c)
        for i, n, c in zip(ids, adjacency.sum(1).tolist(), components)
    ]


def make_clustered_vectors():
    """Generate clusters with cosine similarities on both sides of the threshold.

    Cluster sizes are skewed: one holds a third of all vectors.
    """
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(150, 22))[np.maximum(0, rng.integers(-75, 150, 900))]
    vectors = (centroids + rng.normal(size=centroids.shape) * 0.15) * rng.uniform(
        0.1, 9, (900, 1)
    )
    return np.concatenate((vectors, vectors[:100]))


@pytest.mark.parametrize("tiny_limits", [False, True])
def test_clustered_vectors_match_brute_force(spark, monkeypatch, tiny_limits):
    if tiny_limits:
        for name, value in {"LIST_ROWS": 15, "TILE_ROWS": 40, "STEP_ROWS": 16}.items():
            monkeypatch.setattr(f"reelrank.llm.embedding_dedup.{name}", value)
    rows = [
        (5000 - n, vector, n % 2)
        for n, vector in enumerate(make_clustered_vectors().tolist())
    ]
    result = group_similar_embeddings(table(spark, rows), max_sample=400)
    assert corpora.to_multiset(result) == corpora.to_multiset(brute_force_dedup(rows))


def test_sample_vectors_match_brute_force(spark, medium_dir):
    expected = brute_force_dedup(
        [tuple(row.values()) for row in read_rows(medium_dir, "embeddings")]
    )
    assert corpora.to_multiset(
        queries.near_duplicate_vectors(spark, medium_dir)
    ) == corpora.to_multiset(expected)


def test_quantiser_prunes_most_pairs_without_overestimating_distances():
    points = normalise_vectors(np.random.default_rng(1).normal(size=(3000, 64)))
    quantiser = fit_quantiser(points[500:], 50, 0.2)
    assert quantiser.probe(points[:500], 0.1)[1].mean() < 0.25
    indexed_vectors = points[:250]
    query_vectors = points[250:500]
    bounds = quantiser.lower_bounds(
        query_vectors, 0, *quantiser.encode(indexed_vectors, np.zeros(250, int))
    )
    assert (
        bounds <= np.linalg.norm(indexed_vectors[:, None] - query_vectors, axis=2)
    ).all()
    assert (bounds > 0.2).mean() > 0.99


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(100 + n, vector, 1) for n, vector in enumerate(2 * invalid_vectors)]
    singletons = [
        (1, [1, 0], None),
        (2, [1, 0], None),
        (3, [1, 0], 2),
        (4, [1, 0, 0], 1),
    ]
    duplicates = [
        (5, [1e38, 0], 1),
        (6, [1e-40, -0.0], 1),
        (7, [1, 0], 1),
        (7, [1, -0.0], 1),
    ]
    higher_dim_rows = [(8, [1.0] * 9, 1), (None, [2.0] * 9, 1)]
    vectors = corpora.with_conflicting_columns(
        table(spark, rows + singletons + duplicates + higher_dim_rows)
    )
    assert corpora.to_multiset(
        group_similar_embeddings(vectors)
    ) == corpora.to_multiset(
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows + singletons]
        + [(vec_id, 3, 5, vec_id == 5) for vec_id, _, _ in duplicates]
        + [(8, 1, 8, True), (None, 1, 8, False)]
    )


def test_empty_input_returns_no_groups(spark):
    assert group_similar_embeddings(table(spark, [])).collect() == []
