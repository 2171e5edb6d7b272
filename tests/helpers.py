"""Assertion helpers and brute-force reference implementations for logic SQL cannot express."""

import math
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual = _normalise_for_comparison(actual)
    expected = _normalise_for_comparison(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_vectors(data_dir: str, entity: str) -> dict[int, np.ndarray]:
    rows = read_rows(data_dir, f"{entity}_factors")
    return {row[f"{entity}_id"]: np.array(row["features"]) for row in rows}


def get_usable_triples(rows: list[dict]) -> list[tuple[int, int, float]]:
    triples = [(row["user_id"], row["movie_id"], row["rating"]) for row in rows]
    return [
        triple for triple in triples if None not in triple and math.isfinite(triple[2])
    ]


def read_unique_events(data_dir: str) -> list[dict]:
    return list(
        {row["event_id"]: row for row in read_rows(data_dir, "rating_feed")}.values()
    )


def collect_ranked_lists(key: str, result: DataFrame) -> dict[object, list[dict]]:
    """Group rows by ``key`` in position order, asserting that positions are contiguous."""
    ranked_lists = defaultdict(list)
    for row in result.toArrow().sort_by("position").to_pylist():
        ranked_lists[row[key]].append(row)
    for rows in ranked_lists.values():
        assert [row["position"] for row in rows] in ([0], list(range(1, len(rows) + 1)))
    return dict(ranked_lists)


def solve_nonnegative_ridge(
    factors: np.ndarray, ratings: np.ndarray, reg_param: float = 0.1
) -> np.ndarray:
    """Solve non-negative ridge regression by coordinate descent."""
    gram = factors.T @ factors / len(ratings) + reg_param * np.eye(factors.shape[1])
    rhs = factors.T @ ratings / len(ratings)
    vector = np.zeros(len(rhs))
    while True:
        previous = vector.copy()
        for i in range(len(vector)):
            vector[i] = max(0, vector[i] + (rhs[i] - gram[i] @ vector) / gram[i, i])
        if np.abs(vector - previous).max() < 1e-9:
            return vector


def group_observations_by_entity(
    triples: list[tuple[int, int, float]], fixed_factors: dict[int, np.ndarray]
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group (entity id, other id, rating) triples into a factor matrix and ratings per entity.

    Triples whose other id is missing from ``fixed_factors`` are skipped.
    """
    grouped = defaultdict(list)
    for entity_id, other_id, rating in triples:
        if other_id in fixed_factors:
            grouped[entity_id].append((fixed_factors[other_id], rating))
    return {
        entity_id: tuple(map(np.array, zip(*rows)))
        for entity_id, rows in grouped.items()
    }


def transpose_triples(
    triples: list[tuple[int, int, float]],
) -> list[tuple[int, int, float]]:
    return [(movie, user, rating) for user, movie, rating in triples]


def assert_optimal_vectors(
    rows: dict, observations: dict[int, tuple[np.ndarray, np.ndarray]]
) -> None:
    """Assert that each entity's rating count, vector and loss match the reference solution."""
    assert rows.keys() == observations.keys()
    for entity_id, (factors, ratings) in observations.items():
        vector = solve_nonnegative_ridge(factors, ratings)
        loss = np.mean((ratings - factors @ vector) ** 2) + 0.1 * vector @ vector
        assert rows[entity_id].n_ratings == len(ratings)
        np.testing.assert_allclose(rows[entity_id].features, vector, atol=1e-5)
        np.testing.assert_allclose(rows[entity_id].loss, loss, rtol=1e-8, atol=1e-10)


def _normalise_for_comparison(table: pa.Table) -> pa.Table:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
