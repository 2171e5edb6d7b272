"""Rank one shard of candidates for one batch of queries.

All scores are first approximated in single precision, which is twice as fast. Only candidates
within rounding error of the top k are then rescored in double precision, so the result is
exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.kernels.arrays import (
    list_lengths,
    list_values,
    find_runs,
    to_matrix,
    normalise_rows,
)
from reelrank.kernels.selection import prefilter_top_k, sparse_top_k_per_row

_SCORE_BATCH_CELLS = 1 << 19
_RESULT_BATCH_ROWS = 1 << 17
# Above this fraction of pairs to rescore, a dense matrix product is faster than gathering them.
_DENSITY_THRESHOLD = 0.05


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding the top ``k`` candidates per query. Ties go to the lower candidate id.

    Queries and candidates have a ``features`` column. Queries may also have ``excluded``, an array
    of candidate ids to skip, and ``floor``, the minimum score. If ``shelf`` names a candidate
    column, candidates are grouped by it and ranked within each group. All other columns of both
    inputs pass through to the result, alongside ``position`` and ``score``.
    """

    query_key: str
    candidate_key: str
    k: int
    cosine: bool = False
    shelf: str | None = None

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"A list needs at least one entry, not {self.k}")

    @property
    def shelf_columns(self) -> list[str]:
        return [self.shelf] if self.shelf else []


class CandidateGroup(NamedTuple):
    """Candidates that are ranked together, ordered by id."""

    rows: pa.Table
    ids: np.ndarray
    vectors: np.ndarray
    squared_lengths: np.ndarray
    # One single-precision column per candidate, scaled to an L2 norm of at most one.
    scaled: np.ndarray


def is_passthrough_column(column: str) -> bool:
    """Return whether a query or candidate column is included in the search result."""
    return column not in ("features", "excluded", "floor") and not column.startswith(
        "_"
    )


def build_candidate_groups(
    candidates: pa.Table, config: SearchConfig
) -> list[CandidateGroup]:
    if not len(candidates):
        return []
    sort_keys = [
        (name, "ascending") for name in (*config.shelf_columns, config.candidate_key)
    ]
    candidates = candidates.sort_by(sort_keys).combine_chunks()
    group_keys = (
        candidates[config.shelf].to_numpy()
        if config.shelf
        else np.zeros(len(candidates))
    )
    groups = []
    for start, length in zip(*find_runs(group_keys)):
        rows = candidates.slice(start, length)
        vectors = to_matrix(rows["features"])
        squared_norms = np.vecdot(vectors, vectors)
        scaled = (
            normalise_rows(vectors)
            if config.cosine
            else vectors / (np.sqrt(squared_norms.max()) or 1)
        )
        ids = rows[config.candidate_key].to_numpy()
        columns = scaled.T.astype(np.float32, order="C")
        groups.append(
            CandidateGroup(
                _select_passthrough_columns(rows), ids, vectors, squared_norms, columns
            )
        )
    return groups


def rank_queries(
    queries: pa.Table, groups: list[CandidateGroup], config: SearchConfig
) -> Iterator[pa.Table]:
    """Yield tables of complete ranked lists, each in consecutive rows by descending score."""
    batch_size = max(1, _RESULT_BATCH_ROWS // config.k)
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size).combine_chunks()
        vectors = to_matrix(batch["features"])
        exclusions = _ExclusionIndex(batch)
        for group in groups:
            top_k_batches = _iter_top_k(
                vectors, *exclusions.cells(group.ids), group, config
            )
            row, position, column, score = map(np.concatenate, zip(*top_k_batches))
            query_rows = _select_passthrough_columns(batch).take(row)
            candidate_rows = group.rows.take(column)
            results = pa.table(
                [*query_rows.columns, position, *candidate_rows.columns, score],
                names=[
                    *query_rows.column_names,
                    "position",
                    *candidate_rows.column_names,
                    "score",
                ],
            )
            if "floor" in batch.column_names:
                results = results.filter(score >= batch["floor"].to_numpy()[row])
            yield results


class _ExclusionIndex:
    """Index of a batch's ``excluded`` lists. Each distinct id is looked up only once per group."""

    def __init__(self, queries: pa.Table):
        empty = pa.array([], pa.list_(pa.int64()))
        excluded = queries["excluded"] if "excluded" in queries.column_names else empty
        encoded = pa.array(list_values(excluded)).dictionary_encode()
        self._ids = encoded.dictionary.to_numpy()
        self._codes = encoded.indices.to_numpy()
        self._rows = np.arange(len(excluded)).repeat(list_lengths(excluded))

    def cells(self, candidate_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        columns = np.searchsorted(candidate_ids, self._ids).clip(
            max=len(candidate_ids) - 1
        )
        matches = np.flatnonzero(
            (candidate_ids[columns] == self._ids).take(self._codes)
        )
        return self._rows[matches], columns[self._codes[matches]]


def _iter_top_k(
    queries: np.ndarray,
    excluded_rows: np.ndarray,
    excluded_columns: np.ndarray,
    group: CandidateGroup,
    config: SearchConfig,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield top-k results in small query batches so the approximate scores fit in the CPU cache."""
    unit_queries = normalise_rows(queries).astype(np.float32)
    margin = 2 * (queries.shape[1] + 2) * np.finfo(np.float32).eps
    batch_size = max(32, _SCORE_BATCH_CELLS // len(group.ids))
    for start in range(0, len(queries), batch_size):
        approx_scores = unit_queries[start : start + batch_size] @ group.scaled
        excluded = slice(*np.searchsorted(excluded_rows, [start, start + batch_size]))
        approx_scores[excluded_rows[excluded] - start, excluded_columns[excluded]] = (
            -np.inf
        )
        row, column = prefilter_top_k(approx_scores, config.k, margin)
        score = _compute_exact_scores(
            queries[start : start + batch_size], group, row, column, config.cosine
        )
        selected, position = sparse_top_k_per_row(row, score, config.k)
        yield row[selected] + start, position, column[selected], score[selected]


def _compute_exact_scores(
    queries: np.ndarray,
    group: CandidateGroup,
    row: np.ndarray,
    column: np.ndarray,
    cosine: bool,
) -> np.ndarray:
    if len(row) > _DENSITY_THRESHOLD * len(queries) * len(group.ids):
        scores = (queries @ group.vectors.T).take(row * len(group.ids) + column)
    else:
        scores = np.vecdot(
            queries.take(row, axis=0), group.vectors.take(column, axis=0)
        )
    if cosine:
        scores /= np.sqrt(
            np.vecdot(queries, queries)[row] * group.squared_lengths[column]
        )
    return scores


def _select_passthrough_columns(table: pa.Table) -> pa.Table:
    return table.select(
        [name for name in table.column_names if is_passthrough_column(name)]
    )
