"""Row-wise top-k selection and random sampling."""

import math

import numpy as np

from reelrank.kernels.arrays import offsets_in_runs, uniform


def top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's top ``k`` entries as ``(row, position, column)``, by descending score.

    Ties go to the lower column, including at the cutoff. Entries of ``-inf`` are never selected.
    """
    row, column = prefilter_top_k(scores, k)
    selected, position = sparse_top_k_per_row(row, scores[row, column], k)
    return row[selected], position, column[selected]


def prefilter_top_k(
    scores: np.ndarray, k: int, margin: float = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return indexes of a small superset of the entries within ``margin`` of each row's top k.

    Columns are grouped round-robin. The k-th highest group maximum is a threshold that only
    slightly more than ``k`` entries reach, and only the groups that reach it are rescanned.
    """
    n_rows, n_columns = scores.shape
    k = min(k, n_columns)
    group_size = max(1, math.isqrt(n_columns // k) - 2)
    n_groups = n_columns // group_size
    maxima = (
        scores[:, : n_groups * group_size]
        .reshape(n_rows, group_size, n_groups)
        .max(axis=1)
    )
    remainder = scores[:, n_groups * group_size :]
    np.maximum(
        maxima[:, : remainder.shape[1]], remainder, out=maxima[:, : remainder.shape[1]]
    )
    threshold = np.maximum(
        np.partition(maxima, -k)[:, -k] - margin, np.finfo(scores.dtype).min
    )

    groups = np.flatnonzero(maxima >= threshold[:, None])
    row = groups // n_groups
    column = groups - row * n_groups
    if group_size == 1:
        return row, column
    columns = column[:, None] + np.arange(0, n_columns, n_groups)
    flat_indexes = columns + (row * n_columns)[:, None]
    meets_threshold = (
        scores.take(flat_indexes, mode="clip") >= threshold[row, None]
    ) & (columns < n_columns)
    return np.divmod(np.sort(flat_indexes[meets_threshold]), n_columns)


def sparse_top_k_per_row(
    row: np.ndarray, score: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indexes and one-based positions of the top ``k`` scores per ``row``, highest first.

    ``row`` must be sorted. Ties keep their input order.
    """
    counts = np.bincount(row)
    starts = np.cumsum(counts) - counts
    width = int(counts.max(initial=0))
    if width > 2 * k + 16:
        # A row with many ties would inflate the padding of all others, so prune it to k first.
        keep_mask = np.ones(len(row), bool)
        for start, count in np.column_stack((starts, counts))[
            counts > 2 * k + 16
        ].tolist():
            keep_mask[
                start + np.argsort(-score[start : start + count], kind="stable")[k:]
            ] = False
        keep_indexes = np.flatnonzero(keep_mask)
        selected, position = sparse_top_k_per_row(
            row[keep_indexes], score[keep_indexes], k
        )
        return keep_indexes[selected], position

    padded = np.full((len(counts), width), np.inf)
    padded[np.arange(width) < counts[:, None]] = -score
    # A stable sort is several times slower than an unstable sort followed by tie-breaking.
    order = padded.argsort(axis=1)
    padded.sort(axis=1)
    order[:, 1:] += (padded[:, 1:] != padded[:, :-1]).cumsum(axis=1) << 32
    order.sort(axis=1)
    indexes = (order[:, :k] & 0xFFFFFFFF) + starts[:, None]
    lengths = np.minimum(counts, k)
    return (
        indexes[np.arange(min(width, k)) < lengths[:, None]],
        offsets_in_runs(lengths) + 1,
    )


def sample_without_replacement(
    seeds: np.ndarray, sizes: np.ndarray, n: int
) -> np.ndarray:
    """Return the first ``n`` values of a uniform random permutation of ``range(size)`` per seed.

    Values in columns at index ``size`` or above are undefined.
    """
    remaining = np.maximum(sizes[:, None] - np.arange(n), 1)
    samples = (uniform(seeds, n) * remaining).astype(np.int64)
    # Each sample indexes into the remaining values; map back to the original range in reverse order.
    for step in range(n - 2, -1, -1):
        samples[:, step + 1 :] += samples[:, step + 1 :] >= samples[:, [step]]
    return samples
