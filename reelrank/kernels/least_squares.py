"""Batched non-negative ridge regression for user or movie factors.

Each vector ``x`` minimises ``sum(weight * ((rating - x . partner)^2 + reg_param * |x|^2))`` over
its ratings, subject to ``x >= 0``.
"""

import warnings
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from reelrank.kernels.arrays import stable_argsort, find_runs

# Up to this rank, solver call overhead exceeds the cost of the solve itself.
LOW_RANK_THRESHOLD = 16
# Memory used by one rating, excluding its vector, measured in vector elements.
CELLS_PER_RATING = 6

# Minimum batch size for solving low-rank systems with the vectorised Cholesky solver.
_LOCKSTEP_OWNERS = 64
# Elements per batch: enough to amortise numpy call overhead, few enough to fit in the CPU cache.
_BATCH_CELLS = 1 << 18
# Maximum ratio between the rating counts of owners in the same batch.
_MAX_PADDING_RATIO = 1.2
# The dual form is cheaper up to this many ratings per component; those fixed at zero count half.
_DUAL_FORM_RATIO = 0.9
# Up to this fraction, indexing selected rows or columns is faster than a full pass.
_FEW_RATINGS_RATIO = 0.25
_TOLERANCE = 1e-9
# Block pivoting usually converges in a few iterations, but it can cycle.
PIVOT_STEPS = 30
# Keeps a matrix positive definite when the regularisation would be lost to rounding.
_JITTER = 1e-12
# Incremental updates lose precision once matrix entries are this many times the ridge term.
_MAX_UPDATE_MAGNITUDE_RATIO = 1e5


class Evidence(NamedTuple):
    """Weighted ratings between owners (the side being solved) and partners (the fixed side)."""

    owner: np.ndarray
    partner: np.ndarray
    weight: np.ndarray
    rating: np.ndarray
    partner_vectors: np.ndarray

    def take(self, rows: np.ndarray) -> "Evidence":
        """Select ratings by boolean mask or indexes, keeping all partner vectors."""
        if rows.dtype == bool:
            rows = slice(None) if rows.all() else np.flatnonzero(rows)
        return Evidence(*(column[rows] for column in self[:4]), self.partner_vectors)

    def merge(self, other: "Evidence") -> "Evidence":
        """Concatenate the ratings and partner vectors of both instances."""
        reindexed = other._replace(partner=other.partner + len(self.partner_vectors))
        return Evidence(*(np.concatenate(columns) for columns in zip(self, reindexed)))


class _PaddedBatch(NamedTuple):
    """One row of ratings per owner, each scaled by ``sqrt(weight)``. Padding has scale 0."""

    partner: np.ndarray
    scale: np.ndarray
    target: np.ndarray
    partner_vectors: np.ndarray

    def design(self, positions: slice = slice(None)) -> np.ndarray:
        """Build each owner's design matrix from the scaled partner vectors at ``positions``."""
        design = self.partner_vectors.take(self.partner[:, positions], axis=0).astype(
            float, copy=False
        )
        scale = self.scale[:, positions]
        if (is_scaled := scale != 1).mean() < _FEW_RATINGS_RATIO:
            design[is_scaled] *= scale[is_scaled, None]
        else:
            design *= scale[..., None]
        return design

    def normal_equations(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute each owner's Gram matrix and moment vector, accumulating long rows in chunks."""
        chunk_size = _BATCH_CELLS // self.partner_vectors.shape[1]
        gram = 0
        moment = 0
        for start in range(0, self.target.shape[1], chunk_size):
            design = self.design(positions := slice(start, start + chunk_size))
            sums = design.mT @ design, (self.target[:, None, positions] @ design)[:, 0]
            gram, moment = (gram + sums[0], moment + sums[1]) if start else sums
        return gram, moment


def solve(
    ratings: Evidence,
    n_owners: int,
    reg_param: float,
    initial_free: np.ndarray | None = None,
) -> np.ndarray:
    """Solve for the factors of owners 0 to ``n_owners - 1``. Owners without ratings get NaN.

    ``initial_free`` marks the components that are likely to be positive. It only affects run time.
    """
    rank = ratings.partner_vectors.shape[1]
    vectors = np.full((n_owners, rank), np.nan)
    for owners, batch, weight in _iter_padded_batches(ratings):
        free = (
            np.ones((len(owners), rank), bool)
            if initial_free is None
            else initial_free[owners]
        )
        ridge = reg_param * weight
        n_ratings = batch.target.shape[1]
        if n_ratings < _DUAL_FORM_RATIO * (rank + free.sum() / len(free)) / 2:
            dual_state = np.empty((len(owners), n_ratings, n_ratings)), np.zeros_like(
                free
            )
            problem = batch.design(), batch.target, ridge
            vectors[owners] = _solve_block_pivoting(
                _solve_dual_step, free, *problem, *dual_state
            )
        else:
            vectors[owners] = _solve_block_pivoting(
                _solve_primal_step, free, *batch.normal_equations(), ridge
            )
    return vectors


def solve_normal_equations(
    gram: np.ndarray,
    moment: np.ndarray,
    ridge: np.ndarray,
    initial_free: np.ndarray | None = None,
) -> np.ndarray:
    """Minimise ``x'(gram + ridge I)x - 2 moment'x`` over ``x >= 0`` for a batch of problems."""
    free = np.ones(moment.shape, bool) if initial_free is None else initial_free
    return _solve_block_pivoting(_solve_primal_step, free, gram, moment, ridge)


def compress_ratings(ratings: Evidence) -> Evidence:
    """Replace the ratings of high-volume owners using :func:`build_pseudo_ratings`."""
    width = ratings.partner_vectors.shape[1] + 1
    is_high_volume = (np.bincount(ratings.owner) > 2 * width)[ratings.owner]
    if not is_high_volume.any():
        return ratings
    sufficient_stats = []
    for owners, batch, weight in _iter_padded_batches(ratings.take(is_high_volume)):
        augmented = np.concatenate((batch.design(), batch.target[..., None]), axis=2)
        sufficient_stats.append((owners, augmented.mT @ augmented, weight))
    return ratings.take(~is_high_volume).merge(build_pseudo_ratings(sufficient_stats))


def should_compress(ratings: Evidence, n_copies: int = 1) -> bool:
    """Return whether :func:`compress_ratings` saves space, given up to ``n_copies`` of each vector.

    Ratings share partner vectors, whereas each pseudo-rating needs its own.
    """
    counts, (n_partners, rank) = (
        np.bincount(ratings.owner),
        ratings.partner_vectors.shape,
    )
    n_ratings = counts.sum()
    n_remaining = np.where(counts > 2 * (rank + 1), rank + 1, counts).sum()
    n_cells = (
        min(n_partners * n_copies, n_ratings) * rank + n_ratings * CELLS_PER_RATING
    )
    return n_remaining * (rank + CELLS_PER_RATING) < n_cells


def build_pseudo_ratings(
    sufficient_stats: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> Evidence:
    """Build ``rank + 1`` pseudo-ratings per owner from (owners, second moments, weights) batches.

    They are the Cholesky factor of the owner's second moments, so they give the same solution as
    the original ratings and their number does not depend on the original count.
    """
    factors = []
    for owners, moments, weight in sufficient_stats:
        width = moments.shape[1]
        moments = _add_ridge(moments, np.full(len(owners), np.finfo(float).tiny))
        row_weight = weight / width
        factor = np.linalg.cholesky(moments).mT / np.sqrt(row_weight)[:, None, None]
        factors.append(
            (owners.repeat(width), row_weight.repeat(width), factor.reshape(-1, width))
        )
    owner, weight, rows = map(np.concatenate, zip(*factors))
    return Evidence(owner, np.arange(len(owner)), weight, rows[:, -1], rows[:, :-1])


def _iter_padded_batches(
    ratings: Evidence,
) -> Iterator[tuple[np.ndarray, _PaddedBatch, np.ndarray]]:
    """Yield batches of owners with their padded ratings and total weights."""
    if (ratings.owner[1:] < ratings.owner[:-1]).any():
        ratings = ratings.take(stable_argsort(ratings.owner))
    starts, counts = find_runs(ratings.owner)
    for batch in batch_by_size(
        counts, _BATCH_CELLS // ratings.partner_vectors.shape[1]
    ):
        offsets = np.arange(counts[batch].max())
        is_valid = offsets < counts[batch, None]
        rows = starts[batch, None] + offsets * is_valid
        scale = np.sqrt(ratings.weight[rows]) * is_valid
        target = ratings.rating[rows] * scale
        padded = _PaddedBatch(
            ratings.partner[rows], scale, target, ratings.partner_vectors
        )
        yield ratings.owner[starts[batch]], padded, np.vecdot(scale, scale)


def batch_by_size(counts: np.ndarray, n_ratings: int) -> Iterator[np.ndarray]:
    """Bucket owners by rating count and yield batches of about ``n_ratings`` ratings each."""
    order = stable_argsort(counts)
    size_bucket = np.ceil(np.log(counts[order]) / np.log(_MAX_PADDING_RATIO))
    for start, length in zip(*find_runs(size_bucket)):
        members = order[start : start + length]
        n_batches = min(length, 1 + counts[members].sum() // n_ratings)
        yield from np.array_split(members, n_batches)


def _solve_block_pivoting(
    solve_step: Callable[..., np.ndarray], free: np.ndarray, *problem: np.ndarray
) -> np.ndarray:
    """Solve non-negative least squares by block principal pivoting (Kim and Park, 2011).

    ``solve_step`` solves with the non-free components fixed at zero. It returns the solution for
    free components and the scaled descent direction for fixed ones, so the free set is optimal
    when the signs agree with it. Problems that do not converge by flipping all infeasible
    components fall back to the slower active-set method, with a warning that reports their count.
    """
    solution, pending = np.empty(free.shape), np.arange(len(free))
    for _ in range(PIVOT_STEPS):
        values = solve_step(free, *problem)
        solution[pending] = np.maximum(values * free, 0)
        tolerance = _TOLERANCE * np.abs(values.max(axis=1, keepdims=True))
        infeasible = (free & (values < -tolerance)) | (~free & (values > tolerance))
        free = free ^ infeasible
        if not (unconverged := infeasible.any(axis=1)).any():
            return solution
        if not unconverged.all():
            pending, free, *problem = (
                array[unconverged] for array in (pending, free, *problem)
            )
    warnings.warn(
        f"{len(pending)} vectors needed the active-set method", RuntimeWarning
    )
    for i, row in enumerate(pending):
        solution[row] = _solve_active_set(
            solve_step, solution[row], *(array[[i]] for array in problem)
        )
    return solution


def _solve_active_set(
    solve_step: Callable[..., np.ndarray], x: np.ndarray, *problem: np.ndarray
) -> np.ndarray:
    """Solve one problem from a feasible ``x`` by the active-set method of Lawson and Hanson.

    Every pass lowers the loss, so a set of components recurs only at the optimum within rounding.
    """
    free, visited = x > 0, set()
    while free.tobytes() not in visited:
        visited.add(free.tobytes())
        while (
            blocking := free & ((values := solve_step(free[None], *problem)[0]) < 0)
        ).any():
            step_sizes = x[blocking] / (x - values)[blocking]
            x = np.maximum(x + step_sizes.min() * (values * free - x), 0)
            free[np.flatnonzero(blocking)[step_sizes.argmin()]] = False
        x, descent = values * free, values * ~free
        free[descent.argmax()] |= descent.max() > 0
    return x


def _solve_primal_step(
    free: np.ndarray, gram: np.ndarray, moment: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    """Solve the primal system, which has one equation per free component."""
    if free.shape[1] <= LOW_RANK_THRESHOLD and len(free) >= _LOCKSTEP_OWNERS:
        return _solve_cholesky_step(free, gram, moment, ridge)
    if free.all():
        return np.linalg.solve(_add_ridge(gram.copy(), ridge), moment[..., None])[
            ..., 0
        ]
    row = np.arange(len(free))[:, None]
    selected = np.argsort(~free, axis=1, kind="stable")[:, : free.sum(axis=1).max()]
    is_valid = free[row, selected]
    gram_rows = gram[row, selected]
    system = gram_rows.mT[row, selected] * (is_valid[:, :, None] & is_valid[:, None, :])
    x_free = np.linalg.solve(
        _add_ridge(system, ridge), (moment[row, selected] * is_valid)[..., None]
    )
    values = (moment - (x_free.mT @ gram_rows)[:, 0]) / ridge[:, None]
    values[free] = x_free[..., 0][is_valid]
    return values


def _solve_cholesky_step(
    free: np.ndarray, gram: np.ndarray, moment: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    """Solve the primal system by Cholesky decomposition, vectorised across owners.

    A component fixed at zero gets a row of zeros in the factor, which removes it from the system.
    """
    n_owners, rank = free.shape
    system, factor = np.empty((2, rank, rank + 1, n_owners))
    system[:, :rank], system[:, rank] = gram.transpose(1, 2, 0), moment.T
    scale = free.T.astype(float, order="C")
    x = np.empty((rank, n_owners))
    for i in range(rank):
        row = system[i, i:] - np.einsum("jb,jkb->kb", factor[:i, i], factor[:i, i:])
        scale[i] /= np.sqrt(np.maximum(row[0], 0) + ridge + _JITTER * system[i, i])
        np.multiply(row, scale[i], out=factor[i, i:])
    for i in reversed(range(rank)):
        partial_sum = np.einsum("jb,jb->b", factor[i, i + 1 : rank], x[i + 1 :])
        x[i] = (factor[i, rank] - partial_sum) * scale[i]
    descent = (system[:, rank] - np.einsum("ijb,jb->ib", system[:, :rank], x)) / ridge
    return np.where(scale > 0, x, descent).T


def _solve_dual_step(
    free: np.ndarray,
    design: np.ndarray,
    target: np.ndarray,
    ridge: np.ndarray,
    system: np.ndarray,
    prev_free: np.ndarray,
) -> np.ndarray:
    """Solve the dual system, which has one equation per rating and is much smaller for few ratings.

    ``system`` and ``prev_free`` are updated in place so that the next iteration can reuse them.
    """
    if not (
        prev_free.any()
        and _try_update_dual_system(system, prev_free, free, design, ridge)
    ):
        _build_dual_system(system, free, design, ridge)
    prev_free[:] = free
    return (np.linalg.solve(system, target[..., None]).mT @ design)[:, 0]


def _build_dual_system(
    system: np.ndarray, free: np.ndarray, design: np.ndarray, ridge: np.ndarray
) -> None:
    """Fill ``system`` with the dual equations of the free components."""
    free_design = (
        design if free.all() else design * free.astype(design.dtype)[:, None, :]
    )
    _add_ridge(np.matmul(free_design, free_design.mT, out=system), ridge)


def _try_update_dual_system(
    system: np.ndarray,
    prev_free: np.ndarray,
    free: np.ndarray,
    design: np.ndarray,
    ridge: np.ndarray,
) -> bool:
    """Apply a low-rank update for flipped components. Return False if too slow or inaccurate."""
    is_unchanged = free == prev_free
    n_flipped = free.shape[1] - is_unchanged.sum(axis=1).min()
    if n_flipped >= _FEW_RATINGS_RATIO * free.shape[1]:
        return False
    row = np.arange(len(free))[:, None]
    selected = np.argsort(is_unchanged, axis=1, kind="stable")[:, :n_flipped]
    columns = design.mT[row, selected]
    diagonal_bound = np.einsum("bii->bi", system) + np.einsum(
        "bki,bki->bi", columns, columns
    )
    if not (diagonal_bound < _MAX_UPDATE_MAGNITUDE_RATIO * ridge[:, None]).all():
        return False
    signs = np.subtract(free[row, selected], prev_free[row, selected], dtype=float)
    system += columns.mT @ (columns * signs[..., None])
    return True


def _add_ridge(matrices: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    diagonals = np.einsum("bii->bi", matrices)
    diagonals += ridge[:, None] + _JITTER * diagonals
    return matrices
