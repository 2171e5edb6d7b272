"""IVF-PQ: inverted lists with product-quantised residuals (Jegou, Douze and Schmid, 2011).

Runs locally within a task. All distances are Euclidean distances between unit vectors.
"""

from typing import NamedTuple

import numpy as np

from reelrank.kernels.arrays import normalise_rows

# Dimensions encoded by each byte of a PQ code, and the number of centroids per codebook.
SUBSPACE_WIDTH = 4
CODEBOOK_SIZE = 256

_ITERATIONS = 8
_POINTS_PER_CENTROID = 40
# Prevents floating-point error from pruning a pair that lies exactly on a bound.
_DISTANCE_TOLERANCE = 1e-4


class Quantiser(NamedTuple):
    """One coarse centroid per inverted list, and one codebook per residual subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Truncate or zero-pad vectors to the centroid dimension. Distances never increase."""
        return _pad_or_truncate(unit_vectors, self.centres.shape[1])

    def probe(self, points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's list ID and a mask of lists whose boundary is within ``radius``."""
        distances = _squared_distances(points, self.centres)
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            _squared_distances(self.centres[list_ids], self.centres)
        )
        return (
            list_ids,
            distances - distances.min(axis=1, keepdims=True)
            <= 2 * radius * centroid_distances + _DISTANCE_TOLERANCE,
        )

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes of the points' residuals and their reconstruction errors."""
        codes = np.empty((len(points), len(self.codebooks)), np.uint8)
        squared_errors = np.zeros(len(points))
        for subspace, subvectors in enumerate(
            _split_subspaces(points - self.centres[list_ids])
        ):
            distances = _squared_distances(subvectors, self.codebooks[subspace])
            codes[:, subspace] = distances.argmin(axis=1)
            squared_errors += distances.min(axis=1)
        return codes, np.sqrt(squared_errors)

    def lower_bounds(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        """Return distance lower bounds between a list's encoded vectors and unquantised queries.

        The asymmetric distance sums one lookup table entry per code byte. It differs from the true
        distance by at most the code's reconstruction error.
        """
        squared_distances = np.zeros((len(codes), len(queries)), np.float32)
        for subspace, subvectors in enumerate(
            _split_subspaces(queries - self.centres[list_id])
        ):
            table = _squared_distances(self.codebooks[subspace], subvectors).astype(
                np.float32
            )
            squared_distances += table[codes[:, subspace]]
        return np.sqrt(squared_distances) - (errors[:, None] + _DISTANCE_TOLERANCE)


def fit_quantiser(unit_vectors: np.ndarray, n_lists: int, radius: float) -> Quantiser:
    """Fit coarse centroids and codebooks with k-means. ``unit_vectors`` must be in random order.

    Centroids within ``radius`` of each other are merged, since they would be probed together.
    """
    points = _pad_or_truncate(
        unit_vectors, -(-unit_vectors.shape[1] // SUBSPACE_WIDTH) * SUBSPACE_WIDTH
    )
    centroids = _k_means(points, n_lists)
    keep_mask = np.ones(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= (
                np.linalg.norm(centroids[i + 1 :] - centroid, axis=1) > radius
            )
    centroids = centroids[keep_mask]
    residuals = points - centroids[_find_nearest_centroids(points, centroids)]
    codebooks = [
        _k_means(subvectors, CODEBOOK_SIZE)
        for subvectors in _split_subspaces(residuals)
    ]
    return Quantiser(centroids, np.stack(codebooks))


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero vectors, rescaling first to avoid overflow and underflow."""
    return normalise_rows(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    points = np.ascontiguousarray(points[: k * _POINTS_PER_CENTROID])
    centroids = points[:k].copy()
    for _ in range(_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        np.divide(sums, counts[:, None], out=centroids, where=counts[:, None] > 0)
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = np.vecdot(centroids, centroids) / 2
    blocks = np.array_split(points, len(points) // 256 + 1)
    return np.concatenate(
        [(block @ centroids.T - half_norms).argmax(axis=1) for block in blocks]
    )


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(np.vecdot(a, a)[:, None] + np.vecdot(b, b) - 2 * a @ b.T, 0)


def _split_subspaces(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, points.shape[1] // SUBSPACE_WIDTH, axis=1)


def _pad_or_truncate(points: np.ndarray, n_dims: int) -> np.ndarray:
    return np.pad(points[:, :n_dims], ((0, 0), (0, max(0, n_dims - points.shape[1]))))
