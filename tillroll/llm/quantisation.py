"""Inverted file index with product-quantised residuals (IVF-PQ; Jegou, Douze and Schmid, 2011)."""

from typing import NamedTuple

import numpy as np

_CODEWORDS = 256
_POINTS_PER_CODEWORD = 32
_LLOYD_STEPS = 8
_DISTANCES_PER_CHUNK = 1 << 20


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances from each point to each centre, preserving leading batch axes."""
    distances = points @ (-2 * np.swapaxes(centres, -1, -2))
    distances += (points**2).sum(axis=-1)[..., None]
    distances += (centres**2).sum(axis=-1)[..., None, :]
    return distances


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        points, len(points) * len(centres) // _DISTANCES_PER_CHUNK + 1
    )
    return np.concatenate(
        [squared_distances(chunk, centres).argmin(axis=1) for chunk in chunks]
    )


def _fit_codebook(sample: np.ndarray, n_centres: int) -> np.ndarray:
    """Fit up to `n_centres` k-means centres with Lloyd's algorithm. `sample` must be shuffled."""
    centres = sample[:n_centres].copy()
    for _ in range(_LLOYD_STEPS):
        assignments = _find_nearest_centres(sample, centres)
        counts = np.bincount(assignments, minlength=len(centres))
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centres)) for column in sample.T]
        )
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


class Quantiser(NamedTuple):
    """The `centroids` of the inverted lists, and one codebook per residual subspace."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, n_subspaces: int, min_spacing: float
    ) -> "Quantiser":
        """Fit on a sample whose dimensionality is a multiple of `n_subspaces`.

        Centroids closer than `min_spacing` to an earlier one are dropped: they would only split a
        cluster of near-duplicates across lists that all its members then have to probe.
        """
        centroids = _fit_codebook(sample, n_lists)
        too_close = np.tril(
            squared_distances(centroids, centroids) < min_spacing**2, -1
        ).any(axis=1)
        centroids = centroids[~too_close]
        subsample = sample[: _CODEWORDS * _POINTS_PER_CODEWORD]
        residuals = subsample - centroids[_find_nearest_centres(subsample, centroids)]
        subspaces = np.split(residuals, n_subspaces, axis=1)
        return cls(
            centroids,
            np.stack([_fit_codebook(subspace, _CODEWORDS) for subspace in subspaces]),
        )

    def probes(
        self, points: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest list and a mask of lists whose boundary is within `margin`."""
        distances = squared_distances(
            points.astype(np.float64), self.centroids.astype(np.float64)
        )
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(squared_distances(self.centroids[list_ids], self.centroids), 0)
        )
        return (
            list_ids,
            distances - distances.min(axis=1, keepdims=True)
            <= 2 * margin * centroid_distances,
        )

    def tables(self, points: np.ndarray, list_ids: np.ndarray | int) -> np.ndarray:
        """Return squared residual-to-codeword distances, indexed by subspace, point and code."""
        residuals = (points - self.centroids[list_ids]).reshape(
            len(points), len(self.codebooks), -1
        )
        return squared_distances(
            np.ascontiguousarray(residuals.swapaxes(0, 1)), self.codebooks
        )

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ code (one byte per subspace) and its reconstruction error."""
        distance_tables = self.tables(points, list_ids)
        codes = distance_tables.argmin(axis=2)
        squared_errors = np.take_along_axis(distance_tables, codes[..., None], 2).sum(
            axis=(0, 2)
        )
        return codes.T.astype(np.uint8), np.sqrt(np.maximum(squared_errors, 0))

    def asymmetric_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from a list's encoded vectors (rows) to raw queries (columns)."""
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for table, code in zip(self.tables(queries, list_id), codes.T):
            distances += np.ascontiguousarray(table.T)[code]
        return distances
