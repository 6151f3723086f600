"""Inverted multi-index with one codebook per vector half and one cell per pair of codes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12

# Number of vectors per block when computing distances to a codebook.
BLOCK_ROWS = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal `size`. Codes i and j map to the cell ID i * size + j."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, vectors: np.ndarray, num_centroids: int, rng: np.random.Generator
    ) -> MultiIndex:
        """Run k-means independently on each half of the dimensions of `vectors`."""
        return cls(
            tuple(
                _fit_kmeans(half, num_centroids, rng)
                for half in np.array_split(vectors, 2, axis=1)
            )
        )

    @property
    def size(self) -> int:
        """The number of centroids in one codebook."""
        return len(self.codebooks[0])

    def nearest_cells(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        """Return each vector's `num_cells` nearest cells in order, using multi-sequence traversal.

        With both codebooks sorted by distance, the frontier holds the first unvisited cell of
        every grid row. Each step visits the nearest frontier cell and advances that row's cursor.
        """
        distances = self._distances(vectors)
        row_codes, col_codes = (
            np.argsort(half, axis=1, kind="stable")[:, :num_cells] for half in distances
        )
        row_dists, col_dists = (
            np.sort(half, axis=1)[:, :num_cells] for half in distances
        )
        col_dists = np.pad(col_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        frontier = row_dists + col_dists[:, :1]
        cursors = np.zeros(row_dists.shape, int)
        vec_idx = np.arange(len(vectors))
        cells = np.empty((len(vectors), num_cells), np.int64)
        for step in range(num_cells):
            row = frontier.argmin(axis=1)
            cells[:, step] = (
                row_codes[vec_idx, row] * self.size
                + col_codes[vec_idx, cursors[vec_idx, row]]
            )
            cursors[vec_idx, row] += 1
            frontier[vec_idx, row] = (
                row_dists[vec_idx, row] + col_dists[vec_idx, cursors[vec_idx, row]]
            )
        return cells

    def steps_to_meet(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of vectors, count the probes until either one reaches the other's cell."""

        def count_probes(
            query_dists: list[np.ndarray], target_dists: list[np.ndarray]
        ) -> np.ndarray:
            # Relative to the target cell, a cell is at least as near if col_delta <= -row_delta.
            # Count those pairs by merging the two lists in sorted order.
            row_deltas, col_deltas = (
                query_half
                - np.take_along_axis(
                    query_half, target_half.argmin(axis=1, keepdims=True), axis=1
                )
                for query_half, target_half in zip(query_dists, target_dists)
            )
            is_col = (
                np.argsort(np.hstack([col_deltas, -row_deltas]), axis=1, kind="stable")
                < self.size
            )
            return (is_col.cumsum(axis=1) * ~is_col).sum(axis=1)

        left_dists = self._distances(left)
        right_dists = self._distances(right)
        return np.minimum(
            count_probes(left_dists, right_dists), count_probes(right_dists, left_dists)
        )

    def _distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return list(map(_distances, np.array_split(vectors, 2, axis=1), self.codebooks))


def blocks(rows: np.ndarray) -> list[np.ndarray]:
    """Split `rows` into blocks of at most `BLOCK_ROWS` rows."""
    return [
        rows[start : start + BLOCK_ROWS] for start in range(0, len(rows), BLOCK_ROWS)
    ]


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances to the centroids, minus each point's squared norm."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[
        rng.choice(len(points), num_centroids, replace=len(points) < num_centroids)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        codes = np.concatenate(
            [_distances(b, centroids).argmin(axis=1) for b in blocks(points)]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(codes, minlength=num_centroids)[:, None]
        np.add.at(sums, codes, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
