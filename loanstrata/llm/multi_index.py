"""Inverted multi-index (Babenko and Lempitsky, 2012) for cosine similarity search.

Each half of a unit vector is quantized with its own codebook. A pair of codewords identifies a cell, so two small
codebooks define a fine grid. The distance to a cell is the sum of the distances to its two codewords, so cells can
be enumerated nearest first without scanning the whole grid.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 12
_TRIAL_PAIRS = 2_000


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to avoid overflow and underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    vectors = rescale_rows(vectors)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between the rows of two matrices."""
    left = rescale_rows(left)
    right = rescale_rows(right)
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index defined by two codebooks of equal size."""

    codebooks: tuple[np.ndarray, np.ndarray]

    @staticmethod
    def fit(
        sample: np.ndarray, n_codewords: int, rng: np.random.Generator
    ) -> "MultiIndex":
        first, second = (
            _fit_k_means(subvectors, n_codewords, rng)
            for subvectors in _split_subvectors(sample)
        )
        return MultiIndex((first, second))

    @property
    def cells(self) -> int:
        return len(self.codebooks[0]) ** 2

    def nearest_cells(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one cell id per vector at each step, nearest first, using a vectorized multi-sequence traversal.

        With both codebooks sorted by distance, the cells in each grid row are also sorted. The next nearest cell
        is therefore always the first unvisited cell of some row.
        """
        distances = list(
            map(_centroid_distances, _split_subvectors(vectors), self.codebooks)
        )
        rows, columns = (half.argsort(axis=1, kind="stable") for half in distances)
        row_costs, column_costs = (np.sort(half, axis=1) for half in distances)
        column_costs = np.pad(column_costs, [(0, 0), (0, 1)], constant_values=np.inf)
        vector_ids = np.arange(len(vectors))
        visited = np.zeros_like(rows)
        frontier = row_costs + column_costs[:, :1]
        for step in range(self.cells):
            row = frontier[:, : step + 1].argmin(axis=1)
            yield rows[vector_ids, row] * columns.shape[1] + columns[
                vector_ids, visited[vector_ids, row]
            ]
            visited[vector_ids, row] += 1
            frontier[vector_ids, row] = (
                row_costs[vector_ids, row]
                + column_costs[vector_ids, visited[vector_ids, row]]
            )

    def visits_for(
        self,
        sample: np.ndarray,
        threshold: float,
        recall: float,
        rng: np.random.Generator,
    ) -> int:
        """Estimate how many cells to probe to reach ``recall`` on worst-case pairs, those exactly at the threshold.

        Trial pairs are generated by rotating sample vectors along directions in which the sample varies. A pair is
        found if the vector with the lower cell id probes the other vector's cell.
        """
        anchors, toward, away = normalize_rows(sample)[
            rng.integers(len(sample), size=(3, _TRIAL_PAIRS))
        ]
        directions = toward - away + 1e-6 * rng.standard_normal(anchors.shape)
        orthogonal = normalize_rows(
            directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
        )
        neighbors = threshold * anchors + np.sqrt(1 - threshold**2) * orthogonal
        anchor_cells, neighbor_cells = (
            next(self.nearest_cells(vectors)) for vectors in (anchors, neighbors)
        )
        queries = np.where((anchor_cells < neighbor_cells)[:, None], anchors, neighbors)
        is_found = np.zeros(_TRIAL_PAIRS, bool)
        for n_probes, cells in enumerate(self.nearest_cells(queries), start=1):
            is_found |= cells == np.maximum(anchor_cells, neighbor_cells)
            if is_found.mean() >= recall:
                return n_probes
        return self.cells


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(normalize_rows(vectors), 2, axis=1)


def _centroid_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting the point's squared norm as it does not affect ranking."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _fit_k_means(
    points: np.ndarray, n_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ seeding, which places few centroids in tight near-duplicate clusters."""
    codebook, min_sq_distances = [], np.full(len(points), 4.0)
    for _ in range(n_codewords):
        codebook.append(
            points[rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - codebook[-1]) ** 2).sum(axis=1) + 1e-12
        )
    codebook = np.array(codebook)
    batches = np.array_split(points, len(points) // 4096 + 1)
    for _ in range(_LLOYD_STEPS):
        assignments = np.concatenate(
            [_centroid_distances(batch, codebook).argmin(axis=1) for batch in batches]
        )
        for codeword in np.unique(assignments):
            codebook[codeword] = points[assignments == codeword].mean(axis=0)
    return codebook
