"""IVF-PQ: an inverted file with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass

import numpy as np

CODEWORDS = 256

_LLOYD_STEPS = 8
_BLOCK = 2048


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ quantiser: one centroid per inverted list, one codebook per residual subspace."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, subspaces: int, seed: int
    ) -> "Quantiser":
        """Fit centroids and codebooks by k-means. Small samples yield fewer lists and codewords."""
        rng = np.random.default_rng(seed)
        centroids = _k_means(sample, lists, rng)
        residuals = sample - centroids[_nearest(sample, centroids)]
        subvectors = np.array_split(residuals, min(subspaces, sample.shape[1]), axis=1)
        return cls(centroids, [_k_means(part, CODEWORDS, rng) for part in subvectors])

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's inverted list id, PQ codes and Euclidean reconstruction error."""
        list_ids = _nearest(points, self.centroids)
        codes, squared_error = [], np.zeros(len(points))
        for subvectors, codebook in self._subspaces(points - self.centroids[list_ids]):
            codes.append(_nearest(subvectors, codebook))
            squared_error += np.square(subvectors - codebook[codes[-1]]).sum(axis=1)
        return list_ids, np.column_stack(codes).astype(np.uint8), np.sqrt(squared_error)

    def probes(self, points: np.ndarray, margin: float) -> np.ndarray:
        """Return a mask of the inverted lists to probe for each point.

        A list is probed if the point is within ``margin`` of the hyperplane halfway between that
        list's centroid and the point's nearest centroid.
        """
        squared = _squared_distances(points, self.centroids)
        nearest_centroids = self.centroids[squared.argmin(axis=1)]
        centroid_distances = np.sqrt(
            _squared_distances(nearest_centroids, self.centroids)
        )
        return (
            squared - squared.min(axis=1, keepdims=True)
            <= 2 * margin * centroid_distances
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances to one list's codes, with one table lookup per subspace."""
        squared = np.zeros((len(queries), len(codes)))
        for subspace, (subvectors, codebook) in enumerate(
            self._subspaces(queries - self.centroids[list_id])
        ):
            squared += _squared_distances(subvectors, codebook)[:, codes[:, subspace]]
        return np.sqrt(squared)

    def _subspaces(self, residuals: np.ndarray) -> zip:
        return zip(
            np.array_split(residuals, len(self.codebooks), axis=1), self.codebooks
        )


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared = points @ (-2 * others.T)
    squared += np.square(points).sum(axis=1)[:, None]
    squared += np.square(others).sum(axis=1)
    return np.maximum(squared, 0, out=squared)


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    blocks = np.split(points, np.arange(_BLOCK, len(points), _BLOCK))
    return np.concatenate(
        [(half_sq_norms - block @ centroids.T).argmin(axis=1) for block in blocks]
    )


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:num_clusters]]
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest(points, centroids)
        sizes = np.bincount(assignments)
        sums = np.column_stack(
            [np.bincount(assignments, column) for column in points.T]
        )
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
