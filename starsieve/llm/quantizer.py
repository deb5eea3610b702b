"""An inverted file product quantizer (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011).

Each vector is assigned to the inverted list of its nearest coarse centroid. Its residual from that
centroid is split into subspaces, each encoded as the one-byte index of the nearest codeword.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SUBSPACE_WIDTH = 4
_CODEWORDS = 256
_SAMPLES_PER_CODEWORD = 32
_KMEANS_ITERATIONS = 8
_CALIBRATION_PAIRS = 2000

# Maximum number of distances held in memory at once.
_BLOCK_SIZE = 2**22


@dataclass(frozen=True)
class Quantizer:
    centroids: np.ndarray
    codebooks: np.ndarray
    n_probes: int

    @classmethod
    def fit(
        cls, sample: list[np.ndarray], n_lists: int, cosine: float, recall: float
    ) -> Quantizer:
        """Train the centroids and codebooks, and calibrate the number of lists to probe.

        The probe count achieves the target ``recall`` for pairs whose similarity is exactly
        ``cosine``; closer pairs are easier to find. Calibration uses held-out vectors.
        A ``recall`` of 1 probes every list.
        """
        rng = np.random.default_rng(0)
        dim = -(-max(map(len, sample)) // _SUBSPACE_WIDTH) * _SUBSPACE_WIDTH
        shuffled = rng.permutation(_stack_vectors(sample, dim))
        holdout, train = np.split(shuffled, [min(_CALIBRATION_PAIRS, len(sample) // 4)])
        centroids = _fit_kmeans(train, n_lists, rng)
        subset = train[: _CODEWORDS * _SAMPLES_PER_CODEWORD]
        residuals = _split_subspaces(
            subset - centroids[_find_nearest_centroids(subset, centroids)[:, 0]]
        )
        codebooks = np.stack(
            [_fit_kmeans(subspace, _CODEWORDS, rng) for subspace in residuals]
        )
        if recall >= 1 or not len(holdout):
            return cls(centroids, codebooks, len(centroids))
        required_probes = _estimate_required_probes(
            rng.choice(holdout, _CALIBRATION_PAIRS), centroids, cosine, rng
        )
        return cls(
            centroids,
            codebooks,
            int(np.quantile(required_probes, recall, method="higher")),
        )

    def points(self, unit_vectors: list[np.ndarray] | np.ndarray) -> np.ndarray:
        """Pad or truncate vectors to the quantizer's dimension. Distances never increase."""
        return _stack_vectors(unit_vectors, self.centroids.shape[1])

    def probes(self, points: np.ndarray) -> np.ndarray:
        """Return the inverted lists to search for each point, starting with its assigned list."""
        return _find_nearest_centroids(points, self.centroids, self.n_probes)

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ code and L2 reconstruction error of each point."""
        residuals = _split_subspaces(points - self.centroids[list_ids])
        codes = [
            _find_nearest_centroids(subspace, codebook)[:, 0]
            for subspace, codebook in zip(residuals, self.codebooks)
        ]
        errors = residuals - np.stack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        return np.column_stack(codes).astype(np.uint8), np.sqrt(
            (errors**2).sum(axis=(0, 2))
        )

    def squared_distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances between a list's codes and unquantized queries.

        Each distance takes one table lookup per subspace.
        """
        distances = np.zeros((len(codes), len(queries)), np.float32)
        residuals = queries - self.centroids[list_id]
        for code, codebook, subspace in zip(
            codes.T, self.codebooks, _split_subspaces(residuals)
        ):
            lookup_table = (codebook**2).sum(
                axis=1, keepdims=True
            ) - 2 * codebook @ subspace.T
            distances += lookup_table[code]
        return distances + (residuals**2).sum(axis=1)


def _stack_vectors(vectors: list[np.ndarray] | np.ndarray, dim: int) -> np.ndarray:
    points = np.zeros((len(vectors), dim), np.float32)
    if isinstance(vectors, np.ndarray):
        points[:, : vectors.shape[1]] = vectors[:, :dim]
    else:
        for point, vector in zip(points, vectors):
            point[: len(vector)] = vector[:dim]
    return points


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        points.reshape(len(points), -1, _SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _score_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score every centroid for each point; a higher score means a closer centroid."""
    return points @ centroids.T - (centroids**2).sum(axis=1) / 2


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, n: int = 1
) -> np.ndarray:
    nearest = []
    for block in np.array_split(
        points, 1 + len(points) * len(centroids) // _BLOCK_SIZE
    ):
        scores = _score_centroids(block, centroids)
        if n == 1:
            nearest.append(scores.argmax(axis=1, keepdims=True))
        else:
            top_n = np.argpartition(scores, -n, axis=1)[:, -n:]
            order = np.argsort(-np.take_along_axis(scores, top_n, axis=1), axis=1)
            nearest.append(np.take_along_axis(top_n, order, axis=1))
    return np.concatenate(nearest)


def _fit_kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = rng.choice(points, min(k, len(points)), replace=False)
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)[:, 0]
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        sizes = np.bincount(labels, minlength=len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _estimate_required_probes(
    points: np.ndarray, centroids: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Count the probes needed to match each point and a synthetic neighbour in either direction."""
    noise = rng.standard_normal(points.shape, np.float32)
    noise -= (noise * points).sum(axis=1, keepdims=True) * points
    noise *= np.sqrt(1 - cosine**2) / np.linalg.norm(noise, axis=1, keepdims=True)
    neighbours = cosine * points + noise

    def count_probes(query_scores: np.ndarray, target_scores: np.ndarray) -> int:
        return (query_scores >= query_scores[target_scores.argmax()]).sum()

    scores = (
        _score_centroids(pair, centroids)
        for pair in np.stack([points, neighbours], axis=1)
    )
    return np.array([min(count_probes(a, b), count_probes(b, a)) for a, b in scores])
