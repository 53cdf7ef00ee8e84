"""Nearest-neighbour search over a few thousand vectors, with pruning on partial distances.

After a random rotation, the fraction of a squared distance in the first ``d`` of ``D`` dimensions
follows a beta distribution with parameters ``d / 2`` and ``(D - d) / 2``, regardless of the input
vectors. A candidate is pruned as soon as its partial distance rejects the hypothesis that it is
within the query's distance bound (Gao and Long, 2023).
"""

from dataclasses import dataclass

import numpy as np

_MAX_CELLS_PER_BATCH = 1 << 18
_QUANTILE_SAMPLE_SIZE = 100_000
_GROWTH_FACTOR = 4
# Allow for float32 rounding error so that tied candidates are not pruned.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class DimensionScan:
    """A rotation, its column block end offsets, and the maximum distance fraction at each one."""

    rotation: np.ndarray
    ends: np.ndarray
    max_shares: np.ndarray

    @classmethod
    def draw(cls, dimensions: int, block: int, significance: float) -> "DimensionScan":
        """Sample a random rotation and estimate the pruning threshold for each block.

        ``significance`` is the probability that one test prunes a candidate exactly at the bound.
        """
        rng = np.random.default_rng(0)
        rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
        ends = np.arange(block, dimensions, block)
        samples = (
            rng.beta(end / 2, (dimensions - end) / 2, _QUANTILE_SAMPLE_SIZE)
            for end in ends
        )
        quantiles = [np.quantile(sample, 1 - significance) for sample in samples]
        return cls(rotation, np.append(ends, dimensions), np.append(quantiles, 1))

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        return (l2_normalize(vectors) @ self.rotation).astype(np.float32)

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [
            block.copy() for block in np.hsplit(self.rotate(vectors), self.ends[:-1])
        ]

    def survivors(
        self,
        queries: list[np.ndarray],
        candidates: list[np.ndarray],
        bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, candidate) index pairs that may be in the top ``k`` and within the bound.

        Vectors are passed as column blocks and bounds as squared distances. Candidates are scanned
        in growing chunks; after each, the ``k``-th smallest distance so far tightens the bound.
        """
        dist_matrix = np.full((len(bounds), len(candidates[0])), np.inf, np.float32)
        start, end = 0, _GROWTH_FACTOR * k
        while start < dist_matrix.shape[1]:
            chunk = [block[start:end] for block in candidates]
            query_idx, candidate_idx, distances = self._test_blocks(
                queries, chunk, bounds
            )
            dist_matrix[query_idx, start + candidate_idx] = distances
            if dist_matrix.shape[1] >= k:
                bounds = np.minimum(
                    bounds, np.partition(dist_matrix[:, :end], k - 1)[:, k - 1]
                )
            start, end = end, _GROWTH_FACTOR * end
        return np.nonzero(dist_matrix <= bounds[:, None] + _TOLERANCE)

    def _test_blocks(
        self,
        queries: list[np.ndarray],
        candidates: list[np.ndarray],
        bounds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index pairs that pass every block's test, with their squared distances."""
        limits = self.max_shares[:, None] * bounds + _TOLERANCE
        sq_norms = [(blocks[0] ** 2).sum(axis=1) for blocks in (queries, candidates)]
        sq_dists = sq_norms[0][:, None] + sq_norms[1] - 2 * queries[0] @ candidates[0].T
        query_idx, candidate_idx = np.nonzero(sq_dists <= limits[0][:, None])
        sq_dists = sq_dists[query_idx, candidate_idx]
        for a, b, limit in zip(queries[1:], candidates[1:], limits[1:]):
            sq_dists += _distances(a, query_idx, b, candidate_idx)
            mask = sq_dists <= limit[query_idx]
            query_idx = query_idx[mask]
            candidate_idx = candidate_idx[mask]
            sq_dists = sq_dists[mask]
        return query_idx, candidate_idx, sq_dists


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize vectors to unit length in float64, rescaling to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def cosine_similarities(
    a: np.ndarray, rows_a: np.ndarray, b: np.ndarray, rows_b: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each row pair. Identical pairs get identical scores."""
    a, b = l2_normalize(a), l2_normalize(b)
    batches = _batch_pairs(rows_a, rows_b, a.shape[1])
    return np.concatenate([(a[left] * b[right]).sum(axis=1) for left, right in batches])


def _distances(
    a: np.ndarray, rows_a: np.ndarray, b: np.ndarray, rows_b: np.ndarray
) -> np.ndarray:
    batches = _batch_pairs(rows_a, rows_b, a.shape[1])
    diffs = (a.take(left, axis=0) - b.take(right, axis=0) for left, right in batches)
    return np.concatenate([np.einsum("ij,ij->i", diff, diff) for diff in diffs])


def _batch_pairs(rows_a: np.ndarray, rows_b: np.ndarray, width: int) -> zip:
    num_batches = len(rows_a) * width // _MAX_CELLS_PER_BATCH + 1
    return zip(np.array_split(rows_a, num_batches), np.array_split(rows_b, num_batches))
