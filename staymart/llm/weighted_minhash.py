"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010), plus exact similarity checks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from staymart.llm.words import GOLDEN_GAMMA, mix64

_ELEMENTS_PER_BATCH = 256


def compute_minhash_signature(
    keys: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute ``n_samples`` MinHash samples of a vector with positive ``weights`` at distinct 64-bit ``keys``.

    The probability that two vectors match on a given sample equals their weighted Jaccard similarity.
    """
    min_priorities = np.full(n_samples, np.inf)
    signature = np.zeros(n_samples, np.uint64)
    columns = np.arange(n_samples)
    for start in range(0, len(keys), _ELEMENTS_PER_BATCH):
        batch = slice(start, start + _ELEMENTS_PER_BATCH)
        step, scale, offset = _generate_variates(keys[batch], n_samples)
        levels = np.floor(
            np.log(weights[batch, None], dtype=np.float32) / step + offset
        )
        priorities = np.log(scale) - step * (levels - offset + 1)
        min_rows = priorities.argmin(axis=0)
        samples = (
            keys[batch][min_rows]
            + levels[min_rows, columns].astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
        )
        signature = np.where(
            priorities[min_rows, columns] < min_priorities, samples, signature
        )
        min_priorities = np.minimum(priorities[min_rows, columns], min_priorities)
    return signature


def hash_bands(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed 64-bit hash per equal-sized LSH band, seeded by band index to avoid cross-band matches."""
    hashes = np.arange(n_bands, dtype=np.uint64)
    for row in signature.reshape(n_bands, -1).T:
        hashes = mix64(hashes * GOLDEN_GAMMA + row)
    return hashes.view(np.int64)


def _generate_variates(
    keys: np.ndarray, n_samples: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deterministically generate two Gamma(2, 1) variates and one uniform variate per key and sample."""
    seeds = (
        mix64(keys.copy())[:, None]
        + np.arange(1, 2 * n_samples + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    bits = mix64(seeds).view(np.uint32).reshape(len(keys), 4, n_samples)
    uniform = ((bits >> 9).view(np.int32).astype(np.float32) + 0.5) * 2.0**-23
    unused_bits = (bits[:, 0] & 511) << 9 | bits[:, 1] & 511
    offset = unused_bits.view(np.int32).astype(np.float32) * 2.0**-18
    return (
        -np.log(uniform[:, 0] * uniform[:, 1]),
        -np.log(uniform[:, 2] * uniform[:, 3]),
        offset,
    )


class SparseVectors:
    """Sparse vectors defined by ``keys`` and ``weights``. ``totals`` may include weight unique to a single vector."""

    def __init__(
        self,
        keys: Sequence[np.ndarray],
        weights: Sequence[np.ndarray],
        totals: np.ndarray,
    ) -> None:
        self._sizes = np.array([len(vector_keys) for vector_keys in keys])
        unique_keys, columns = np.unique(np.concatenate(keys), return_inverse=True)
        self._columns = np.split(columns, np.cumsum(self._sizes)[:-1])
        self._weights, self._totals = weights, totals
        self._sharable = np.array(
            [vector_weights.sum(dtype=float) for vector_weights in weights]
        )
        self._dense = np.zeros(len(unique_keys), np.float32)

    def similar(
        self, query: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the ``candidates`` whose weighted Jaccard similarity to ``query`` is at least ``threshold``."""
        min_overlap = (self._totals[query] + self._totals[candidates]) * (
            threshold / (1 + threshold) - 1e-9
        )
        can_match = (
            np.minimum(self._sharable[query], self._sharable[candidates]) >= min_overlap
        )
        candidates = candidates[can_match]
        min_overlap = min_overlap[can_match]
        return (
            candidates[self._overlaps(query, candidates) >= min_overlap]
            if len(candidates)
            else candidates
        )

    def _overlaps(self, query: int, candidates: np.ndarray) -> np.ndarray:
        self._dense[self._columns[query]] = self._weights[query]
        query_weights = self._dense[
            np.concatenate([self._columns[candidate] for candidate in candidates])
        ]
        self._dense[self._columns[query]] = 0
        min_weights = np.minimum(
            query_weights,
            np.concatenate([self._weights[candidate] for candidate in candidates]),
        )
        return np.add.reduceat(
            min_weights,
            np.cumsum(self._sizes[candidates]) - self._sizes[candidates],
            dtype=float,
        )
