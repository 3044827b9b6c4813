"""Weighted Jaccard similarity, and a weighted MinHash whose collision probability equals it."""

import numpy as np

from frostlane.llm.batches import expand_runs
from frostlane.llm.words import GOLDEN_RATIO, splitmix64

# Number of keys processed at once, chosen so the working arrays fit in the CPU cache.
_TILE_SIZE = 128


def weighted_jaccard(
    keys_a: np.ndarray, weights_a: np.ndarray, keys_b: np.ndarray, weights_b: np.ndarray
) -> float:
    """Return sum(min(a, b)) / sum(max(a, b)). Both key arrays must be sorted and non-empty."""
    idx = np.minimum(keys_b.searchsorted(keys_a), len(keys_b) - 1)
    intersection = np.minimum(weights_a, weights_b[idx])[keys_b[idx] == keys_a].sum(
        dtype=float
    )
    return intersection / (
        weights_a.sum(dtype=float) + weights_b.sum(dtype=float) - intersection
    )


class VectorIndex:
    """An inverted index of weighted sets, for comparing a query against all of them at once."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]]):
        keys, weights = map(np.concatenate, zip(*vectors))
        vector_ids = expand_runs([len(k) for k, _ in vectors])[0]
        order = keys.argsort()
        self._keys = keys[order]
        self._weights = weights[order]
        self._owners = vector_ids[order]
        self._totals = np.bincount(vector_ids, weights)

    def similarities(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted Jaccard similarity between the query and each indexed set."""
        starts = self._keys.searchsorted(keys)
        key_idx, offsets = expand_runs(self._keys.searchsorted(keys, "right") - starts)
        posting_idx = starts[key_idx] + offsets
        min_weights = np.minimum(weights[key_idx], self._weights[posting_idx])
        intersection = np.bincount(
            self._owners[posting_idx], min_weights, len(self._totals)
        )
        return intersection / (weights.sum(dtype=float) + self._totals - intersection)


def compute_minhash_signature(
    keys: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return `num_hashes` samples of a weighted set of uint64 keys, each hashed to 64 bits.

    Implements Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010),
    using the paper's notation. For each key, r and c are drawn from Gamma(2, 1) and beta from a
    uniform distribution, all seeded by the key's hash. A sample is the key that minimises a,
    together with its quantised log weight t.
    """
    sample_idx = np.arange(num_hashes)
    min_log_a = np.full(num_hashes, np.inf, np.float32)
    signature = np.zeros(num_hashes, np.uint64)
    seeds = (
        splitmix64(np.arange(1, 5 * num_hashes + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(5, 1, -1)
    )
    for start in range(0, len(keys), _TILE_SIZE):
        tile = slice(start, start + _TILE_SIZE)
        u1, u2, u3, u4, beta = _hash_to_uniform(keys[tile, None], seeds)
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        t = np.floor(np.log(weights[tile, None]) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=0)
        selected_t = t[min_idx, sample_idx].astype(np.int64).view(np.uint64)
        is_new_min = log_a[min_idx, sample_idx] < min_log_a
        min_log_a = np.where(is_new_min, log_a[min_idx, sample_idx], min_log_a)
        signature = np.where(
            is_new_min, keys[tile][min_idx] + selected_t * GOLDEN_RATIO, signature
        )
    return splitmix64(signature + seeds[0, 0])


def _hash_to_uniform(keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Hash each (key, seed) pair to a uniform value in the open interval (0, 1)."""
    bits = keys.astype(np.uint32) ^ seeds
    bits *= 0x85EBCA6B
    bits ^= bits >> 15
    bits += (keys >> 32).astype(np.uint32)
    bits *= 0xC2B2AE35
    bits >>= 9
    return (bits.view(np.int32).astype(np.float32) + 0.5) * 2.0**-23
