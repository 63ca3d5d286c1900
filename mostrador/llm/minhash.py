"""Word shingles and their Circulant MinHash signatures (Li and Li, 2022)."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

_DIMENSIONS = 1 << 20
_SHINGLE_BATCH_SIZE = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _words(data: bytes) -> list[bytes]:
    """Lowercase and split into words. On bytes, both operations recognize only ASCII letters and whitespace."""
    return data.lower().split()


def shingles(data: bytes, shingle_size: int) -> Iterable[tuple[bytes, ...]]:
    """Return all n-grams of ``shingle_size`` words. A shorter text yields one shingle, or none if it has no words."""
    words = _words(data)
    return zip(
        *(words[offset:] for offset in range(min(shingle_size, len(words)))),
        strict=False
    )


def shingle_hashes(data: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of :func:`shingles`."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, _words(data)), np.uint64)
    hashes = word_hashes
    for offset in range(1, min(shingle_size, len(word_hashes))):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> np.uint64(29))
        ) * _HASH_MULTIPLIER + word_hashes[offset:]
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


@lru_cache(maxsize=2)
def _generate_permutations(
    seed: int, coordinates: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the initial permutation, the circular shifts of the second, and the weights for hashing bands."""
    rng = np.random.default_rng(seed)
    initial_perm, second_perm = (
        rng.permutation(_DIMENSIONS).astype(np.int32) for _ in range(2)
    )
    shifted_perms = sliding_window_view(
        np.resize(second_perm, _DIMENSIONS + coordinates - 1), coordinates
    )
    return initial_perm, shifted_perms, rng.integers(0, 1 << 63, coordinates) | 1


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures of ``bands * rows`` coordinates, computed from only two permutations.

    The first permutation removes any structure among the shingles. Coordinate k is the minimum under
    the second, circularly shifted by k positions, so a shingle's values form one contiguous slice of it.
    """

    bands: int = 64
    rows: int = 7
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no band."""
        return (1 - similarity**self.rows) ** self.bands

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        initial_perm, shifted_perms, _ = _generate_permutations(
            self.seed, self.bands * self.rows
        )
        indices = initial_perm[hashes & np.uint64(_DIMENSIONS - 1)]
        min_hashes = np.full(self.bands * self.rows, _DIMENSIONS, np.int32)
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                shifted_perms[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each band of the signature."""
        weights = _generate_permutations(self.seed, self.bands * self.rows)[2]
        return (
            ((self.signature(hashes) + 1) * weights)
            .reshape(self.bands, self.rows)
            .sum(axis=1)
        )
