"""A cuckoo filter (Fan et al., 2014): a compact probabilistic set that supports deletion."""

import random

import numpy as np

from clipscribe.llm.arrays import mix64

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500
_NUM_FINGERPRINTS = 1 << 16


class CuckooFilter:
    """A cuckoo filter with four 16-bit fingerprints per bucket and two candidate buckets per key.

    Zero marks an empty slot. Keys are rows of two well-mixed 64-bit hashes. There are no false
    negatives, and the false positive rate is below 1 in 8,000.
    """

    def __init__(self, stored: bytes):
        self._buckets = (
            np.frombuffer(stored, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )
        self._last = len(self._buckets) - 1
        # XOR offsets to the alternate bucket, so a fingerprint can be relocated without its key.
        self._hops = (mix64(np.arange(_NUM_FINGERPRINTS)) & self._last).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct keys, with a load factor of at most 0.5."""
        n_buckets = 1 << (2 * len(keys) // _SLOTS_PER_BUCKET).bit_length()
        while not (cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))).add(
            keys
        ):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._places(keys)
        return (self._buckets[buckets] == fingerprints[:, None, None]).any(axis=(1, 2))

    def add(self, keys: np.ndarray) -> bool:
        """Insert keys not yet added. Return False if the filter is full and must be rebuilt."""
        rng = random.Random(0)
        return all(self._settle(*entry, rng) for entry in zip(*self._places(keys)))

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys, which must have been added previously."""
        for fingerprint, buckets in zip(*self._places(keys)):
            candidate, slot = np.argwhere(self._buckets[buckets] == fingerprint)[0]
            self._buckets[buckets[candidate], slot] = 0

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = (keys[:, 0] % (_NUM_FINGERPRINTS - 1) + 1).astype(np.uint16)
        primary = (keys[:, 1] & self._last).astype(np.int64)
        return fingerprints, np.stack(
            [primary, primary ^ self._hops[fingerprints]], axis=1
        )

    def _settle(
        self, fingerprint: int, buckets: np.ndarray, rng: random.Random
    ) -> bool:
        if any(self._put(fingerprint, bucket) for bucket in buckets):
            return True
        bucket = buckets[rng.randrange(2)]
        for _ in range(_MAX_EVICTIONS):
            slot = rng.randrange(_SLOTS_PER_BUCKET)
            fingerprint, self._buckets[bucket, slot] = (
                self._buckets[bucket, slot],
                fingerprint,
            )
            bucket ^= self._hops[fingerprint]
            if self._put(fingerprint, bucket):
                return True
        return False

    def _put(self, fingerprint: int, bucket: int) -> bool:
        slot = self._buckets[bucket].argmin()
        if is_free := self._buckets[bucket, slot] == 0:
            self._buckets[bucket, slot] = fingerprint
        return bool(is_free)
