"""A cuckoo filter: a compact set of hashes that, unlike a Bloom filter, supports deletion (Fan et al., 2014)."""

import random

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500
# An odd multiplier that spreads a fingerprint over the bits of a bucket index.
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Stores 16-bit fingerprints of non-negative 63-bit hashes, each in one of two four-slot buckets.

    There are no false negatives, and the false positive rate is at most 1 in 8,000.
    """

    def __init__(self, slots: bytes):
        self._buckets = np.frombuffer(slots, np.uint16).reshape(-1, _SLOTS_PER_BUCKET)

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from the hashes, with a load factor of at most 50%."""
        _, counts = np.unique(hashes, return_counts=True)
        if counts.max(initial=0) > _SLOTS_PER_BUCKET:
            raise ValueError(
                f"a cuckoo filter cannot hold one hash more than {_SLOTS_PER_BUCKET} times"
            )
        num_buckets = 1 << (2 * len(hashes) // _SLOTS_PER_BUCKET).bit_length()
        while (
            result := cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets)).changed(
                hashes, hashes[:0]
            )
        ) is None:
            num_buckets *= 2
        return result

    def to_bytes(self) -> bytes:
        """Serialize the filter to the format the constructor accepts."""
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash may be in the filter."""
        fingerprints, primary_indices = self._locate(hashes)
        candidates = np.hstack(
            [
                self._buckets[primary_indices],
                self._buckets[self._other(primary_indices, fingerprints)],
            ]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def changed(self, added: np.ndarray, removed: np.ndarray) -> "CuckooFilter | None":
        """Return an updated copy, or None if the filter is too full. Only previously added hashes may be removed."""
        buckets = self._buckets.tolist()
        for fingerprint, primary_index in np.column_stack(
            self._locate(removed)
        ).tolist():
            bucket = (
                buckets[primary_index]
                if fingerprint in buckets[primary_index]
                else buckets[self._other(primary_index, fingerprint)]
            )
            bucket[bucket.index(fingerprint)] = 0
        rng = random.Random(0)
        for fingerprint, bucket_index in np.column_stack(self._locate(added)).tolist():
            if 0 not in buckets[bucket_index]:
                bucket_index = self._other(bucket_index, fingerprint)
            for _ in range(_MAX_EVICTIONS):
                bucket = buckets[bucket_index]
                slot = (
                    bucket.index(0) if 0 in bucket else rng.randrange(_SLOTS_PER_BUCKET)
                )
                fingerprint, bucket[slot] = bucket[slot], fingerprint
                if not fingerprint:
                    break
                bucket_index = self._other(bucket_index, fingerprint)
            else:
                return None
        return CuckooFilter(np.array(buckets, np.uint16).tobytes())

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's fingerprint (never 0, which marks an empty slot) and primary bucket index."""
        return (hashes >> 32) % 0xFFFF + 1, hashes & (len(self._buckets) - 1)

    def _other(
        self, bucket_index: np.ndarray | int, fingerprint: np.ndarray | int
    ) -> np.ndarray | int:
        return (bucket_index ^ (fingerprint * _HASH_MULTIPLIER >> 8)) & (
            len(self._buckets) - 1
        )
