"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over 64-bit digests."""

from __future__ import annotations

from array import array
from collections.abc import Mapping

import xxhash

_SLOTS_PER_BUCKET = 4
_INITIAL_BUCKETS = 16
_MAX_EVICTIONS = 200
_EMPTY = 0


class CuckooFilter:
    """Stores each 16-bit fingerprint in one of two buckets. The false positive rate is about 1 in 10,000."""

    def __init__(self, slots: bytes):
        self.slots = array("H", slots)
        self.n_nests = len(self.slots) // _SLOTS_PER_BUCKET

    @classmethod
    def empty(cls, n_buckets: int = _INITIAL_BUCKETS) -> CuckooFilter:
        """Create an empty filter. ``n_buckets`` must be a power of two."""
        return cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))

    def __contains__(self, digest: int) -> bool:
        fingerprint, bucket = self._place(digest)
        return (
            self._find(fingerprint, bucket, self._other(bucket, fingerprint))
            is not None
        )

    def add(self, digest: int) -> bool:
        """Insert a digest. Return False on overflow, which loses an entry and invalidates the filter."""
        fingerprint, bucket = self._place(digest)
        for eviction in range(_MAX_EVICTIONS):
            alt_bucket = self._other(bucket, fingerprint)
            free_slot = self._find(_EMPTY, bucket, alt_bucket)
            if free_slot is not None:
                self.slots[free_slot] = fingerprint
                return True
            bucket = alt_bucket
            slot = (
                alt_bucket * _SLOTS_PER_BUCKET
                + (fingerprint + eviction) % _SLOTS_PER_BUCKET
            )
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
        return False

    def remove(self, digest: int) -> None:
        """Remove a digest, which must have been added previously."""
        fingerprint, bucket = self._place(digest)
        self.slots[
            self._find(fingerprint, bucket, self._other(bucket, fingerprint))
        ] = _EMPTY

    def _place(self, digest: int) -> tuple[int, int]:
        # Seed the hash with the bucket count so that colliding digests are redistributed when the filter grows.
        hash_value = xxhash.xxh3_64_intdigest(
            digest.to_bytes(8, signed=True), self.n_nests
        )
        return (hash_value >> 32) % 0xFFFF + 1, hash_value % self.n_nests

    def _other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x5BD1E995 >> 8) % self.n_nests

    def _find(self, value: int, *buckets: int) -> int | None:
        for bucket in buckets:
            for slot in range(
                bucket * _SLOTS_PER_BUCKET, (bucket + 1) * _SLOTS_PER_BUCKET
            ):
                if self.slots[slot] == value:
                    return slot
        return None


class RefCountedFilter:
    """A cuckoo filter backed by an exact count of live rows per digest."""

    def __init__(
        self, slots: bytes | None = None, counts: Mapping[int, int] | None = None
    ):
        self.filter = CuckooFilter(slots) if slots else CuckooFilter.empty()
        self.counts = dict(counts or {})

    def insert(self, digest: int, n_rows: int = 1) -> None:
        """Increment a digest's reference count. The exact counts are only looked up on a filter hit."""
        if digest in self.filter and digest in self.counts:
            self.counts[digest] += n_rows
            return
        self.counts[digest] = n_rows
        inserted = self.filter.add(digest)
        while not inserted:
            self.filter = CuckooFilter.empty(2 * self.filter.n_nests)
            inserted = all(map(self.filter.add, self.counts))

    def delete(self, digest: int, n_rows: int = 1) -> None:
        """Decrement a digest's reference count, removing it from the filter when the count reaches zero."""
        self.counts[digest] -= n_rows
        if not self.counts[digest]:
            del self.counts[digest]
            self.filter.remove(digest)
