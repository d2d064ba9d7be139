"""A minimal perfect hash table for a fixed set of byte strings.

Keys are hashed into small buckets, and each bucket stores the seed of a second hash that maps its
keys to slots without collisions (Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and
compress", 2009). There are exactly as many slots as keys, and a lookup reads a single slot.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHashTable:
    """An immutable mapping from byte strings to integers."""

    def __init__(self, entries: Mapping[bytes, int]) -> None:
        if not entries:
            raise ValueError("a perfect hash table needs at least one key")
        self._size = size = len(entries)
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for key in entries:
            buckets[xxh3_64_intdigest(key) % size].append(key)

        # A single-key bucket stores the bitwise complement of a free slot instead of a seed.
        self._seeds = [0] * size
        free_slots = set(range(size))
        for bucket_id in sorted(
            range(size), key=lambda bucket_id: -len(buckets[bucket_id])
        ):
            if len(buckets[bucket_id]) > 1:
                self._seeds[bucket_id] = self._displace(buckets[bucket_id], free_slots)
            elif buckets[bucket_id]:
                self._seeds[bucket_id] = ~free_slots.pop()
        self._keys = sorted(entries, key=self.slot)
        self._values = [entries[key] for key in self._keys]

    def slot(self, key: bytes) -> int:
        """Return the slot index for a key. Stored keys never collide."""
        seed = self._seeds[xxh3_64_intdigest(key) % self._size]
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self._size

    def get(self, key: bytes) -> int | None:
        """Return the value for a key, or None if the key is missing."""
        slot = self.slot(key)
        return self._values[slot] if self._keys[slot] == key else None

    def _displace(self, keys: list[bytes], free_slots: set[int]) -> int:
        for seed in count(1):
            slots = {xxh3_64_intdigest(key, seed) % self._size for key in keys}
            if len(slots) == len(keys) and slots <= free_slots:
                free_slots -= slots
                return seed
