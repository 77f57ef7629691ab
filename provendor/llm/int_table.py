"""An integer-to-integer hash table with vectorised lookups over NumPy arrays."""

import numpy as np

MISSING = np.iinfo(np.int32).max

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SLOT = -1


class IntHashTable:
    """Open addressing with linear probing and a maximum load factor of 0.25. Keys must be unique and non-negative."""

    def __init__(self, entries: dict[int, int]):
        self._bits = (4 * len(entries) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.int64)
        self._values = np.full(1 << self._bits, MISSING, np.int32)
        keys = np.fromiter(entries, np.int64)
        values = np.fromiter(entries.values(), np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            is_empty = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_empty]] = keys[is_empty]
            is_inserted = self._keys[slots] == keys
            self._values[slots[is_inserted]] = values[is_inserted]
            keys = keys[~is_inserted]
            values = values[~is_inserted]
            slots = (slots[~is_inserted] + 1) % len(self._keys)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's value, or ``MISSING`` if absent, in an array with the same shape as ``keys``."""
        query_keys = keys.astype(np.int64, copy=False).ravel()
        slots = self._first_slots(query_keys)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero(
            (stored_keys != query_keys) & (stored_keys != _EMPTY_SLOT)
        )
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._keys)
            stored_keys = self._keys[slots[pending]]
            pending = pending[
                (stored_keys != query_keys[pending]) & (stored_keys != _EMPTY_SLOT)
            ]
        return self._values[slots].reshape(keys.shape)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys.view(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(64 - self._bits)
        ).view(np.int64)
