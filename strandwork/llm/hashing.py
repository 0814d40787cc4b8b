"""Vectorised 64-bit hashing of word n-grams, and a compact hash table for lookups."""

import numpy as np

MISSING = -1

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class RollingHasher:
    """Computes a position-independent hash of any span of word hashes in constant time."""

    def __init__(self, words: np.ndarray):
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * _powers(GOLDEN_RATIO_64, len(words)), out=self._sums[1:])
        self._unshift = _powers(pow(GOLDEN_RATIO_64, -1, 1 << 64), len(words))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])


class HashTable:
    """Maps distinct 64-bit hashes to non-negative integers using flat arrays and linear probing."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._mask = (1 << (2 * len(keys) - 1).bit_length()) - 1
        self._keys = np.zeros(self._mask + 1, np.uint64)
        self._values = np.full(self._mask + 1, MISSING, np.int32)
        slots = keys.view(np.int64) & self._mask
        while len(keys):
            is_empty = self._values[slots] == MISSING
            self._keys[slots[is_empty]] = keys[is_empty]
            stored = self._keys[slots] == keys
            self._values[slots[stored]] = values[stored]
            keys = keys[~stored]
            values = values[~stored]
            slots = (slots[~stored] + 1) & self._mask

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is absent."""
        slots = keys.view(np.int64) & self._mask
        result = self._values[slots]
        pending = np.flatnonzero((result != MISSING) & (self._keys[slots] != keys))
        while len(pending):
            slots[pending] = probe_slots = (slots[pending] + 1) & self._mask
            result[pending] = values = self._values[probe_slots]
            pending = pending[
                (values != MISSING) & (self._keys[probe_slots] != keys[pending])
            ]
        return result


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
