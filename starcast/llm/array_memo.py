"""Vectorized memoization for expensive functions of two small integers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from starcast.llm.hashing import BASE


class ArrayMemo:
    """Apply ``func`` element-wise to two arrays, memoizing results in a direct-mapped cache.

    Arguments and results must be between 0 and 2**31 - 1. Memory is fixed at ``2**slot_bits`` slots of 12 bytes each.
    Each argument pair maps to one slot. A collision evicts the existing entry, which is recomputed on its next lookup.
    """

    def __init__(self, func: Callable[[int, int], int], slot_bits: int = 20) -> None:
        self._function, self._shift = func, 64 - slot_bits
        self._keys = np.full(1 << slot_bits, -1, np.int64)
        self._results = np.zeros(1 << slot_bits, np.int32)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        slots = self._slots(keys)
        results = self._results.take(slots)
        misses = np.flatnonzero(self._keys.take(slots) != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = np.array(
                [self._function(*divmod(key, 1 << 32)) for key in new_keys.tolist()],
                np.int32,
            )
            results[misses] = computed[inverse]
            target_slots, first_indices = np.unique(
                self._slots(new_keys), return_index=True
            )
            self._keys[target_slots], self._results[target_slots] = (
                new_keys[first_indices],
                computed[first_indices],
            )
        return results

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * BASE >> self._shift).view(np.int64)
