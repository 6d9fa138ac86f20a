"""Vectorised polynomial hashing of substrings. All arithmetic is modulo 2**64."""

from __future__ import annotations

from functools import cache

import numpy as np

# 2**64 divided by the golden ratio. Must be odd to have a modular inverse.
BASE = 0x9E3779B97F4A7C15
CACHED_POWERS = 1 << 19

# The multipliers of the SplitMix64 finaliser.
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_IS_WORD_BYTE = bytes(not bytes([value]).isspace() for value in range(256))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _compute_powers(count: int) -> np.ndarray:
    factors = np.empty((2, count), np.uint64)
    factors[0], factors[1], factors[:, 0] = BASE, pow(BASE, -1, 1 << 64), 1
    return np.cumprod(factors, axis=1, out=factors)


_cached_powers = cache(_compute_powers)


class PrefixHashes:
    """Prefix hashes of a sequence of unsigned integers, for hashing any substring in constant time."""

    def __init__(self, symbols: np.ndarray) -> None:
        count = len(symbols) + 1
        powers, self._inverses = (
            _cached_powers(CACHED_POWERS)
            if count <= CACHED_POWERS
            else _compute_powers(count)
        )
        self._sums = np.zeros(count, np.uint64)
        terms = np.add(symbols, 1, dtype=np.uint64, out=self._sums[1:])
        terms *= powers[1:count]
        np.cumsum(terms, out=terms)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of each ``[start, end)`` range."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` symbols, from left to right."""
        differences = self._sums[width:] - self._sums[:-width]
        return differences * self._inverses[: len(differences)]


def word_hashes(text: bytes) -> np.ndarray:
    """Split ``text`` on ASCII whitespace and return one hash per word."""
    is_word_byte = np.frombuffer(b"\0" + text.translate(_IS_WORD_BYTE) + b"\0", bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    return mix(
        PrefixHashes(np.frombuffer(text, np.uint8)).between(
            boundaries[::2], boundaries[1::2]
        )
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Several times faster than ``np.unique`` for short arrays of hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]
