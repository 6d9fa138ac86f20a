"""Suffix sorting with hash-based comparisons.

Prefix hashes test substring equality in constant time, so a binary search finds the longest common prefix (LCP) of two
suffixes, and the next byte determines their order. Each comparison takes logarithmic time, even for long matches.
A bottom-up merge sort vectorizes the comparisons at each level. The result is then verified against the raw bytes, and
if a hash collision made it incorrect, the sort is rerun with byte comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from starcast.llm.hashing import PrefixHashes, run_starts

Equality = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class SuffixArray(NamedTuple):
    """Suffix indices in sorted order (``order``) and each suffix's LCP length with its predecessor (``common``).

    Buckets are sorted independently, and ``common`` is -1 for the first suffix in each bucket.
    """

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return a class id per suffix, shared by suffixes in the same bucket with the same first ``length`` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < length)
        return class_ids


def sort_suffixes(suffixes: Sequence[bytes], buckets: np.ndarray) -> SuffixArray:
    """Sort suffixes, already truncated to the relevant length, within each run of equal ``buckets``."""
    buffer = _SuffixBuffer(suffixes)
    is_bucket_start = run_starts(buckets)
    result = _merge_sort(buffer, is_bucket_start, buffer.hashes_equal)
    return (
        result
        if _is_valid_suffix_array(buffer, result)
        else _merge_sort(buffer, is_bucket_start, buffer.bytes_equal)
    )


class _SuffixBuffer:
    """Suffixes concatenated into one buffer. Methods take arrays of suffix indices."""

    def __init__(self, suffixes: Sequence[bytes]) -> None:
        self.suffixes = suffixes
        self.lengths = np.fromiter(map(len, suffixes), np.int64, len(suffixes))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.symbols = np.frombuffer(b"".join([*suffixes, b"\0"]), np.uint8)
        self.hashes = PrefixHashes(self.symbols)

    def hashes_equal(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        a, b = self.starts[left], self.starts[right]
        return self.hashes.between(a, a + length) == self.hashes.between(b, b + length)

    def bytes_equal(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        pairs = zip(left.tolist(), right.tolist(), length.tolist())
        return np.array(
            [self.suffixes[a][:n] == self.suffixes[b][:n] for a, b, n in pairs], bool
        )

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, equal_fn: Equality
    ) -> np.ndarray:
        """Return the LCP length in bytes for each pair of suffixes."""
        lcp = np.minimum(self.lengths[left], self.lengths[right])
        mismatched = np.flatnonzero(~equal_fn(left, right, lcp))
        left = left[mismatched]
        right = right[mismatched]
        high = lcp[mismatched]
        low = np.zeros_like(high)
        for _ in range(int(high.max(initial=0)).bit_length()):
            mid = (low + high) // 2
            is_equal = equal_fn(left, right, mid)
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid)
        lcp[mismatched] = low
        return lcp

    def byte_at(self, suffix_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte at the given offset in each suffix, or -1 at the end of the suffix."""
        return np.where(
            offsets < self.lengths[suffix_indices],
            self.symbols[self.starts[suffix_indices] + offsets],
            np.int16(-1),
        )


def _merge_sort(
    buffer: _SuffixBuffer, is_bucket_start: np.ndarray, equal_fn: Equality
) -> SuffixArray:
    positions = np.arange(len(is_bucket_start))
    bounds = np.append(np.flatnonzero(is_bucket_start), len(is_bucket_start))
    bucket = np.cumsum(is_bucket_start)
    offset_in_bucket = positions - bounds[bucket - 1]
    bucket_end = bounds[bucket]
    order, width = positions, 1
    while width <= offset_in_bucket.max(initial=0):
        right_start = positions - offset_in_bucket % (2 * width) + width
        left = np.flatnonzero((positions < right_start) & (right_start < bucket_end))
        right_end = np.minimum(right_start[left] + width, bucket_end[left])
        n_smaller = _count_smaller(
            buffer, order, order[left], right_start[left], right_end, equal_fn
        )
        merged = np.full_like(order, -1)
        merged[left + n_smaller] = order[left]
        merged[merged < 0] = np.delete(order, left)
        order, width = merged, 2 * width
    lcp = np.full_like(order, -1)
    successors = np.flatnonzero(~is_bucket_start)
    lcp[successors] = buffer.common_extension(
        order[successors - 1], order[successors], equal_fn
    )
    return SuffixArray(order, lcp)


def _count_smaller(
    buffer: _SuffixBuffer,
    order: np.ndarray,
    suffix_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    equal_fn: Equality,
) -> np.ndarray:
    """For each suffix, count the smaller suffixes in the sorted run ``order[start:end]``."""
    low, high = starts.copy(), ends.copy()
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        pivots = order[mid]
        targets = suffix_indices[active]
        lcp = buffer.common_extension(pivots, targets, equal_fn)
        is_smaller = buffer.byte_at(pivots, lcp) < buffer.byte_at(targets, lcp)
        low[active[is_smaller]], high[active[~is_smaller]] = (
            mid[is_smaller] + 1,
            mid[~is_smaller],
        )
    # Insertion points must be non-decreasing. Enforcing this keeps the merge a permutation despite hash collisions.
    return np.maximum.accumulate(low) - starts


def _is_valid_suffix_array(buffer: _SuffixBuffer, result: SuffixArray) -> bool:
    """Verify each common prefix and the byte after it. This suffices because collisions can only overestimate an LCP."""
    successors = np.flatnonzero(result.common >= 0)
    left = result.order[successors - 1]
    right = result.order[successors]
    lcp = result.common[successors]
    is_ascending = buffer.byte_at(left, lcp) <= buffer.byte_at(right, lcp)
    return bool(is_ascending.all() and buffer.bytes_equal(left, right, lcp).all())
