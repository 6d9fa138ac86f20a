"""Word shingles of a text, and their MinHash bands by one-permutation hashing.

One hash per shingle picks a bin and competes for its minimum (Li, Owen and Zhang, NIPS 2012). An empty bin copies
the first filled one along its own random order of bins, which is optimal densification (Shrivastava, ICML 2017).
Two sets then agree in any bin with a probability equal to their Jaccard similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

import numpy as np
import xxhash

from starcast.llm.hashing import PrefixHashes, distinct, mix, word_hashes

Count = TypeVar("Count")

_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHashSettings:
    """When two texts are near duplicates, and how such texts are brought together.

    Words lie between ASCII white space, with A to Z lower-cased. A text's set holds its distinct runs of
    ``shingle_words`` words, or its whole sequence of words if that is shorter. Two sets are linked if they share at
    least ``percent`` of their union. There are as many bands of ``band_rows`` bins as it takes for a pair right at
    that limit to share none with a probability of ``miss_rate``.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(f"Out of range: {self}")

    @cached_property
    def n_bands(self) -> int:
        """The number of buckets that each set is put into."""
        miss_per_band = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, miss_per_band)) if miss_per_band else 1
        )

    def links(self, shared: Count, size: Count, other_size: Count) -> Count:
        """Whether sets of these sizes with ``shared`` common shingles are linked; for numbers, arrays or columns."""
        return 100 * shared >= self.percent * (size + other_size - shared)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """The set of a text."""
        words = text.lower().split()
        return set(
            zip(*(words[skip:] for skip in range(min(self.shingle_words, len(words)))))
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """The set of a text as ascending 64-bit hashes."""
        words = word_hashes(text.lower())
        return distinct(
            mix(PrefixHashes(words).windows(min(self.shingle_words, len(words) or 1)))
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """The densified minimum of each bin, for a set that is not empty."""
        minima = np.full(self.n_bands * self.band_rows, _EMPTY)
        np.minimum.at(
            minima, ((hashes >> 32) * len(minima) >> 32).view(np.int64), hashes
        )
        empty = np.flatnonzero(minima == _EMPTY)
        filled = np.flatnonzero(minima != _EMPTY)
        minima[empty] = minima[
            filled[self._probe_times[empty][:, filled].argmin(axis=1)]
        ]
        return minima

    def sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """The size of a text's set, a 128-bit fingerprint of it, and its bucket in each band. Empty sets get none."""
        hashes = self.shingle_hashes(text)
        if not len(hashes):
            return 0, None, None
        signature = self.signature(hashes)
        by_bin = mix(signature + np.arange(len(signature), dtype=np.uint64))
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes),
            by_bin.reshape(self.n_bands, -1).sum(axis=1).view(np.int64),
        )

    @cached_property
    def _probe_times(self) -> np.ndarray:
        """Row by row, when an empty bin tries each other bin; only the order of these numbers matters."""
        n_bins = self.n_bands * self.band_rows
        return (
            mix(mix(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64)))
            .astype(np.uint32)
            .reshape(n_bins, n_bins)
        )
