"""Word-level tokenization cache that avoids re-encoding repeated words.

Most words in a corpus are repeats, and tokenizing a word takes a hundred times longer than a lookup. The cache is a
few flat arrays, so millions of words fit in a worker's memory and lookups are vectorized over whole batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.hashing import PrefixHashes, mix

Encode = Callable[[Sequence[bytes]], list[bytes]]


def split_words(texts: Sequence[bytes]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split UTF-8 texts into ``(words, offsets)``; offsets hold each text's first word index, then the word count.

    A word includes its leading whitespace. It ends where a space or line feed follows a character known not to be
    whitespace, or where a comma or full stop follows an ASCII letter.
    """
    data = np.frombuffer(b"".join([b"   ", *texts, b" "]), np.uint8)
    prev3 = data[:-3]
    prev2 = data[1:-2]
    prev1 = data[2:-1]
    current = data[3:]
    # In UTF-8, all non-ASCII whitespace has a lead byte of C2 or E1 to E3.
    is_two_byte = _between(prev2, 0xC3, 0xDF)
    is_three_byte = _between(prev2, 0x80, 0xBF) & (
        (prev3 == 0xE0) | _between(prev3, 0xE4, 0xEF)
    )
    after_non_space = _between(prev1, ord("!"), ord("~")) | (
        _between(prev1, 0x80, 0xBF) & (is_two_byte | is_three_byte)
    )
    is_boundary = after_non_space & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary |= _between(prev1 | 0x20, ord("a"), ord("z")) & (
        (current == ord(",")) | (current == ord("."))
    )
    text_starts = np.cumsum([0, *map(len, texts)])
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return _to_binary_array(boundaries, current), np.searchsorted(
        boundaries, text_starts
    )


class WordCache:
    """Cache of ``encode_words`` results for about ``capacity`` words, at roughly 60 bytes each. Cleared when full."""

    def __init__(self, encode_words: Encode, capacity: int = 1 << 21) -> None:
        self._encode_words = encode_words
        # Direct-mapped hash table of pool indices. Index 0 is the empty word, a sentinel that never occurs in input.
        self._slots = np.zeros(4 * capacity, np.int32)
        self._words = _StringPool(capacity, 12 * capacity)
        self._ids = _StringPool(capacity, 20 * capacity)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each text by concatenating the encodings of its words."""
        words, text_offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        offsets, content = _get_buffers(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return [
            content[start:end].tobytes()
            for start, end in pairwise(offsets[text_offsets])
        ]

    def _look_up(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        offsets, content = _get_buffers(words)
        slots = (
            mix(PrefixHashes(content).between(offsets[:-1], offsets[1:]))
            % len(self._slots)
        ).view(np.int64)
        indices = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(indices), words)
        new_words = words.filter(is_miss)
        new_ids = pa.array(self._encode_words(new_words.to_pylist()), pa.large_binary())
        token_ids = pc.replace_with_mask(self._ids.take(indices), is_miss, new_ids)
        if self._words.has_room(new_words) and self._ids.has_room(new_ids):
            self._slots[slots[is_miss.to_numpy(zero_copy_only=False)]] = (
                self._words.count + np.arange(len(new_words))
            )
            self._words.extend(new_words)
            self._ids.extend(new_ids)
        else:
            self._slots[:], self._words.count, self._ids.count = 0, 1, 1
        return token_ids


class _StringPool:
    """A list of byte strings in preallocated, fixed-size buffers. Index 0 holds the empty string."""

    def __init__(self, max_strings: int, max_bytes: int) -> None:
        self._offsets = np.zeros(max_strings + 2, np.int64)
        self._content = np.empty(max_bytes, np.uint8)
        self.count = 1

    def take(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        return _to_binary_array(self._offsets[: self.count + 1], self._content).take(
            indices
        )

    def has_room(self, strings: pa.LargeBinaryArray) -> bool:
        n_bytes = self._offsets[self.count] + strings.total_values_length
        return self.count + len(strings) < len(self._offsets) and n_bytes <= len(
            self._content
        )

    def extend(self, strings: pa.LargeBinaryArray) -> None:
        (offsets, content), end = _get_buffers(strings), self._offsets[self.count]
        self._offsets[self.count : self.count + len(offsets)] = end + offsets
        self._content[end : end + len(content)] = content
        self.count += len(strings)


def _between(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >= low) & (values <= high)


def _to_binary_array(offsets: np.ndarray, content: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, content))],
    )


def _get_buffers(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of an array, which must not be a slice of another array."""
    _, offsets, content = strings.buffers()
    return np.frombuffer(offsets, np.int64, len(strings) + 1), np.frombuffer(
        content, "u1", strings.total_values_length
    )
