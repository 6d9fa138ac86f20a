"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, re-encoded in isolation, yields
the same two tokens (Berglund and van der Merwe, 2023). Of all tokens that end a prefix, exactly one is therefore
compatible with the last token of the preceding prefix. Storing that token for each byte gives the encoding of every
prefix. Appending bytes never changes existing entries, and an edit only affects nearby entries.

``PrefixTable`` holds the table for a single string and supports appends and edits. ``BatchPrefixTableBuilder`` builds
tables in vectorized batches for the millions of short pieces in a corpus.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from starcast.llm import documents
from starcast.llm.array_memo import ArrayMemo
from starcast.llm.tokenizing import TOKEN_ID
from starcast.llm.word_cache import WordCache

# Pre-tokenization pattern used by GPT-2 and vocabularies derived from it.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

PAIR_CACHE_SIZE = 1 << 17

# One vectorized step costs as much as this many scalar entries, so a batch's longest pieces are encoded individually.
MIN_VECTORIZED_PIECES = 64


class Vocabulary:
    """BPE tokens indexed by rank, with the pair of lower-ranked tokens each is merged from.

    Raises ``ValueError`` unless all 256 bytes are tokens and every multi-byte token is such a merge, as BPE training
    guarantees.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self.spellings: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        self.longest = max(map(len, ranks))
        # Maps every token suffix to its rank, or to -1 if the suffix is not itself a token.
        self.endings: dict[bytes, int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        self.can_follow = self.stay_apart
        for token_bytes, rank in sorted(
            ranks.items(), key=lambda item: (len(item[0]) > 1, item[1])
        ):
            self._add(token_bytes, rank)
        self.__setstate__({})

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token_b64): int(rank) for token_b64, rank in lines}
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "can_follow"
        }

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state, can_follow=lru_cache(PAIR_CACHE_SIZE)(self.stay_apart))

    def _add(self, token_bytes: bytes, rank: int) -> None:
        if len(token_bytes) > 1:
            parts = tuple(PrefixTable(self, token_bytes).tokens())
            if len(parts) != 2:
                raise ValueError(
                    f"Token {rank} is not a merge of two tokens of lower rank."
                )
            self._parts[rank], self._merges[parts] = parts, rank
        for start in range(1, len(token_bytes)):
            self.endings.setdefault(token_bytes[start:], -1)
        self.spellings[rank], self.endings[token_bytes] = token_bytes, rank

    def stay_apart(self, left: int, right: int) -> bool:
        """Check whether encoding the concatenated bytes of two tokens yields the same two tokens.

        Merges are undone in reverse order. At each step, the pair at the boundary must not have a merge that takes
        priority over the one just undone. BPE breaks ties by applying the leftmost merge first.
        """
        rank_limit = math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if left in self._parts and (left > right or right not in self._parts):
                rank_limit, left = left, self._parts[left][1]
            elif right in self._parts:
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class PrefixTable:
    """A byte string and the last token in the encoding of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data = vocabulary, b""
        self.last_tokens: list[int] = []
        self.append(data)

    def tokens(self, length: int | None = None) -> list[int]:
        """Return the token IDs for the first ``length`` bytes, or for all bytes by default."""
        end = len(self.data) if length is None else length
        reversed_ids = []
        id_to_bytes = self.vocabulary.spellings
        while end:
            reversed_ids.append(token := self.last_tokens[end - 1])
            end -= len(id_to_bytes[token])
        return reversed_ids[::-1]

    def append(self, suffix: bytes) -> None:
        """Append bytes, computing only the new entries."""
        self.data += suffix
        self._fill(len(self.data))

    def replace(self, start: int, end: int, replacement: bytes) -> int:
        """Replace ``data[start:end]`` with ``replacement`` and return the number of entries computed.

        An entry depends only on the preceding bytes and entries within the maximum token length. Once that many
        consecutive entries match the old table, the remaining entries are reused.
        """
        if not 0 <= start <= end <= len(self.data):
            raise IndexError(f"No such range: {start} to {end}.")
        old_entries = self.last_tokens[end:]
        n_matching = 0
        self.data = self.data[:start] + replacement + self.data[end:]
        del self.last_tokens[start:]
        self._fill(start + len(replacement))
        for n_recomputed, old_token in enumerate(old_entries, start=1):
            self._fill(start + len(replacement) + n_recomputed)
            n_matching = n_matching + 1 if self.last_tokens[-1] == old_token else 0
            if n_matching == self.vocabulary.longest:
                self.last_tokens += old_entries[n_recomputed:]
                return len(replacement) + n_recomputed
        return len(self.data) - start

    def _fill(self, length: int) -> None:
        data, last_tokens = self.data, self.last_tokens
        suffixes = self.vocabulary.endings
        can_follow = self.vocabulary.can_follow
        for end in range(len(last_tokens) + 1, length + 1):
            start = end - 1
            while (token := suffixes[data[start:end]]) < 0 or (
                start and not can_follow(last_tokens[start - 1], token)
            ):
                start -= 1
            last_tokens.append(token)


class BatchPrefixTableBuilder:
    """Builds prefix tables for a batch of pieces, with one vectorized step per byte offset.

    Each piece runs through an Aho-Corasick automaton whose state is the longest suffix of the consumed bytes that is
    also a token prefix. The state gives the longest token ending at that offset, and shorter tokens are tried until
    one is compatible with its predecessor.
    """

    def __init__(
        self, vocabulary: Vocabulary, min_vectorized_pieces: int = MIN_VECTORIZED_PIECES
    ) -> None:
        self.vocabulary = vocabulary
        self._n_alone = min_vectorized_pieces - 1
        id_to_bytes = [token or b"" for token in vocabulary.spellings]
        self._beginnings = sorted(
            {token[:end] for token in id_to_bytes for end in range(len(token) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._beginnings)}
        self._lengths = np.array([len(token) for token in id_to_bytes])
        self._longest = np.array(
            [self._longest_token(prefix) for prefix in self._beginnings], np.int32
        )
        self._next_shorter = np.array(
            [self._longest_token(token[1:]) for token in id_to_bytes], np.int32
        )
        self._advance = ArrayMemo(self._next_state)
        self._can_follow = ArrayMemo(vocabulary.stay_apart)

    def tokens(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each piece's start offset, with the token count as a final offset."""
        bounds = np.cumsum([0, *map(len, pieces)])
        last_tokens = self._fill(pieces, bounds)
        is_token_end = np.zeros(len(last_tokens), bool)
        starts, ends = bounds[:-1], bounds[1:]
        while (is_active := starts < ends).any():
            starts, ends = starts[is_active], ends[is_active]
            is_token_end[ends - 1] = True
            ends = ends - self._lengths[last_tokens[ends - 1]]
        positions = np.flatnonzero(is_token_end)
        return last_tokens[positions].astype(TOKEN_ID), np.searchsorted(
            positions, bounds
        )

    def _fill(self, pieces: Sequence[bytes], bounds: np.ndarray) -> np.ndarray:
        data = np.frombuffer(b"".join(pieces), np.uint8)
        lengths = np.diff(bounds)
        last_tokens = np.zeros(len(data), np.int32)
        scalar_indices, batch_indices = np.split(
            np.argsort(-lengths, kind="stable"), [self._n_alone]
        )
        for i in scalar_indices.tolist():
            last_tokens[bounds[i] : bounds[i + 1]] = PrefixTable(
                self.vocabulary, pieces[i]
            ).last_tokens
        starts = bounds[batch_indices]
        states = np.zeros(len(batch_indices), np.int32)
        active_counts = len(batch_indices) - np.cumsum(
            np.bincount(lengths[batch_indices])
        )
        for offset, n_active in enumerate(active_counts[:-1].tolist()):
            positions = starts[:n_active] + offset
            states = self._advance(states[:n_active], data.take(positions))
            candidates = self._longest.take(states)
            while len(positions):
                last_tokens[positions] = candidates
                token_lengths = self._lengths.take(candidates)
                non_initial = np.flatnonzero(token_lengths <= offset)
                predecessors = last_tokens.take(
                    (positions - token_lengths).take(non_initial)
                )
                rejected = non_initial[
                    self._can_follow(predecessors, candidates.take(non_initial)) == 0
                ]
                positions = positions.take(rejected)
                candidates = self._next_shorter.take(candidates.take(rejected))
        return last_tokens

    def _next_state(self, state: int, byte: int) -> int:
        suffix = self._beginnings[state] + bytes([byte])
        while suffix not in self._states:
            suffix = suffix[1:]
        return self._states[suffix]

    def _longest_token(self, data: bytes) -> int:
        """Return the ID of the longest token that is a suffix of ``data``, or -1 if ``data`` is empty."""
        while (token := self.vocabulary.endings.get(data, -1)) < 0 and data:
            data = data[1:]
        return token


class BytePairCodec:
    """BPE encoder and decoder. Each pre-tokenization match is encoded independently, without special tokens."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = GPT2_PATTERN) -> None:
        self.vocabulary = vocabulary
        self.pattern = pattern
        self._splitter = regex.compile(pattern)
        # Per-word caching is only known to be safe for the GPT-2 pattern: no match spans a word and its trailing space.
        self._encode = (
            WordCache(self._encode_whole).encode
            if pattern == GPT2_PATTERN
            else self._encode_whole
        )

    def __reduce__(self) -> tuple:
        return type(self), (self.vocabulary, self.pattern)

    def encode_texts(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as a buffer of token IDs."""
        return self._encode(texts)

    def decode_ids(self, ids: bytes) -> bytes:
        """Decode token IDs to bytes. Raises ``ValueError`` for an out-of-vocabulary ID."""
        id_array = np.frombuffer(ids, TOKEN_ID)
        if (
            id_array.max(initial=0) >= len(self._spellings)
            or (decoded := self._spellings.take(id_array)).null_count
        ):
            raise ValueError("Some id is not in the vocabulary.")
        return decoded.buffers()[2].to_pybytes()[: decoded.total_values_length]

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``ids`` column with the token IDs of the full text. Null or empty text yields no IDs.

        Invalid UTF-8 bytes are also encoded, so the round trip is always lossless.
        """
        bc_codec = docs.sparkSession.sparkContext.broadcast(self)
        text = documents.text_bytes(text_col)
        return documents.annotate(
            docs,
            lambda texts: zip(bc_codec.value.encode_texts(texts)),
            "ids binary",
            text,
        )

    def decode(self, docs: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add or replace the ``decoded`` column with the bytes decoded from ``ids_col``. Null is treated as empty."""
        bc_codec = docs.sparkSession.sparkContext.broadcast(self)
        ids = coalesce(documents.quoted_column(ids_col), lit(b""))
        return documents.annotate(
            docs,
            lambda batch: zip(map(bc_codec.value.decode_ids, batch)),
            "decoded binary",
            ids,
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Compute ``decode(encode(docs))`` with one Python worker per task instead of two."""
        bc_codec = docs.sparkSession.sparkContext.broadcast(self)

        def encode_decode(texts: list[bytes]) -> documents.Rows:
            return [
                (ids, bc_codec.value.decode_ids(ids))
                for ids in bc_codec.value.encode_texts(texts)
            ]

        return documents.annotate(
            docs,
            encode_decode,
            "ids binary, decoded binary",
            documents.text_bytes(text_col),
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(self.vocabulary.spellings, pa.binary())

    @cached_property
    def _tables(self) -> BatchPrefixTableBuilder:
        return BatchPrefixTableBuilder(self.vocabulary)

    def _matches(self, text: str) -> list[str]:
        return [match[0] for match in self._splitter.finditer(text)]

    def _encode_whole(self, texts: Sequence[bytes]) -> list[bytes]:
        # ``findall`` is faster, but only returns full matches if the pattern has no capture groups.
        split = self._matches if self._splitter.groups else self._splitter.findall
        pieces, piece_offsets = [], [0]
        for text in texts:
            pieces += split(text.decode("utf-8", "surrogateescape"))
            piece_offsets.append(len(pieces))
        tokens, token_offsets = self._tables.tokens(
            [piece.encode("utf-8", "surrogateescape") for piece in pieces]
        )
        ids = tokens.tobytes()
        return [
            ids[start:end]
            for start, end in pairwise(
                (token_offsets[piece_offsets] * TOKEN_ID.itemsize).tolist()
            )
        ]
