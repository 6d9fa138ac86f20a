"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import base64
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from starcast.llm.bpe import GPT2_PATTERN
from starcast.llm.tokenizing import vocabulary_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_spans(
    texts: Sequence[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by windows that occur more than once in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window_size]
        for data in encoded
        for i in range(len(data) - window_size + 1)
    )
    spans = []
    for data in encoded:
        covered = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if counts[data[i : i + window_size]] > 1:
                covered[i : i + window_size] = b"x" * window_size
        spans.append([match.span() for match in re.finditer(b"x+", covered)])
    return spans


def shingles(text: str | None) -> set[tuple[str, ...]]:
    """Return the five-word shingles of a text."""
    words = WORD.findall(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def components(texts: Mapping[int, str | None], threshold_pct: int) -> dict[int, int]:
    """Map each document id to the smallest id in its connected component of the Jaccard similarity graph."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    parent = {}

    def find_root(doc_id: int) -> int:
        return find_root(parent[doc_id]) if doc_id in parent else doc_id

    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, n_shared in Counter(
            match_id for shingle in doc_shingles for match_id in inverted_index[shingle]
        ).items():
            low, high = sorted((find_root(doc_id), find_root(other_id)))
            if low != high and 100 * n_shared >= threshold_pct * (
                len(doc_shingles) + len(shingle_sets[other_id]) - n_shared
            ):
                parent[high] = low
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return {doc_id: find_root(doc_id) for doc_id in texts}


def top_k_by_inner_product(
    ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int, query_id: int
) -> list[tuple[int, int]]:
    """Return the top ``k`` ``(id, score)`` pairs by inner product, excluding ``query_id``."""
    scores = vectors.astype(object) @ query.astype(object)
    hits = [
        (vector_id, score)
        for vector_id, score in zip(ids.tolist(), scores.tolist())
        if vector_id != query_id
    ]
    return sorted(hits, key=lambda hit: (-hit[1], hit[0]))[:k]


def best_fit_loads(lengths: Sequence[int], capacity: int) -> list[int]:
    """Return the bin loads after best-fit-decreasing packing, in ascending order."""
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def base_measurements(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated trigrams."""
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def pii_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` spans for email addresses, IP addresses, card numbers and phone numbers."""

    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def passes_luhn(number: str) -> bool:
        weighted = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(number))
        )
        return sum(map(int, weighted)) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Tokenize the whole text with the vocabulary file's reference library and return the token ids."""
    if name.endswith(".tiktoken"):
        return _load_tiktoken_encoding(name).encode_ordinary(text or "")
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, vocabulary_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(vocabulary_file(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer
