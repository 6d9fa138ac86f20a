"""Tokenization, feature extraction and skip edges for the CRF that tags PII.

A token is a run of letters, digits and underscores, or any other visible character. The CRF sees only a token's cue
group or, failing that, its shape, so it cannot memorise specific names and generalises to any corpus.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from starcast.llm.crf import TokenGraph
from starcast.llm.hashing import PrefixHashes, run_starts

BUCKET_BITS = 18

# Cue words that indicate nearby PII in English, German, French and Spanish, grouped by category.
CUES = {
    "title": "mr mrs ms miss dr prof herr herrn frau mme mlle monsieur madame sr sra señor señora",
    "greeting": "dear hi hello lieber liebe hallo cher chère bonjour estimado estimada hola",
    "closing": "regards sincerely grüße cordialement saludos atentamente",
    "role": "name surname patient customer author signed vorname nachname nom prénom nombre apellido",
    "copula": "is ist est es",
    "street": "street road avenue lane drive boulevard straße strasse allee",
    "street_first": "rue calle avenida",
    "secret": "password passwd pwd token secret api_key apikey access_token bearer passwort contraseña",
    "account": "account iban ssn passport konto kontonummer compte passeport cuenta pasaporte dni",
    "phone": "phone tel telephone mobile fax call telefon téléphone teléfono móvil",
    "number": "number nr nummer numéro número",
}

# A mention up to CUE_WINDOW tokens after a cue from these groups is preferred as the hub of its skip edges.
PII_CUE_GROUPS = ("title", "greeting", "closing", "role", "secret", "account", "phone")
CUE_WINDOW = 4

# Each feature template combines the token types at these offsets into one feature.
TEMPLATES = (
    (0,),
    (-1,),
    (1,),
    (-1, 0),
    (0, 1),
    (-2, 0),
    (0, 2),
    (-3, 0),
    (-2, -1, 0),
    (0, 1, 2),
    (-3, -2, -1, 0),
)

# Length bin edges for numbers and codes. Words are only binned as single-letter or longer.
CODE_LENGTHS = (2, 3, 4, 5, 7, 10, 15, 20)

_SMALL, _CAPITAL, _DIGIT, _SIGN = 1, 2, 4, 8
_MULTIPLIER = np.uint32(0x9E3779B1)
_MARGIN = max(abs(offset) for template in TEMPLATES for offset in template)


class Tokens(NamedTuple):
    """Each token's text index and start and end offsets within that text, plus the graph over all tokens."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    graph: TokenGraph


def tokenize(texts: Sequence[str]) -> Tokens:
    """Tokenize full texts. Features and edges never cross text boundaries."""
    codes = _code_points("\n".join(["", *texts, ""]))
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    class_table, lowercase_table = _character_tables()
    classes = class_table.take(codes)
    in_word = (classes & (_SIGN - 1)) != 0
    is_symbol = classes == _SIGN
    starts = np.flatnonzero(is_symbol[1:] | (in_word[1:] > in_word[:-1])) + 1
    ends = np.flatnonzero(is_symbol[:-1] | (in_word[:-1] > in_word[1:])) + 1
    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )

    token_hashes = PrefixHashes(lowercase_table.take(codes)).between(starts, ends)
    cues = _lookup_cue_groups(token_hashes)
    class_masks = np.bitwise_or.reduceat(classes, starts)
    types = _classify_tokens(codes, classes, starts, ends, class_masks, cues)
    candidates = np.flatnonzero(
        ((class_masks & (_CAPITAL | _DIGIT)) != 0) & (cues == 0) & (ends - starts > 1)
    )
    edges = _build_skip_edges(candidates, token_hashes, text_ids, cues)
    graph = TokenGraph(
        _extract_features(types, text_ids), np.flatnonzero(run_starts(text_ids)), *edges
    )
    return Tokens(
        text_ids, starts - text_offsets[text_ids], ends - text_offsets[text_ids], graph
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from code point to character class (0 for whitespace) and to lowercase code point."""
    lowercase_table = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = lowercase_table.view("<U1")
    class_table = np.full(len(lowercase_table), _SIGN, np.uint8)
    class_table[np.strings.isalpha(characters) | (characters == "_")] = _SMALL
    class_table[np.strings.isupper(characters)] = _CAPITAL
    class_table[np.strings.isdecimal(characters)] = _DIGIT
    class_table[np.strings.isspace(characters)] = 0
    uppercase_codes = np.flatnonzero(class_table == _CAPITAL)
    lowercase_table[uppercase_codes] = [
        ord(chr(code).lower()[0]) for code in uppercase_codes
    ]
    return class_table, lowercase_table


@cache
def _cue_table() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of all cue words and their 1-based group ids."""
    entries = sorted(
        (PrefixHashes(_code_points(word)).windows(len(word))[0], group_id)
        for group_id, group in enumerate(CUES.values(), start=1)
        for word in group.split()
    )
    return np.array([cue_hash for cue_hash, _ in entries]), np.array(
        [group_id for _, group_id in entries], np.uint32
    )


def _lookup_cue_groups(token_hashes: np.ndarray) -> np.ndarray:
    cue_hashes, group_ids = _cue_table()
    positions = np.searchsorted(cue_hashes[:-1], token_hashes)
    return group_ids[positions] * (cue_hashes[positions] == token_hashes)


def _classify_tokens(
    codes: np.ndarray,
    classes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    class_masks: np.ndarray,
    cues: np.ndarray,
) -> np.ndarray:
    """Return a positive type id for each token, encoding its cue group, symbol or shape."""
    lengths = np.minimum(ends - starts, CODE_LENGTHS[-1])
    bins = np.searchsorted(
        CODE_LENGTHS, np.arange(CODE_LENGTHS[-1] + 1), side="right"
    ).astype(np.uint32)[lengths]
    shapes = (
        np.where(class_masks & _DIGIT, bins, np.minimum(bins, 1)) << 8
        | classes[starts] << 4
        | class_masks
    )
    symbols = np.minimum(codes[starts], 128) << 12
    return np.where(cues, cues << 20, np.where(class_masks == _SIGN, symbols, shapes))


def _extract_features(types: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    positions = np.arange(len(types)) + _MARGIN * (text_ids + 1)
    padded = np.zeros(positions.max(initial=0) + _MARGIN + 1, np.uint32)
    padded[positions] = types
    shifted = {
        offset: padded.take(positions + offset) for offset in set().union(*TEMPLATES)
    }
    features = np.empty((len(TEMPLATES), len(types)), np.intp)
    for template_idx, template in enumerate(TEMPLATES):
        hashes = np.full(len(types), template_idx + 1, np.uint32) * _MULTIPLIER
        for offset in template:
            hashes = (hashes + shifted[offset]) * _MULTIPLIER
            hashes ^= hashes >> 15
        features[template_idx] = hashes * _MULTIPLIER >> 32 - BUCKET_BITS
    return features


def _build_skip_edges(
    mentions: np.ndarray,
    token_hashes: np.ndarray,
    text_ids: np.ndarray,
    cues: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Link a word's mentions in a text, ignoring case, to a hub: the mention closest after a cue, else the first."""
    is_pii_cue = np.array([False, *(group in PII_CUE_GROUPS for group in CUES)])[cues]
    cue_distance = np.full(len(mentions), CUE_WINDOW + 1, np.int8)
    for lag in range(CUE_WINDOW, 0, -1):
        preceding = np.maximum(mentions - lag, 0)
        cue_distance[
            is_pii_cue[preceding] & (text_ids[preceding] == text_ids[mentions])
        ] = lag
    keys = token_hashes[mentions] + text_ids[mentions].view(np.uint64)
    order = np.lexsort((cue_distance, keys))
    mentions = mentions[order]
    is_hub = run_starts(keys[order])
    return mentions[is_hub][np.cumsum(is_hub) - 1][~is_hub], mentions[~is_hub]
