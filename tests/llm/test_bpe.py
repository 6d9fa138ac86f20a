"""Tests for prefix-table byte-level BPE against tiktoken and a naive pairwise merge implementation."""

from __future__ import annotations

from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import queries
from starcast.llm.array_memo import ArrayMemo
from starcast.llm.bpe import (
    BytePairCodec,
    PrefixTable,
    BatchPrefixTableBuilder,
    Vocabulary,
)
from starcast.llm.tokenizing import vocabulary_file
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_docs_df,
    unpack_token_ids,
    prose,
    read_texts,
)

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SINGLE_BYTES = {bytes([value]): value for value in range(256)}
ASSIGNED_CHARACTERS = st.characters(codec="utf-8", exclude_categories=["Cn"])
TEXTS = st.text(
    st.sampled_from(" \n\t\x1c\x85\xa0\N{EM SPACE}'stlaeé1.=東") | ASSIGNED_CHARACTERS
)
REPETITIVE_BYTES = st.text("aet =é", max_size=40).map(str.encode)


@cache
def codec(name=MULTILINGUAL_VOCABULARY):
    return BytePairCodec(Vocabulary.from_file(vocabulary_file(name)))


@cache
def tables(least_side_by_side):
    return BatchPrefixTableBuilder(codec().vocabulary, least_side_by_side)


def merge_pair_by_pair(data):
    ranks = codec().vocabulary.endings
    parts = [bytes([value]) for value in data]
    while merges := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(pairwise(parts))
        if ranks.get(a + b, -1) >= 0
    ]:
        _, i = min(merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("name", [MULTILINGUAL_VOCABULARY, "byte_bpe_50k.tiktoken"])
@settings(deadline=None, max_examples=500)
@given(text=TEXTS)
def test_token_ids_match_tiktoken(name, text):
    assert unpack_token_ids(
        codec(name).encode_texts([text.encode()])[0]
    ) == brute_force.reference_token_ids(name, text)


@settings(deadline=None)
@given(st.binary())
def test_arbitrary_bytes_round_trip(data):
    assert codec().decode_ids(codec().encode_texts([data])[0]) == data


@settings(deadline=None)
@given(REPETITIVE_BYTES, REPETITIVE_BYTES)
def test_append_preserves_existing_entries_and_encodes_every_prefix(data, suffix):
    table = PrefixTable(codec().vocabulary, data)
    before = list(table.last_tokens)
    table.append(suffix)
    assert table.last_tokens[: len(data)] == before
    assert all(
        table.tokens(length) == merge_pair_by_pair(table.data[:length])
        for length in range(len(table.data) + 1)
    )


@settings(deadline=None)
@given(REPETITIVE_BYTES, REPETITIVE_BYTES, st.integers(0, 40), st.integers(0, 9))
def test_replace_matches_full_rebuild(pattern, replacement, start, n_removed):
    data = (pattern or b"=") * 200
    table = PrefixTable(codec().vocabulary, data)
    table.replace(start, start + n_removed, replacement)
    edited = data[:start] + replacement + data[start + n_removed :]
    assert table.last_tokens == PrefixTable(table.vocabulary, edited).last_tokens


@pytest.mark.parametrize("least_side_by_side", [1, 3])
@settings(deadline=None)
@given(
    pieces=st.lists(REPETITIVE_BYTES | TEXTS.map(str.encode) | st.binary(), max_size=8)
)
def test_batch_builder_encodes_pieces_independently(least_side_by_side, pieces):
    tokens, offsets = tables(least_side_by_side).tokens(pieces)
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(merge_pair_by_pair, pieces)
    )


def test_array_memo_handles_slot_collisions():
    memo = ArrayMemo(lambda left, right: 100 * left + right, slot_bits=3)
    rng = np.random.default_rng(0)
    for _ in range(20):
        left, right = rng.integers(6, size=(2, 50))
        assert memo(left, right).tolist() == (100 * left + right).tolist()


def test_split_pattern_with_capture_groups_uses_full_matches():
    (ids,) = BytePairCodec(codec().vocabulary, r"( ?)(\S+)").encode_texts(
        [b"it's here"]
    )
    assert unpack_token_ids(ids) == merge_pair_by_pair(b"it's") + merge_pair_by_pair(
        b" here"
    )


def test_replace_recomputes_only_nearby_entries():
    table = PrefixTable(codec().vocabulary, prose(5000, 1).encode())
    assert table.replace(100, 105, b"edited") < 2 * table.vocabulary.longest


@pytest.mark.parametrize(
    "ranks",
    [{b"a": 0}, SINGLE_BYTES | {b"abc": 256}],
    ids=["missing bytes", "no merge"],
)
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError):
        Vocabulary(ranks)


@pytest.mark.parametrize("unknown", [256, 999])
def test_decode_rejects_unknown_token_id(unknown):
    with pytest.raises(ValueError):
        BytePairCodec(Vocabulary(SINGLE_BYTES | {b"ab": 257})).decode_ids(
            np.array([unknown], "<u4").tobytes()
        )


@pytest.mark.parametrize(
    "rows",
    [[], [*EDGE_CASE_ROWS, (99, "=" * 5000 + "a" * 20_000)]],
    ids=["empty", "odd"],
)
def test_dataframe_round_trip(spark, rows):
    actual = codec().decode(codec().encode(make_docs_df(spark, rows))).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for row in actual:
        assert unpack_token_ids(row.ids) == brute_force.reference_token_ids(
            MULTILINGUAL_VOCABULARY, row.text
        )
        assert row.decoded == (row.text or "").encode()


def test_query_matches_reference_token_ids(spark, small):
    expected = []
    for doc_id, text in read_texts(small).items():
        ids = np.array(
            brute_force.reference_token_ids(MULTILINGUAL_VOCABULARY, text), "<u4"
        )
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert sorted(queries.byte_pair_round_trip(spark, small).collect()) == expected
