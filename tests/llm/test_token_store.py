"""Tests for word-level tokenization against the library's full-text output, and for token store round trips."""

from __future__ import annotations

import json
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import queries
from starcast.llm.token_store import TokenStore
from starcast.llm.tokenizing import DocumentEncoder, tokenize, vocabulary_file
from starcast.llm.word_cache import WordCache
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_docs_df,
    unpack_token_ids,
    prose,
    read_texts,
)

VOCABULARY = "byte_bpe_50k.json"
EDGE_CASE_CHARACTERS = st.sampled_from(
    " \n\t\r\x1c\x85\xa0\u180e\u2003\u200b\u0301'sΣa1."
)
EDGE_CASE_TEXT_STRATEGY = st.text(EDGE_CASE_CHARACTERS | st.characters(codec="utf-8"))


@cache
def encoder(name=VOCABULARY, end_id=2):
    return DocumentEncoder.from_file(vocabulary_file(name), end_id)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    docs_df = make_docs_df(
        spark, [(doc_id, prose(25, doc_id)) for doc_id in range(1999, -1, -1)]
    )
    return TokenStore.write(
        docs_df, f"{tmp_path_factory.mktemp('tokens')}/a store", encoder()
    )


@pytest.mark.parametrize("name", [VOCABULARY, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500)
@given(text=EDGE_CASE_TEXT_STRATEGY)
def test_word_level_encoding_matches_reference_token_ids(name, text):
    assert unpack_token_ids(encoder(name).encode([text.encode()])[0]) == [
        *brute_force.reference_token_ids(name, text),
        2,
    ]


def test_prefix_space_tokenizer_encodes_full_texts():
    definition = json.loads(encoder().definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (packed_ids,) = DocumentEncoder(json.dumps(definition), 2).encode([b"one\ntwo"])
    assert unpack_token_ids(packed_ids)[:-1] == brute_force.reference_token_ids(
        VOCABULARY, " one\ntwo"
    )


def test_word_cache_evicts_entries_when_full():
    cache_misses = []
    word_cache = WordCache(
        lambda words: cache_misses.extend(words) or [word.upper() for word in words],
        capacity=100,
    )
    filler_text = b"".join(b" %d" % number for number in range(99))
    for texts in ([b"a b b", b"", b"a, b"], [b"a c"], [], [b""], [filler_text], [b"a"]):
        assert word_cache.encode(texts) == [text.upper() for text in texts]
    assert (
        Counter(cache_misses[:4] + cache_misses[-1:])
        == {b"a": 2, b" b": 1, b",": 1, b" c": 1}
        and len(cache_misses) == 104
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab ,", max_size=20).map(str.encode), max_size=3), max_size=8
    )
)
def test_word_cache_handles_hash_collisions(batches):
    word_cache = WordCache(lambda words: [word.upper() for word in words], capacity=6)
    assert [word_cache.encode(texts) for texts in batches] == [
        [text.upper() for text in texts] for texts in batches
    ]


@pytest.mark.parametrize("end_id", [2, 70_000], ids=["16 bits", "32 bits"])
def test_edge_case_rows_round_trip_in_id_order_across_files(
    cluster_like, tmp_path, end_id
):
    docs_df = make_docs_df(cluster_like, EDGE_CASE_ROWS)
    rows = (
        TokenStore.write(docs_df, f"{tmp_path}/store", encoder(end_id=end_id))
        .read()
        .orderBy("start")
        .collect()
    )
    expected = Counter(
        (doc_id, *brute_force.reference_token_ids(VOCABULARY, text), end_id)
        for doc_id, text in EDGE_CASE_ROWS
    )
    for actual in (rows, tokenize(docs_df, encoder(end_id=end_id)).collect()):
        assert (
            Counter((row.doc_id, *unpack_token_ids(row.ids)) for row in actual)
            == expected
        )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS[:-2]),
    ]
    assert [row.start for row in rows] == list(
        accumulate((len(unpack_token_ids(row.ids)) for row in rows[:-1]), initial=0)
    )
    assert len(list(tmp_path.glob("store/frames/*.zst"))) > 1


@pytest.mark.parametrize(
    "rows", [[], [(1, None)]], ids=["empty", "too few to train on"]
)
def test_empty_and_single_row_tables_round_trip(spark, tmp_path, rows):
    actual = (
        TokenStore.write(make_docs_df(spark, rows), f"{tmp_path}/store", encoder())
        .read()
        .collect()
    )
    assert actual == [(1, 0, b"\2\0\0\0")] * len(rows)


def test_single_document_is_readable_with_plain_zstandard(store):
    entry = store.index().filter("doc_id = 1234").first()
    expected = [*brute_force.reference_token_ids(VOCABULARY, prose(25, 1234)), 2]
    frame = Path(store.path, "frames", entry.file).read_bytes()[
        entry.offset : entry.offset + entry.size
    ]
    dictionary = zstandard.ZstdCompressionDict(
        Path(store.path, "dictionary.bin").read_bytes()
    )
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
    assert np.frombuffer(decompressed, "<u2").tolist() == expected
    assert len(frame) < len(zstandard.compress(decompressed))
    assert [
        unpack_token_ids(row.ids) for row in store.read("doc_id = 1234").collect()
    ] == [expected]


def test_read_ignores_orphan_files_from_failed_tasks(store):
    Path(store.path, "frames", "00000000-unfinished.zst").write_bytes(
        b"made-up remains"
    )
    assert store.read().count() == 2000


def test_rejects_existing_directory_and_mismatched_dictionary(spark, tmp_path):
    docs_df = make_docs_df(spark, [(1, "text")])
    token_store = TokenStore.write(docs_df, f"{tmp_path}/store", encoder())
    with pytest.raises(FileExistsError):
        TokenStore.write(docs_df, token_store.path, encoder())
    (tmp_path / "manifest.json").write_bytes(
        Path(token_store.path, "manifest.json").read_bytes()
    )
    (tmp_path / "dictionary.bin").write_bytes(b"a made-up dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore(spark, str(tmp_path)).read()


def test_stored_tokens_query_matches_reference_token_ids(spark, small):
    texts = read_texts(small)
    tokens_by_doc = {
        doc_id: np.array([*brute_force.reference_token_ids(VOCABULARY, text), 2], "<u4")
        for doc_id, text in texts.items()
    }
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(tokens), zlib.crc32(tokens))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    ]
    assert sorted(queries.stored_tokens(spark, small).collect()) == expected
