"""Tests for suffix sorting and exact substring deduplication against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import queries, queries_sql, repeats
from starcast.llm.hashing import PrefixHashes
from starcast.llm.suffix_sort import sort_suffixes
from tests.comparing import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df, prose

BUCKETS = st.lists(
    st.lists(st.text("\0ab", max_size=12).map(str.encode), min_size=1, max_size=20),
    max_size=4,
)


def assert_sorted(buckets):
    suffixes = [suffix for bucket in buckets for suffix in bucket]
    result = sort_suffixes(
        suffixes,
        np.repeat(np.arange(len(buckets)), [len(bucket) for bucket in buckets]),
    )
    sorted_buckets = [sorted(bucket) for bucket in buckets]
    assert [suffixes[i] for i in result.order] == [
        suffix for bucket in sorted_buckets for suffix in bucket
    ]
    expected_lcp = [
        len(commonprefix(b[i - 1 : i + 1])) if i else -1
        for b in sorted_buckets
        for i in range(len(b))
    ]
    assert result.common.tolist() == expected_lcp


def assert_same_spans(spark, rows, min_length, **options):
    actual = repeats.find_repeats(
        make_docs_df(spark, rows), min_length, **options
    ).collect()
    expected = brute_force.repeated_spans([text for _, text in rows], min_length)
    assert Counter((row.doc_id, row.text, *row.spans) for row in actual) == Counter(
        (*row, *spans) for row, spans in zip(rows, expected)
    )


@settings(deadline=None)
@given(BUCKETS)
def test_suffixes_are_sorted_within_buckets(buckets):
    assert_sorted(buckets)


@settings(deadline=None)
@given(BUCKETS)
def test_suffix_sort_handles_hash_collisions(buckets):
    original_between = PrefixHashes.between
    with patch.object(
        PrefixHashes, "between", lambda *args: original_between(*args) % 2
    ):
        assert_sorted(buckets)


def test_hash_collision_is_not_reported_as_repeat(spark):
    """A Thue-Morse word and its complement have the same polynomial hash modulo 2**64 for every odd base."""
    word, complement = (
        "".join(letters[i.bit_count() % 2] for i in range(4096))
        for letters in ("ab", "ba")
    )
    hashes = [
        PrefixHashes(np.frombuffer(text.encode(), np.uint8)).windows(4096)
        for text in (word, complement)
    ]
    assert hashes[0] == hashes[1]
    assert_same_spans(spark, [(1, word), (2, complement)], 4096)


def test_periodic_text_has_few_anchors():
    assert len(repeats.find_anchors(b"ab" * 50_000, 400)[0]) < 400


def test_handles_edge_case_rows(spark):
    assert_same_spans(spark, EDGE_CASE_ROWS, 400)


def test_handles_empty_input(spark):
    empty_df = make_docs_df(spark, [])
    assert_same_rows(repeats.remove_repeats(empty_df), empty_df)


def test_match_must_reach_min_length_within_one_document(spark):
    passages = [
        prose(100, seed)[:length] for seed, length in enumerate((399, 400, 401, 600))
    ]
    texts = [
        f"{delimiter}{passage}{delimiter}"
        for passage in passages[:3]
        for delimiter in "<>"
    ]
    assert_same_spans(
        spark,
        list(enumerate([*texts, passages[3], passages[3][:300], passages[3][300:]])),
        400,
    )


@pytest.mark.parametrize(("min_length", "bucket_rows"), [(1, 1000), (13, 8), (90, 4)])
def test_finds_all_repeats_in_oversized_buckets(spark, min_length, bucket_rows):
    rng = random.Random(min_length)
    blocks = [
        "".join(rng.choices("abé", k=rng.randint(1, min_length))) for _ in range(5)
    ]
    texts = [
        "".join(rng.choices([*blocks, *"xyz"], k=rng.randint(0, 12))) for _ in range(90)
    ]
    assert_same_spans(
        spark,
        list(enumerate(texts + [max(texts, key=len)] * 45)),
        min_length,
        bucket_rows=bucket_rows,
    )


def test_remove_repeats_preserves_other_columns_and_utf8_boundaries(spark):
    passage = prose(20, seed=1)
    rows = [
        (1, f"one é{passage}é two"),
        (2, f"three ©{passage}è"),
        (3, f" {passage}\n"),
    ]
    rows += [(4, None), (5, ""), (6, "own")]
    expected_df = make_docs_df(spark, [(1, "one  two"), (2, "three "), *rows[3:]])
    assert_same_rows(
        repeats.remove_repeats(make_docs_df(spark, rows), min_length=50), expected_df
    )


def test_query_matches_reference_sql(spark, small):
    assert_same_rows(
        queries.repeated_passages(spark, small),
        run_sql(queries_sql.REPEATED_PASSAGES, small),
    )
