"""Tests for best-fit sequence packing against a linear-search reference implementation."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import packing, queries
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df, unpack_token_ids, read_texts


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [*brute_force.reference_token_ids("word_bpe_49k.json", text), 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start : start + capacity]), tuple(
                ids[start : start + capacity]
            )


def get_sequence_lengths(rows):
    """Assert that each sequence is contiguous and return the sequence lengths in ascending order."""
    lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return sorted(lengths.values())


@settings(deadline=None)
@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_segment_tree_packer_matches_brute_force(case):
    (capacity, chunk_lengths), sequence_lengths = case, Counter()
    packer = packing.BestFitPacker(capacity)
    for length in sorted(chunk_lengths, reverse=True):
        sequence_id, offset = packer.place(length)
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths.values()) == brute_force.best_fit_loads(
        chunk_lengths, capacity
    )


@pytest.mark.parametrize("length", [0, 9])
def test_rejects_empty_or_oversized_chunk(length):
    with pytest.raises(ValueError):
        packing.BestFitPacker(8).place(length)


def test_handles_edge_case_rows_and_lengths_near_capacity(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + n_words, "a " * n_words) for n_words in (510, 511, 512, 1023)
    ]
    packed = packing.pack_documents(
        make_docs_df(spark, rows), queries.packing_encoder(), capacity=512
    )
    chunks = packed.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    assert Counter(
        (*row[:4], tuple(unpack_token_ids(row.ids))) for row in chunks
    ) == Counter(expected_pieces(rows, 512))
    assert get_sequence_lengths(chunks) == sorted(
        len(unpack_token_ids(row.ids)) for row in sequences.values()
    )
    for row in chunks:
        assert unpack_token_ids(sequences[row.sequence_id].ids)[
            row.offset : row.offset + row.length
        ] == unpack_token_ids(row.ids)
        assert row.offset in sequences[row.sequence_id].offsets


def test_handles_empty_input(spark):
    assert (
        packing.pack_documents(
            make_docs_df(spark, []), queries.packing_encoder()
        ).collect()
        == []
    )


def test_skewed_lengths_are_balanced_across_groups_with_low_overhead(spark):
    chunks = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 17, pmod(hash(id), 60) + 1) AS length", "0 AS offset"
    )
    rows = packing.pack_chunks(chunks, n_groups=6, capacity=128).collect()
    sequence_lengths = get_sequence_lengths(rows)
    chunks_per_group = Counter(row.sequence_id >> 32 for row in rows)
    single_group_lengths = get_sequence_lengths(
        packing.pack_chunks(chunks, n_groups=1, capacity=128).collect()
    )
    assert (
        max(sequence_lengths) <= 128
        and len(sequence_lengths) <= len(single_group_lengths) + 6
    )
    assert len(chunks_per_group) == 6 and max(chunks_per_group.values()) < 5500
    assert sorted(
        packing.pack_chunks(chunks.repartition(5), n_groups=6, capacity=128).collect()
    ) == sorted(rows)


def test_query_matches_best_fit_decreasing(spark, small):
    rows = queries.packed_pieces(spark, small).collect()
    chunks = expected_pieces(read_texts(small).items(), 4096)
    expected = [(*chunk[:4], zlib.crc32(np.array(chunk[4], "<u4"))) for chunk in chunks]
    assert sorted(row[:5] for row in rows) == expected
    sequence_lengths = get_sequence_lengths(rows)
    assert sequence_lengths == brute_force.best_fit_loads(
        [row.length for row in rows], 4096
    )
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
