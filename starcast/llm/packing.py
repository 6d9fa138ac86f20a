"""Pack documents into training sequences with best-fit decreasing bin packing (Ding et al., ICML 2024).

Only documents longer than a sequence are split. Chunks are hash-partitioned into groups of a few thousand sequences
each, so every group has the corpus's length distribution and packing groups independently wastes about one sequence
per group. Spark sorts each group by length and streams it through a packer that tracks only each sequence's free space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from starcast.llm import documents
from starcast.llm.tokenizing import TOKEN_ID, DocumentEncoder
from starcast.runtime import ship_package

# Target group size, in bytes of text or in documents, whichever limit is reached first.
GROUP_BYTES = 32 << 20
GROUP_DOCUMENTS = 500_000


class BestFitPacker:
    """Best-fit bin packer that indexes sequences by free space and searches them with a range-maximum segment tree."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.count = capacity, 0
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting sequence, or a new one, and return the sequence index and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece must have 1 to {self.capacity} tokens, not {length}."
            )
        if self._largest[1] < length:
            free_space, seq_idx, self.count = self.capacity, self.count, self.count + 1
        else:
            free_space = self._tightest(length)
            seq_idx = self._by_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._by_room[free_space - length].append(seq_idx)
            self._refresh(free_space - length)
        return seq_idx, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        tree = self._largest
        node = self._leaves + free_space
        tree[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            tree[node] = tree[2 * node + 1] or tree[2 * node]


def split_into_chunks(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and return the id and ``(piece, start, length, ids)`` for each chunk of ``capacity`` tokens.

    A document's last chunk may be shorter. Null or empty text yields one chunk holding only the end token id.
    Each row is chunked independently, regardless of its id.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)
    token_bytes = TOKEN_ID.itemsize

    def encode_and_split(texts: list[bytes]) -> documents.Rows:
        step = capacity * token_bytes
        return [
            ([ids[i : i + step] for i in range(0, len(ids), step)],)
            for ids in encoder_bc.value.encode(texts)
        ]

    texts_df = documents.repartition_if_small(
        docs.select(
            documents.quoted_column(id_col), documents.text_bytes(text_col)
        ).toDF("id", "text")
    )
    chunked_df = documents.annotate(
        texts_df, encode_and_split, "pieces array<binary>", col("text")
    )
    return chunked_df.select("id", posexplode("pieces").alias("piece", "ids")).select(
        col("id").alias(id_col),
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        expr(f"length(ids) div {token_bytes} AS length"),
        "ids",
    )


def estimate_group_count(docs: DataFrame, text_col: str = "text") -> int:
    """Estimate the number of packing groups needed for each group to fit in one task."""
    n_docs, n_bytes = docs.select(
        count("*"), F.sum(F.length(documents.text_bytes(text_col)))
    ).first()
    return max(
        math.ceil(n_docs / GROUP_DOCUMENTS), math.ceil((n_bytes or 0) / GROUP_BYTES), 1
    )


def pack_chunks(chunks_df: DataFrame, n_groups: int, capacity: int = 4096) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` for chunks with a ``length`` between 1 and ``capacity``.

    Chunks in a sequence are contiguous from offset 0. Ties in length are broken by row hash, so packing is
    deterministic. Sequence ids are unique but not consecutive.
    The row hash is also the partition key, so duplicate texts are spread across groups as long as their ids differ.
    """
    ship_package(chunks_df.sparkSession)
    placement_schema = StructType.fromDDL("sequence_id long, offset long")
    chunks_df = chunks_df.select(
        *documents.columns_except(chunks_df, placement_schema.names)
    )
    row_hash = xxhash64(
        *(
            documents.quoted_column(name)
            for name, dtype in chunks_df.dtypes
            if "map<" not in dtype
        )
    )
    partitioned_df = chunks_df.repartitionById(
        n_groups, pmod(row_hash, lit(n_groups)).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions(desc("length"), row_hash)
    return sorted_df.mapInArrow(
        partial(_pack_group, capacity=capacity),
        StructType([*chunks_df.schema, *placement_schema]),
    )


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Chunk documents with ``split_into_chunks`` and pack them with ``pack_chunks``. Other columns are dropped."""
    chunks_df = split_into_chunks(docs, encoder, capacity, id_col, text_col)
    return pack_chunks(chunks_df, estimate_group_count(docs, text_col), capacity)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, offsets)``: each sequence's tokens, plus its chunk offsets for attention masks."""
    return packed_df.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        sort_array(collect_list("offset")).alias("offsets"),
    )


def _pack_group(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    packer = BestFitPacker(capacity)
    base_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        placements = [packer.place(length) for length in batch["length"].to_pylist()]
        with_ids = batch.append_column(
            "sequence_id",
            pa.array([base_id + idx for idx, _ in placements], pa.int64()),
        )
        yield with_ids.append_column(
            "offset", pa.array([offset for _, offset in placements], pa.int64())
        )
