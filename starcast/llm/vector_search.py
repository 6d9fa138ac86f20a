"""Exact top-k inner product search over an impact-ordered index stored as a table of shards.

Shards and query blocks are both bounded in size, and neither table is broadcast or collected: each task gets a few of
each. A task keeps each query's running top-k scores across shards, so later shards can be pruned earlier.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    monotonically_increasing_id,
    size,
    transform,
)

from starcast.llm import documents
from starcast.llm.impact_index import MAX_ROWS, Shard
from starcast.llm.staging import store
from starcast.operators.ordering import number_rows, top_k
from starcast.runtime import task_count

# Target number of vector components per shard and per query block.
SHARD_COMPONENTS = 1 << 19
BLOCK_COMPONENTS = 1 << 19


def to_fixed_point(
    df: DataFrame,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``(vec_id, vector)`` with each component x quantized to the integer ``floor(scale * x)``.

    A row is dropped if its id or vector is null, or if a component is null, not finite or overflows 64 bits.
    """
    scaled = transform(
        documents.quoted_column(vector_col), lambda x: x.cast("double") * scale
    )
    scaled_df = df.select(
        documents.quoted_column(id_col).cast("long").alias("vec_id"),
        scaled.alias("vector"),
    )
    valid_df = scaled_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: F.abs(x) < 2.0**63)
    )
    return valid_df.withColumn("vector", transform("vector", lambda x: floor(x)))


@dataclass(frozen=True)
class ImpactIndex:
    """A sharded index. ``shards`` has one row per ``Shard``, with a 0-based ``shard`` id, and can be saved as is."""

    shards: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_components: int = SHARD_COMPONENTS
    ) -> ImpactIndex:
        """Build an index over all ``(vec_id, vector)`` rows."""

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[documents.Rows]:
            for ids, matrix in _iter_matrices(batches, shard_components):
                shard = Shard.build(ids, matrix)
                yield [[getattr(shard, field.name) for field in fields(Shard)]]

        return cls(
            _materialize_with_index(
                documents.map_batches(
                    vectors.select("vec_id", "vector"), build_shards, Shard.SCHEMA
                ),
                "shard",
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        exclude_self: bool = True,
        block_components: int = BLOCK_COMPONENTS,
    ) -> DataFrame:
        """Return up to ``k`` top matches per ``(vec_id, vector)`` query as ``(query_id, rank, vec_id, score)``.

        Ranks start at 1 and ties go to the smaller id. With ``exclude_self``, rows with the query's id are excluded.
        Shorter vectors are treated as zero-padded, and scores saturate at the 64-bit limits. Duplicate indexed rows
        each get their own rank. Queries are deduplicated, and distinct queries that share an id are ranked together.
        """
        if k < 1:
            raise ValueError("k must be positive.")

        def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[documents.Rows]:
            return (
                [(ids, matrix.ravel())]
                for ids, matrix in _iter_matrices(batches, block_components)
            )

        distinct_queries = queries.select("vec_id", "vector").distinct()
        n_partitions = math.ceil(
            (distinct_queries.agg(F.sum(size("vector") + 1)).first()[0] or 1)
            / block_components
        )
        block_schema = "query_ids array<long>, queries array<long>"
        packed = documents.map_batches(
            distinct_queries.repartition(n_partitions), pack_queries, block_schema
        )
        blocks = _materialize_with_index(packed, "block")
        n_blocks = max(blocks.count(), 1)
        n_tasks = task_count(
            queries.sparkSession, n_blocks * self.shards.count(), least_per_task=2
        )
        # ``lane`` identifies the group of shards that one task searches for a query block.
        n_shard_groups = math.ceil(n_tasks / n_blocks)
        explode_blocks = f"explode(sequence(0L, {n_blocks - 1})) AS block"
        shard_replicas = self.shards.selectExpr(
            "*", f"shard % {n_shard_groups} AS lane", explode_blocks
        )
        block_replicas = blocks.selectExpr(
            "*", f"explode(sequence(0L, {n_shard_groups - 1})) AS lane"
        )
        task_id = expr(f"block * {n_shard_groups} + lane")
        shard_replicas, block_replicas = (
            df.withColumn("task", task_id).drop("block", "lane")
            for df in (shard_replicas, block_replicas)
        )
        task_inputs = shard_replicas.unionByName(
            block_replicas, allowMissingColumns=True
        )
        candidates = documents.map_batches(
            task_inputs.repartitionById(
                n_tasks, expr(f"int(task % {n_tasks})")
            ).sortWithinPartitions("task", "shard"),
            partial(_search_partition, k=k, exclude_self=exclude_self),
            "query_id long, vec_id long, score long",
        )
        ranked = top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank")
        return ranked.select("query_id", "rank", "vec_id", "score")


def _materialize_with_index(df: DataFrame, index_col: str) -> DataFrame:
    """Materialize ``df`` and add a 0-based row index. Rows are large, so only their surrogate keys are sorted."""
    keyed_df = store(df.withColumn("tag", monotonically_increasing_id()))
    return keyed_df.join(
        number_rows(keyed_df.select("tag"), ["tag"], index_col)[0], "tag"
    ).drop("tag")


def _iter_matrices(
    batches: Iterator[pa.RecordBatch], max_components: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(ids, matrix)`` chunks of about ``max_components`` values, grouped by vector length to avoid padding."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in pc.unique(lengths).to_pylist():
            group = batch.filter(pc.equal(lengths, length))
            ids = group["vec_id"].to_numpy()
            matrix = group["vector"].flatten().to_numpy().reshape(len(group), length)
            n_chunks = min(
                math.ceil(max(matrix.size / max_components, len(group) / MAX_ROWS)),
                len(group),
            )
            yield from zip(
                np.array_split(ids, n_chunks), np.array_split(matrix, n_chunks)
            )


def _search_partition(
    batches: Iterator[pa.RecordBatch], k: int, exclude_self: bool
) -> Iterator[documents.Rows]:
    """Yield the top-k hits per query for each ``task``, whose rows are a query block followed by its shards."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, task_rows in groupby(rows, lambda row: row["task"].as_py()):
        block = next(task_rows)
        if not block["query_ids"].is_valid:
            continue
        query_ids = block["query_ids"].as_py()
        queries = np.split(block["queries"].values.to_numpy(), len(query_ids))
        hits_by_query: list[list[tuple[int, int]]] = [[] for _ in query_ids]
        for row in task_rows:
            shard = Shard(
                *(
                    row[field.name].values.to_numpy(zero_copy_only=False)
                    for field in fields(Shard)
                )
            )
            for query_id, query, top_hits in zip(query_ids, queries, hits_by_query):
                min_score = top_hits[-1][1] if len(top_hits) == k else -np.inf
                hits = shard.search(
                    query, k, query_id if exclude_self else None, min_score
                )
                top_hits += zip(hits.ids.tolist(), hits.scores.tolist())
                top_hits[:] = sorted(top_hits, key=lambda hit: (-hit[1], hit[0]))[:k]
        yield [
            (query_id, *hit)
            for query_id, top_hits in zip(query_ids, hits_by_query)
            for hit in top_hits
        ]
