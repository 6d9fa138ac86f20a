"""Connected components for graphs with integer node ids and mostly small components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.llm import documents
from starcast.operators.components import connected_components
from starcast.runtime import materialize_counted

LINKS_PER_TASK = 500_000


def find_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for each node in a two-column edge list. The component id is an arbitrary member.

    Each task first contracts a bounded partition of the edges into stars using union-find. Distributed contraction
    then merges the stars across partitions, and is skipped if there is only one partition.
    """
    edges, n_edges = materialize_counted(edges.toDF("x", "y"))
    n_partitions = max(math.ceil(n_edges / edges_per_task), 1)
    stars = documents.map_batches(
        edges.repartition(n_partitions), _contract_to_stars, "node long, component long"
    )
    return stars if n_partitions == 1 else connected_components(stars)


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[documents.Rows]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node], node = parents[parent], parents[parent]
        return node

    for batch in batches:
        for src, dst in documents.tuples(batch):
            parents[find_root(src)] = find_root(dst)
    yield [(node, find_root(node)) for node in parents]
