"""Exact set similarity join that finds edges between components of shingle sets without materializing all pairs.

Only shingles that occur in multiple components can connect them, so sets with too few of these are pruned up front.
This removes texts that only share boilerplate. Two similar sets must also share one of their rarest such shingles
(prefix filtering; Xiao, Wang, Lin and Yu, WWW 2008), so the remaining sets are grouped by those. Within each candidate
group, sets outside the largest component are compared with all sets in tiles of bounded size, and each tile emits only
a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, max_by

from starcast.llm import documents
from starcast.llm.minhash import MinHashSettings
from starcast.llm.staging import Store, with_optimizer_barrier
from starcast.runtime import materialize

# Approximate number of shingles on each side of a tile.
TILE_SHINGLES = 65_536


class _Member(NamedTuple):
    tile: list[int]
    is_probe: bool
    component: int
    size: int
    shared: np.ndarray


def links_between_components(
    texts_df: DataFrame,
    resemblance: MinHashSettings,
    store_temp: Store,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return enough edges between components to connect every pair of similar ``(node, component, text)`` rows."""
    sets_df = store_temp(_candidate_sets(texts_df, resemblance, store_temp))
    members_df = materialize(_candidate_groups(sets_df, resemblance))
    weights_df = members_df.groupBy("gathering", "component").agg(
        F.sum("n_shared").alias("weight")
    )
    layouts_df = weights_df.groupBy("gathering").agg(
        max_by("component", "weight").alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("n_rows"),
        ceil(F.sum("weight") / tile_shingles).alias("n_columns"),
    )
    joined_df = members_df.join(
        with_optimizer_barrier(layouts_df.filter("n_rows > 0")), "gathering"
    )
    row_tiles_sql = "transform(sequence(0, n_columns - 1), j -> array(gathering, pmod(xxhash64(node), n_rows), j))"
    column_tiles_sql = "transform(sequence(0, n_rows - 1), i -> array(gathering, i, pmod(xxhash64(node), n_columns)))"
    probes_df = joined_df.filter("component != largest").selectExpr(
        "node", f"explode({row_tiles_sql}) AS tile", "true AS is_probe"
    )
    targets_df = joined_df.selectExpr(
        "node", f"explode({column_tiles_sql}) AS tile", "false AS is_probe"
    )
    tiles_df = (
        probes_df.union(targets_df).join(sets_df, "node").select(*_Member._fields)
    )
    compare = partial(_compare_tiles, resemblance=resemblance)
    partitioned_df = tiles_df.repartition("tile").sortWithinPartitions("tile")
    return documents.map_batches(partitioned_df, compare, "x long, y long")


def _candidate_sets(
    texts_df: DataFrame, resemblance: MinHashSettings, store_temp: Store
) -> DataFrame:
    """Return ``(node, component, size, shared)``, where ``shared`` lists cross-component shingles, rarest first."""
    hashed_df = documents.annotate(
        documents.repartition_if_small(store_temp(texts_df)),
        lambda batch: [
            (resemblance.shingle_hashes(text).view(np.int64),) for text in batch
        ],
        "shingles array<long>",
        col("text"),
    )
    shingles_df = hashed_df.selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    is_cross_component = F.min("component") != F.max("component")
    counts_df = shingles_df.groupBy("shingle").agg(
        count("*").alias("n"), is_cross_component.alias("mixed")
    )
    shared_df = shingles_df.join(
        with_optimizer_barrier(counts_df.filter("mixed").drop("mixed")), "shingle"
    )
    sets_df = shared_df.groupBy("node", "component", "size").agg(
        expr("sort_array(collect_list(struct(n, shingle))).shingle AS shared")
    )
    return sets_df.filter(
        100 * F.size("shared").cast("long") >= resemblance.percent * col("size")
    )


def _candidate_groups(sets_df: DataFrame, resemblance: MinHashSettings) -> DataFrame:
    """Return ``(gathering, node, component, n_shared)`` so that similar sets from different components share a group.

    A shingle's group id (``gathering``) is its smallest node id, so the shingles of one passage form a single group.
    """
    prefix_sql = f"slice(shared, 1, int(size(shared) - ({resemblance.percent} * size + 99) div 100 + 1))"
    prefixes_df = sets_df.selectExpr(
        "node",
        "component",
        "size",
        "bigint(size(shared)) AS n_shared",
        f"posexplode({prefix_sql}) AS (skipped, shingle)",
    )
    groups_df = prefixes_df.groupBy("shingle").agg(
        F.min("node").alias("gathering"), F.min("size").alias("smallest")
    )
    can_meet_threshold = resemblance.links(
        col("n_shared") - col("skipped"), col("size"), col("smallest")
    )
    joined_df = prefixes_df.join(with_optimizer_barrier(groups_df), "shingle").filter(
        can_meet_threshold
    )
    return joined_df.select("gathering", "node", "component", "n_shared").distinct()


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], resemblance: MinHashSettings
) -> Iterator[documents.Rows]:
    members = (
        _Member(*row, shared)
        for batch in batches
        for row, shared in zip(
            documents.tuples(batch.drop_columns("shared")),
            batch["shared"].to_numpy(False),
        )
    )
    for _, tile in groupby(members, lambda member: member.tile):
        if edges := list(_spanning_links(list(tile), resemblance)):
            yield edges


def _spanning_links(
    tile: list[_Member], resemblance: MinHashSettings
) -> Iterator[tuple[int, int]]:
    probes = [member for member in tile if member.is_probe]
    targets = [member for member in tile if not member.is_probe]
    if not probes or not targets:
        return
    members = targets + probes
    n_targets = len(targets)
    shingles, shingle_ids = np.unique(
        np.concatenate([member.shared for member in members]), return_inverse=True
    )
    offsets = np.cumsum([0, *(len(member.shared) for member in members)])
    components, sizes = np.array(
        [(member.component, member.size) for member in members]
    ).T
    for probe in range(n_targets, len(members)):
        probe_mask = np.zeros(len(shingles), np.int32)
        probe_mask[shingle_ids[offsets[probe] : offsets[probe + 1]]] = 1
        overlaps = np.add.reduceat(
            probe_mask[shingle_ids[: offsets[n_targets]]], offsets[:n_targets]
        )
        probe_component = int(components[probe])
        matched_components = components[:n_targets][
            resemblance.links(overlaps, sizes[probe], sizes[:n_targets])
        ]
        if to_merge := set(matched_components.tolist()) - {probe_component}:
            components[np.isin(components, list(to_merge))] = probe_component
            yield from ((probe_component, other) for other in to_merge)
