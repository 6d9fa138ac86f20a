"""Connected components of a graph, by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to the node with the smallest hash among itself and its neighbours. On average this
shrinks every component by a constant factor regardless of topology, so even a long chain needs only a logarithmic
number of iterations, each over fewer edges. High-degree nodes cause no skew because the minimum is partially
aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from starcast.runtime import (
    broadcast_if_small,
    materialize,
    materialize_lookup,
    materialize_via_parquet,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the two-column ``edges``. Each component is labelled by an arbitrary member."""
    edges, n_edges = materialize_via_parquet(edges.toDF("x", "y").filter("x != y"))
    if n_edges == 0:
        return edges.toDF("node", "component")
    mappings = []
    while n_edges:
        mapping = materialize(_choose_representatives(edges, seed=len(mappings)))
        mappings.append((mapping, 2 * n_edges))
        edges, n_edges = materialize_via_parquet(
            _contract(edges, broadcast_if_small(mapping, 2 * n_edges))
        )

    components, max_rows = mappings.pop()
    for mapping, max_mapping_rows in reversed(mappings):
        final_labels = broadcast_if_small(
            components.toDF("component", "final"), max_rows
        )
        joined = mapping.join(final_labels, "component", "left")
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
        max_rows = max_mapping_rows
    return components


def clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id`` (the smallest node in the cluster) and ``cluster_size`` to the single-column ``nodes``."""
    (key,) = nodes.columns
    components = connected_components(edges).toDF(key, "component")
    members = materialize(
        nodes.join(components, key, "left").withColumn(
            "component", coalesce("component", key)
        )
    )
    summary = members.groupBy("component").agg(
        F.min(key).alias("cluster_id"), expr("count(*) AS cluster_size")
    )
    return members.join(materialize_lookup(summary), "component").drop("component")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = f"if(xxhash64({seed}, x) < xxhash64({seed}, y), x, y)"
    candidates = edges.selectExpr(
        "explode(array(x, y)) AS node", f"{min_hash_node} AS offer"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(offer, xxhash64({seed}, offer)) AS component")
    )


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = (
        edges.join(mapping.toDF("x", "new_x"), "x")
        .join(mapping.toDF("y", "new_y"), "y")
        .filter("new_x != new_y")
    )
    return remapped.selectExpr(
        "least(new_x, new_y) AS x", "greatest(new_x, new_y) AS y"
    ).distinct()
