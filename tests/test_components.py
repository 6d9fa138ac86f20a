"""Tests for connected components."""

from __future__ import annotations

from starcast.operators.components import clusters
from starcast.runtime import literal_table


def test_components_of_long_chain_star_and_isolated_nodes(spark):
    chain_edges = [(node, node + 1) for node in range(299)]
    star_edges = [(450, node) for node in range(300, 500)]
    edges_df = literal_table(
        spark,
        [*chain_edges, *star_edges, (501, 500), (500, 501), (502, 502)],
        "x long, y long",
    )
    expected = [(node, 0, 300) for node in range(300)] + [
        (node, 300, 200) for node in range(300, 500)
    ]
    expected += [(500, 500, 2), (501, 500, 2), (502, 502, 1), (503, 503, 1)]
    assert sorted(clusters(spark.range(504), edges_df).collect()) == expected


def test_graph_without_edges_has_singleton_components(spark):
    edges_df = literal_table(spark, [], "x long, y long")
    assert sorted(clusters(spark.range(2), edges_df).collect()) == [
        (0, 0, 1),
        (1, 1, 1),
    ]
