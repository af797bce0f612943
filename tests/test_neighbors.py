"""Tests for neighbor expansion and edge counts, for single seeds and seed DataFrames."""

import random
from collections import Counter

import pytest

from knotwork import (
    EVERY_NODE,
    Graph,
    neighbor_counts,
    neighbor_edges,
    neighbor_nodes,
    neighbor_summary,
    neighborhood,
    neighbors,
    reach,
    triplets,
)
from tests.support import EDGES_SCHEMA, NODES_SCHEMA, make_dataframe, rows, values


@pytest.mark.parametrize(
    ("seed", "direction", "edge_ids", "node_ids", "counts"),
    [
        (1, "out", [1, 2, 4, 7], [1, 2, 5], {"company": 2, "person": 1}),
        ("001", "in", [3, 4], [1, 2], {"company": 1, "person": 1}),
        (1, "both", [1, 2, 3, 4, 4, 7], [1, 2, 5], {"company": 3, "person": 2}),
        (98, "out", [6], [3], {"company": 1}),
        (3, "in", [], [], {}),
        ("invalid123", "both", [], [], {}),
    ],
)
def test_single_seed_expansion(
    awkward_graph, seed, direction, edge_ids, node_ids, counts
):
    assert values(neighbor_edges(awkward_graph, seed, direction)) == edge_ids
    assert values(neighbor_nodes(awkward_graph, seed, direction)) == node_ids
    summary = neighbor_summary(awkward_graph, seed, direction)
    assert rows(summary, "total", "details") == [(sum(counts.values()), counts)]


def test_neighbor_edges_preserve_stored_direction(awkward_graph):
    edges = rows(neighbor_edges(awkward_graph, 6), "id", "type", "source", "target")
    assert edges == [(8, "owns", 2, 6), (9, "located_at", 6, 4)]


@pytest.mark.parametrize("id_type", ["int", "decimal(20,0)", "string"])
def test_seed_id_type_can_differ_from_stored_id_type(spark, awkward_graph, id_type):
    seeds = spark.sql(f"SELECT CAST('006' AS {id_type}) AS seed_id")
    assert values(neighbors(awkward_graph, seeds), "neighbor_id") == [2, 4]


def test_invalid_direction_returns_no_neighbors_and_raises_for_counts(awkward_graph):
    assert neighbors(awkward_graph, 1, "OUT").isEmpty()
    with pytest.raises(ValueError, match="Invalid direction"):
        neighbor_counts(awkward_graph, 1, "sideways")


def test_duplicate_node_fans_out_edges_and_counts_but_is_listed_once(awkward_graph):
    nodes = awkward_graph.nodes
    graph = Graph(nodes.union(nodes.filter("id = 4")), awkward_graph.edges)
    assert values(neighbor_edges(graph, 6, "out")) == [9, 9]
    assert values(neighbor_nodes(graph, 6, "out")) == [4]
    assert values(neighbor_summary(graph, 6, "out"), "total") == [2]


def test_neighborhood_is_chunked_without_splitting_records(spark, awkward_graph):
    seeds = make_dataframe(spark, [(1,), (1,), (7,)], "seed_id bigint")
    chunks = neighborhood(awkward_graph, seeds, "out", piece_size=2)
    assert rows(chunks, "seed_id", "piece", "nodes", "edges") == [
        (
            1,
            0,
            [(1, "person", "Hub", (1.5,)), (2, "company", "A_b", (None,))],
            [(1, "owns", 1, 2), (2, "directs", 1, 2), (4, "same_as", 1, 1)],
        ),
        (1, 1, [(5, None, None, (None,))], [(7, "knows", 1, 5)]),
        (7, 0, [], []),
    ]


def test_property_names_do_not_collide_with_internal_columns(spark, awkward_graph):
    schema = f"{NODES_SCHEMA}, side string, direction string, edge_type string"
    nodes = make_dataframe(spark, [(4, "Dock", "address", "a", "b", "c")], schema)
    graph = Graph(nodes, awkward_graph.edges)
    assert rows(neighbor_nodes(graph, 6), "direction", "properties") == [
        ("both", ("a", "b", "c"))
    ]


def test_reach_returns_min_hops_and_includes_seed_only_via_self_loop(
    spark, awkward_graph
):
    requests = [
        (1, "out", 2),
        (1, "out", 3),
        (6, "both", 2),
        (2, "in", 0),
        (2, "up", 3),
    ]
    seeds = make_dataframe(
        spark, requests, "seed_id bigint, direction string, depth int"
    )
    assert rows(reach(awkward_graph, seeds), "seed_id", "hop", "node_id") == [
        *[(1, 1, 1), (1, 1, 2), (1, 1, 5), (1, 2, 6), (1, 3, 4)],
        *[(6, 1, 2), (6, 1, 4), (6, 2, 1)],
    ]


def test_reach_at_depth_one_matches_neighbor_nodes(awkward_graph):
    reachable_ids = values(reach(awkward_graph, "1"), "node_id")
    assert reachable_ids == values(neighbor_nodes(awkward_graph, "1"))


def test_triplets_filter_on_source_edge_and_target(awkward_graph):
    source = {"score": "1.5"}
    edge = {"edge_type": "owns"}
    target = {"node_type": "company"}
    result = triplets(awkward_graph, source, edge, target)
    assert rows(result, "source.id", "edge.id", "target.display_name") == [
        (1, 1, "A_b")
    ]
    assert values(triplets(awkward_graph), "edge.id") == [1, 2, 3, 4, 7, 8, 9]


def test_directions_and_counts_are_consistent_on_random_multigraph(spark):
    rng = random.Random(11)
    endpoints = [None, *range(12)]
    nodes = [(rng.randrange(10), None, rng.choice(["a", "b", None])) for _ in range(14)]
    edges = [
        (n, rng.choice(endpoints), rng.choice(endpoints), "knows") for n in range(80)
    ]
    graph = Graph(
        make_dataframe(spark, nodes, NODES_SCHEMA),
        make_dataframe(spark, edges, EDGES_SCHEMA),
    )
    outgoing, incoming, both = (
        Counter(
            rows(
                neighbors(graph, EVERY_NODE, direction),
                "seed_id",
                "neighbor_type",
                "edge_id",
            )
        )
        for direction in ("out", "in", "both")
    )
    assert both == outgoing + incoming
    counts = rows(
        neighbor_counts(graph, EVERY_NODE), "seed_id", "node_type", "edge_count"
    )
    assert {row[:2]: row[2] for row in counts} == Counter(
        r[:2] for r in both.elements() if r[1]
    )
    single_seed = Counter(
        rows(neighbors(graph, 3), "seed_id", "neighbor_type", "edge_id")
    )
    assert single_seed == {row: count for row, count in both.items() if row[0] == 3}
