"""Test graph algorithms against reference implementations on sample data and edge cases."""

import random
from itertools import combinations, pairwise
from unittest.mock import Mock

import pytest

from knotwork import Graph
from knotwork.algorithms import components, cores, ownership, paths
from knotwork.algorithms.communities import find_communities
from knotwork.algorithms.loops import breadth_first
from tests import brute_force
from tests.support import (
    EDGES_SCHEMA,
    NODES_SCHEMA,
    make_dataframe,
    make_graph,
    rows,
    make_simple_graph,
)


def random_ids(count: int, seed: int = 1) -> list[int]:
    return random.Random(seed).sample(range(-(2**40), 2**40), count)


def cycle_edges(ids: list[int]) -> list[tuple]:
    return list(pairwise([*ids, ids[0]]))


def test_connected_components_on_long_chain_and_star(spark):
    chain = random_ids(400)
    star = random_ids(100, seed=2)
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star[1:]), (5, 5)]
    expected = [
        (node, min(group), len(group)) for group in (chain, star, [5]) for node in group
    ]
    assert rows(
        components.connected_components(make_simple_graph(spark, edges))
    ) == sorted(expected)


def test_ownership_cycles_exclude_connecting_chains(spark):
    long_cycle = random_ids(14)
    figure_eight = [1, 2, 3, 4, 5]
    pair = [8, 9]
    edges = [
        *cycle_edges(long_cycle),
        *cycle_edges([1, 2, 3]),
        *cycle_edges([3, 4, 5]),
        *cycle_edges(pair),
        (7, 7),
    ]
    edges += [(long_cycle[3], 20), (20, 21), (21, 1), (21, 4), (30, 2), (5, 8), (9, 40)]
    cycles = ownership.ownership_cycles(
        make_graph(spark, edges, "shareholder_of").edges
    )
    external_owner_counts = [(long_cycle, 0), (figure_eight, 2), (pair, 1)]
    assert rows(cycles) == sorted(
        (n, min(c), len(c), count) for c, count in external_owner_counts for n in c
    )


def test_ultimate_owners_traverse_cycles_and_are_null_for_closed_cycles(spark):
    edges = [
        (1, 2),
        (2, 3),
        (3, 2),
        (3, 4),
        (1, 4),
        (1, 2),
        *cycle_edges([7, 8]),
        (9, 9),
    ]
    owners = ownership.ultimate_owners(make_graph(spark, edges, "shareholder_of").edges)
    assert rows(owners) == [
        (2, 1, 1),
        (3, 1, 2),
        (4, 1, 1),
        (7, None, None),
        (8, None, None),
    ]


def test_ultimate_owners_traverse_deep_chain_with_back_edge(spark):
    chain = make_graph(spark, [*pairwise(range(19)), (18, 1)], "shareholder_of")
    assert rows(ownership.ultimate_owners(chain.edges)) == [
        (n, 0, n) for n in range(1, 19)
    ]


def test_ownership_depth_is_longest_path_with_cycles_collapsed(spark):
    edges = [
        *pairwise(range(21)),
        (0, 20),
        (1, 30),
        *cycle_edges([30, 31, 32]),
        (32, 33),
        *cycle_edges([40, 41]),
    ]
    depths = ownership.ownership_depths(
        make_graph(spark, edges, "shareholder_of").edges
    )
    expected_cycle_rows = [
        (30, 2, 3),
        (31, 2, 3),
        (32, 2, 3),
        (33, 3, 0),
        (40, 0, 2),
        (41, 0, 2),
    ]
    assert rows(depths) == [*((n, n, 0) for n in range(1, 21)), *expected_cycle_rows]


def test_core_numbers_converge_quickly_on_long_chains_with_random_ids(
    spark, monkeypatch
):
    tail, attached_cycle, isolated_cycle, bridge = (
        random_ids(150, seed) for seed in range(4)
    )
    edges = [
        *pairwise([1, *tail]),
        *cycle_edges([1, *attached_cycle]),
        *cycle_edges(isolated_cycle),
        *pairwise([1, *bridge, 2]),
    ]
    edges += combinations(range(2, 6), 2)
    monkeypatch.setattr(cores, "restaged", restaged_spy := Mock(wraps=cores.restaged))
    result = cores.core_numbers(make_simple_graph(spark, edges), block_size=8)
    assert dict(result.collect()) == brute_force.core_numbers(
        brute_force.build_adjacency(edges)
    )
    assert restaged_spy.call_count <= 4


def test_core_numbers_across_many_small_blocks(spark):
    rng, ids = random.Random(3), list(range(200))
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(60)]
    edges += [
        *combinations(ids[10:60:7], 2),
        *pairwise(ids[100:]),
        *((999, n) for n in ids[:140]),
    ]
    result = cores.core_numbers(make_simple_graph(spark, edges), block_size=64)
    assert dict(result.collect()) == brute_force.core_numbers(
        brute_force.build_adjacency(edges)
    )


def test_shortest_paths_search_only_the_component_containing_the_pair(
    spark, monkeypatch
):
    def breadth_first_spy(*args, **kwargs):
        levels = breadth_first(*args, **kwargs)
        visited.append({row.id for level in levels for row in level.collect()})
        return levels

    visited = []
    monkeypatch.setattr(paths, "breadth_first", breadth_first_spy)
    graph = make_simple_graph(
        spark, [*pairwise(range(9)), *combinations(range(100, 120), 2)]
    )
    result = paths.shortest_paths(
        graph, make_dataframe(spark, [(1, 5)], "from_id long, to_id long")
    )
    assert rows(result) == [(1, 5, 4, [1, 2, 3, 4, 5])]
    assert visited == [set(range(9)), {1, 2, 3, 4, 5}]


def test_shared_hub_does_not_merge_communities(spark):
    cliques = [list(range(start, start + 6)) for start in range(0, 80, 10)]
    edges = [edge for clique in cliques for edge in combinations([*clique, 999], 2)]
    community_ids = dict(
        rows(find_communities(make_simple_graph(spark, edges)), "id", "community_id")
    )
    assert [{community_ids[node] for node in clique} for clique in cliques] == [
        {c[0]} for c in cliques
    ]
