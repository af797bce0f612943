"""Shortest paths between given node pairs, routing through hubs without expanding them."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.loops import LINKS_PER_BUCKET, BucketedLinks, breadth_first
from knotwork.operators.topology import SimpleGraph, pair_endpoint_ids
from knotwork.plans.joins import filter_by_ids, skew_join
from knotwork.plans.partitions import small_tasks
from knotwork.plans.staging import discard, staged, union_staged

# Maximum number of hubs whose edges are stored outside the buckets to avoid bucket skew.
_MAX_HUBS = 1000


def shortest_paths(
    simple_graph: SimpleGraph, pairs: DataFrame, max_hops: int = 4
) -> DataFrame:
    """Add `hops` and `path` (the ids on one shortest path) to each (`from_id`, `to_id`) row.

    Both are null if an endpoint is unknown or there is no path of at most `max_hops` edges.

    Searching from the endpoints would expand a hub once for every nearby pair. Instead, each
    path is split at its highest-degree node (`summit`). Every node searches only through nodes
    of lower degree, so a hub is expanded only by the few nodes that outrank it. Endpoints are
    then joined on the `summit` nodes that reached both. This is the ordering used by pruned
    landmark labeling (Akiba et al., 2013), and it is exact. The search is limited to nodes close
    enough to both a source and a target.
    """
    pair_cols = ["from_id", "to_id"]
    valid_pairs = staged(
        filter_by_ids(pairs.select(*pair_cols).distinct(), simple_graph.ids, *pair_cols)
    )
    with small_tasks(pairs.sparkSession):
        upward_paths = _find_upward_paths(simple_graph, valid_pairs, max_hops)

    source_paths = upward_paths.selectExpr("id AS from_id", "summit", "path AS ascent")
    target_paths = upward_paths.selectExpr(
        "id AS to_id", "summit", "reverse(path) AS descent"
    )
    best_paths = (
        skew_join(
            skew_join(valid_pairs, source_paths, "from_id"),
            target_paths,
            ["to_id", "summit"],
        )
        .selectExpr(
            *pair_cols, "concat(ascent, slice(descent, 2, size(descent))) AS path"
        )
        .filter(F.size("path") <= max_hops + 1)
        .groupBy(*pair_cols)
        .agg(F.expr("min(struct(size(path) - 1 AS hops, path)) AS best"))
    )
    return skew_join(pairs, best_paths, pair_cols, "left").select(
        *pairs.columns, "best.hops", "best.path"
    )


def _find_candidate_nodes(
    links: BucketedLinks, pairs: DataFrame, max_hops: int
) -> DataFrame:
    """Return each `id` that can lie on a path from any source to any target.

    `gap` is the distance to the nearest endpoint. One multi-source BFS covers all sources and
    another covers all targets, so no node is expanded more than twice.
    """
    start = pairs.selectExpr(
        "stack(2, true, from_id, false, to_id) AS (forward, id)"
    ).distinct()
    expand_condition = f"hop < {max_hops - 1:d}"
    levels = breadth_first(
        start, links, ["forward"], go_on=expand_condition, symmetric=True
    )
    # If a search did not reach a node, use `max_hops` as a lower bound on that distance.
    min_path_length = F.expr(f"sum(hop) + (2 - count(1)) * {max_hops:d} AS shortest")
    nodes = (
        union_staged(levels)
        .groupBy("id")
        .agg(F.min("hop").alias("gap"), min_path_length)
    )
    candidates = links.beside(
        nodes.filter(F.col("shortest") <= max_hops).drop("shortest")
    )
    discard(*levels)
    return candidates


def _build_candidate_subgraph(
    simple_graph: SimpleGraph, pairs: DataFrame, max_hops: int
) -> tuple[DataFrame, BucketedLinks]:
    """Return the candidate nodes, with `gap` and subgraph `degree`, and their incoming edges."""
    all_links = BucketedLinks.of(
        simple_graph.adjacency, simple_graph.hubs(LINKS_PER_BUCKET // 4, _MAX_HUBS)
    )
    candidates = _find_candidate_nodes(all_links, pairs, max_hops)
    # Adjacency is symmetric, so reversing a node's outgoing edges gives its incoming edges.
    degrees = (
        all_links.joined_to(candidates)
        .groupBy(F.col("neighbor_id").alias("id"))
        .count()
    )
    nodes = all_links.beside(candidates.join(degrees.toDF("id", "degree"), "id"))
    incoming_links = all_links.joined_to(nodes).selectExpr(
        "neighbor_id AS id",
        "id AS neighbor_id",
        "degree AS neighbor_degree",
        "gap AS neighbor_gap",
    )
    links = BucketedLinks.of(incoming_links, all_links.hubs, all_links.n_buckets)
    all_links.discard()
    discard(candidates)
    return nodes, links


def _find_upward_paths(
    simple_graph: SimpleGraph, pairs: DataFrame, max_hops: int
) -> DataFrame:
    """Find a shortest `path` from each endpoint `id` to each `summit`, the path's top-degree node."""
    endpoint_ids, (nodes, links) = pair_endpoint_ids(pairs), _build_candidate_subgraph(
        simple_graph, pairs, max_hops
    )
    # Store predecessors in scalar columns, which aggregate faster than an array.
    predecessor_cols = [f"back_{step}" for step in range(1, max_hops + 1)]
    start = nodes.selectExpr(
        "id AS summit",
        "degree AS height",
        f"{max_hops:d} - gap AS budget",
        "id",
        *(f"bigint(NULL) AS {name}" for name in predecessor_cols),
    )
    levels = breadth_first(
        start,
        links,
        ["summit", "height", "budget"],
        [
            F.expr(f"min_by({previous}, id) AS {name}")
            for previous, name in pairwise(["id", *predecessor_cols])
        ],
        go_on="hop < budget",
        follow="hop + neighbor_gap < budget "
        "AND (neighbor_degree < height OR (neighbor_degree = height AND neighbor_id < summit))",
    )
    endpoint_paths = filter_by_ids(
        union_staged(levels).filter("hop > 0"), endpoint_ids, "id"
    ).selectExpr(
        "id",
        "summit",
        f"array_compact(array({', '.join(['id', *predecessor_cols])})) AS path",
    )
    upward_paths = staged(
        endpoint_paths.union(endpoint_ids.selectExpr("id", "id", "array(id)"))
    )
    links.discard()
    discard(nodes, *levels)
    return upward_paths
