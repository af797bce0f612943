"""Multi-hop reachability, distances and neighborhood size estimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.loops import BucketedLinks, breadth_first
from knotwork.graph import Graph
from knotwork.operators.lookup import flag_known_endpoints, node_ids
from knotwork.operators.neighbors import DIRECTIONS, Seeds, seed_table
from knotwork.operators.topology import SimpleGraph
from knotwork.plans.joins import flag_membership, union_all
from knotwork.plans.partitions import run_concurrently, small_tasks
from knotwork.plans.staging import discard, staged, union_staged

# Maximum hubs with shared sketches, one per bit of a bigint. Other sketches propagate along edges.
_MAX_SHARED_HUBS = 63

# How many of the largest shared hubs to check when testing whether a sketch is redundant.
_MAX_COVERING_HUBS = 3


def reach(
    graph: Graph, seeds: Seeds, depth: int = 1, direction: str = "both"
) -> DataFrame:
    """Find the nodes within `depth` hops of each seed.

    Returns `seed_id`, `direction`, `node_id` and the minimum `hop`. A seed DataFrame may supply
    its own `depth` and `direction` columns. Every node after the seed must exist in the nodes
    table. The seed itself is included only if it has a self-loop.
    """
    requests = staged(
        seed_table(graph, seeds, direction=direction, depth=depth)
        .filter(F.col("direction").isin(*DIRECTIONS) & (F.col("depth") >= 1))
        .groupBy("seed_id", "direction")
        .agg(F.max("depth").alias("depth"))
    )
    known_ids = node_ids(graph.nodes)
    edges = graph.edges.select("source_id", "target_id")
    # A single-seed search touches few edges, so scan for them and validate only the ids reached.
    is_single_seed = isinstance(seeds, int | str)
    if is_single_seed:
        edges = edges.withColumns(
            dict.fromkeys(["_source_known", "_target_known"], F.lit(True))
        )
    else:
        edges = staged(flag_known_endpoints(edges.distinct(), known_ids))
    forward = edges.filter("_target_known").selectExpr(
        "source_id AS id", "target_id AS neighbor_id"
    )
    backward = edges.filter("_source_known").selectExpr(
        "target_id AS id", "source_id AS neighbor_id"
    )
    links = {"out": forward, "in": backward, "both": forward.union(backward)}

    def traverse(search_direction: str) -> DataFrame:
        direction_requests = requests.filter(F.col("direction") == search_direction)
        start = direction_requests.selectExpr("seed_id", "seed_id AS id", "depth")
        aggs = [F.max("depth").alias("depth")]
        allowed_ids = known_ids if is_single_seed else None
        levels = breadth_first(
            start,
            links[search_direction],
            ["seed_id"],
            aggs,
            go_on="hop < depth",
            within=allowed_ids,
        )
        self_loops = links[search_direction].filter("id = neighbor_id")
        if is_single_seed:
            self_loops = self_loops.join(known_ids, "id", "left_semi")
        self_loop_seeds = start.join(self_loops, "id", "left_semi").withColumn(
            "hop", F.lit(1)
        )
        reached = union_staged(levels).filter("hop > 0").unionByName(self_loop_seeds)
        return reached.selectExpr(
            "seed_id", f"'{search_direction}' AS direction", "id AS node_id", "hop"
        )

    requested_directions = requests.agg(F.collect_set("direction")).first()[0]
    return union_all(
        run_concurrently(graph.spark, traverse, requested_directions or ["both"])
    )


def reach_avoiding_hubs(
    simple_graph: SimpleGraph, seeds: DataFrame, hub_degree: int = 25
) -> DataFrame:
    """Run a BFS for each (`seed_id`, `depth`), including hubs but never traversing through them.

    A hub has more than `hub_degree` neighbors, so sharing one implies no relation to the seed.
    Returns `seed_id`, `node_id`, `hop` and `is_hub`.
    """
    hubs = simple_graph.degrees.filter(F.col("degree") > hub_degree).select("id")
    links = staged(flag_membership(simple_graph.adjacency, hubs, to_hub="neighbor_id"))
    start = (
        seeds.groupBy("seed_id")
        .agg(F.max("depth").alias("depth"))
        .selectExpr("*", "seed_id AS id", "false AS is_hub")
    )
    aggs = [F.max("depth").alias("depth"), F.max("to_hub").alias("is_hub")]
    levels = breadth_first(
        start, links, ["seed_id"], aggs, go_on="hop < depth AND NOT is_hub"
    )
    reached = union_staged(levels).filter("hop > 0")
    return reached.selectExpr("seed_id", "id AS node_id", "hop", "is_hub")


def distance_to_nearest(simple_graph: SimpleGraph, targets: DataFrame) -> DataFrame:
    """Return each id's distance in `hops` to its nearest target, `nearest_id`.

    `targets` must be distinct, and ties go to the smallest id. A single multi-source BFS
    traverses each edge once, regardless of the number of targets.
    """
    start = targets.selectExpr("id", "id AS nearest_id")
    aggs = [F.min("nearest_id").alias("nearest_id")]
    levels = breadth_first(start, simple_graph.adjacency, [], aggs, symmetric=True)
    reached = union_staged(levels).selectExpr("id", "hop AS hops", "nearest_id")
    return simple_graph.ids.join(reached, "id", "left")


def estimate_reach_sizes(
    simple_graph: SimpleGraph, max_hops: int = 3, precision: int = 10
) -> DataFrame:
    """Estimate each node's neighborhood sizes, from `within_1` (exact) to `within_<max_hops>`.

    Each node sends its neighbors a HyperLogLog sketch of its ball: the nodes within k hops,
    including itself (Boldi et al., HyperANF, 2011). Sketches use at most 2 ** `precision` bytes,
    giving a standard error of 3% by default.

    A hub would make every nearby sketch dense. The largest hubs' sketches are therefore shared
    with all tasks, and each node sends only a bitmask of nearby hubs (`near`) and a residual
    sketch (`rest`). The last hop skips residuals covered by a hub sketch that the receiver
    already has. In both cases, the estimate still uses the sketch of the full ball.
    """
    closed_adjacency = simple_graph.adjacency.union(
        simple_graph.ids.selectExpr("id", "id")
    )
    with small_tasks(simple_graph.ids.sparkSession):
        hubs = simple_graph.hubs(2**precision, _MAX_SHARED_HUBS)
        map_entries = (
            F.lit(value) for bit, hub in enumerate(hubs) for value in (hub, 2**bit)
        )
        hub_bit = (
            F.try_element_at(F.create_map(*map_entries), "neighbor_id")
            if hubs
            else F.lit(None)
        )
        first_hop_aggs = [
            F.count("*").alias("within_1"),
            F.bit_or(F.coalesce(hub_bit, F.expr("0L"))).alias("near_1"),
            F.hll_sketch_agg("neighbor_id", precision).alias("rest"),
        ]
        links = BucketedLinks.of(closed_adjacency, hubs)
        parts = (
            part.groupBy("id").agg(*first_hop_aggs)
            for part in (links.ordinary, links.of_hubs)
        )
        balls, hub_sketches_by_hop = links.beside(*parts), []
        for hops in range(2, max_hops + 1):
            hub_balls = balls.filter(F.col("id").isin(hubs)).select(
                "id", _merge_ball_sketches(hub_sketches_by_hop)
            )
            sketches = dict(hub_balls.collect())
            hub_sketches_by_hop.append([sketches[hub] for hub in hubs])
            expanded = _expand_balls(
                links, balls, hub_sketches_by_hop, is_last=hops == max_hops
            )
            size = F.greatest(
                F.hll_sketch_estimate(_merge_ball_sketches(hub_sketches_by_hop)),
                f"within_{hops - 1}",
            )
            expanded, previous_balls = (
                expanded.withColumn(f"within_{hops}", size),
                balls,
            )
            balls = links.beside(
                expanded.drop("rest") if hops == max_hops else expanded
            )
            discard(previous_balls)
    links.discard()
    return balls.select(
        "id", *(name for name in balls.columns if name.startswith("within_"))
    )


def _merge_ball_sketches(hub_sketches_by_hop: list[list[bytes]]) -> Column:
    """Union a node's residual sketch (`rest`) with the sketches of its nearby hubs."""
    hub_sketches = [
        F.when(F.col(f"near_{distance}").bitwiseAND(2**bit) != 0, F.lit(sketch))
        for distance, sketches in enumerate(reversed(hub_sketches_by_hop), start=1)
        for bit, sketch in enumerate(sketches)
    ]
    non_null_sketches = F.array_compact(F.array("rest", *hub_sketches))
    null_sketch = F.lit(None).cast("binary")
    return F.aggregate(
        non_null_sketches,
        null_sketch,
        lambda acc, x: F.coalesce(F.hll_union(acc, x, True), x),
    )


def _expand_balls(
    links: BucketedLinks,
    balls: DataFrame,
    hub_sketches_by_hop: list[list[bytes]],
    is_last: bool,
) -> DataFrame:
    """Expand `balls` by one hop, merging residual sketches and, unless `is_last`, hub bitmasks."""
    residual = F.when(~F.col("id").isin(links.hubs), F.col("rest")).alias("rest")
    node_states = balls.select(
        "id", F.col(f"near_{len(hub_sketches_by_hop)}").alias("near"), residual
    )
    aggs = [F.when(F.count("rest") > 0, F.hll_union_agg("rest")).alias("rest")]
    if is_last:
        messages = _select_residual_sketches(links, node_states, hub_sketches_by_hop[0])
    else:
        messages = links.joined_to(node_states).selectExpr(
            "neighbor_id AS id", "near", "rest"
        )
        aggs.append(F.bit_or("near").alias(f"near_{len(hub_sketches_by_hop) + 1}"))
    return balls.drop("rest").join(messages.groupBy("id").agg(*aggs), "id", "left")


def _select_residual_sketches(
    links: BucketedLinks, node_states: DataFrame, hub_sketches: list[bytes]
) -> DataFrame:
    """Pair each `id` with its neighbors' residual sketches, omitting any its nearby hubs cover."""
    coverage_mask = F.expr("0L")
    for bit, sketch in enumerate(map(F.lit, hub_sketches[:_MAX_COVERING_HUBS])):
        # After a union of two dense sketches, the estimate rises if and only if a register does.
        hub_sketch = F.hll_union(sketch, sketch)
        is_covered = F.hll_sketch_estimate(
            F.hll_union(hub_sketch, "rest")
        ) == F.hll_sketch_estimate(hub_sketch)
        coverage_mask += F.when(is_covered, 2**bit).otherwise(0)
    senders = node_states.filter("rest IS NOT NULL").select(
        "id", "rest", coverage_mask.alias("covers")
    )
    non_hub_links = links.joined_to(node_states.drop("rest")).filter(
        ~F.col("neighbor_id").isin(links.hubs)
    )
    requests = non_hub_links.selectExpr("neighbor_id AS id", "id AS receiver", "near")
    return (
        senders.join(requests, "id")
        .filter("near & covers = 0")
        .selectExpr("receiver AS id", "rest")
    )
