"""One-hop expansion and neighbor counts.

`seeds` is a single id (a number or a raw input string), a DataFrame of such ids in `seed_id`
with an optional `direction` column, or `EVERY_NODE`. The direction is 'out', 'in' or 'both'.

Only the neighbor has to exist in the nodes table. Parallel edges are counted separately, a
self-loop is traversed twice under 'both', and an edge is repeated for each node row of its
neighbor.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.columns import any_of, ascending
from knotwork.functions.ids import parse_node_ref, read_node_ref
from knotwork.graph import NODE_COLUMNS, Graph
from knotwork.operators.lookup import node_records
from knotwork.operators.shapes import edge_fields, pack_properties
from knotwork.plans.joins import filter_by_ids, skew_join
from knotwork.plans.partitions import small_tasks
from knotwork.plans.ranking import number_within
from knotwork.plans.staging import staged


class _AllSeeds(Enum):
    EVERY_NODE = "every id that is an end of an edge"


EVERY_NODE = _AllSeeds.EVERY_NODE
Seeds = int | str | None | DataFrame | _AllSeeds

# Endpoint columns to match against the seed id for each direction.
_SEED_COLUMNS_BY_DIRECTION = {
    "out": ["source_id"],
    "in": ["target_id"],
    "both": ["source_id", "target_id"],
}
DIRECTIONS = tuple(_SEED_COLUMNS_BY_DIRECTION)

_RESPONSE_KEY = ["seed_id", "direction"]

# Maximum number of a single seed's neighbor ids to push down as a filter on the nodes scan.
_MAX_PUSHDOWN_IDS = 1000


def neighbors(graph: Graph, seeds: Seeds, direction: str = "both") -> DataFrame:
    """Return one flat row per traversed edge and matching neighbor row.

    An invalid id or direction produces no rows.
    """
    steps = traverse_edges(graph, seeds, direction)
    neighbor_rows = _neighbor_nodes(graph, seeds, steps).select(*NODE_COLUMNS)
    neighbor_rows = neighbor_rows.toDF("neighbor_id", "neighbor_type", "neighbor_name")
    return skew_join(steps, neighbor_rows, "neighbor_id").select(
        *_RESPONSE_KEY,
        "side",
        "edge_id",
        "edge_type",
        "source_id",
        "target_id",
        *neighbor_rows.columns,
    )


def neighbor_edges(graph: Graph, seeds: Seeds, direction: str = "both") -> DataFrame:
    """Return the edges of `neighbors` in the response schema, keeping their stored direction."""
    return neighbors(graph, seeds, direction).select(
        *_RESPONSE_KEY, *edge_fields("edge_id")
    )


def neighbor_nodes(graph: Graph, seeds: Seeds, direction: str = "both") -> DataFrame:
    """Return each seed's neighbors in the response schema, deduplicated across edges."""
    steps = traverse_edges(graph, seeds, direction)
    neighbor_ids = steps.select(
        *_RESPONSE_KEY, F.col("neighbor_id").alias("id")
    ).distinct()
    records = _packed_records(_neighbor_nodes(graph, seeds, steps), neighbor_ids)
    return skew_join(neighbor_ids, records, "id").select(
        *_RESPONSE_KEY, *records.columns
    )


def neighborhood(
    graph: Graph, seeds: Seeds, direction: str = "both", piece_size: int = 1000
) -> DataFrame:
    """Return full responses, with arrays of neighbor `nodes` and their connecting `edges`.

    To limit row size for high-degree nodes, each response is split into chunks of `piece_size`
    neighbors, sorted by id and numbered from 0 in `piece`. A seed with no neighbors gets a
    single chunk 0 with two empty arrays.
    """

    def restore_endpoints(edge: Column) -> Column:
        source, target = _original_endpoints(
            graph.edges, edge["outgoing"], F.col("seed_id"), F.col("id")
        )
        return (
            edge.withField("source", source)
            .withField("target", target)
            .dropFields("outgoing")
        )

    # The endpoints duplicate the seed and neighbor ids, so drop them until after the joins.
    edge = F.struct(*edge_fields("edge_id"), F.expr("side = 'out' AS outgoing"))
    edges_by_neighbor = (
        neighbors(graph, seeds, direction)
        .groupBy(*_RESPONSE_KEY, F.col("neighbor_id").alias("id"))
        .agg(F.collect_list(edge.dropFields("source", "target")).alias("edges"))
    )
    chunked = number_within(
        edges_by_neighbor, _RESPONSE_KEY, ascending("id"), "rank"
    ).selectExpr(
        *_RESPONSE_KEY, f"(rank - 1) div {piece_size:d} AS piece", "id", "edges"
    )
    records = _packed_records(graph.nodes, chunked).select(
        "id", F.struct("*").alias("node")
    )
    entries = skew_join(chunked, records, "id", "left").select(
        *_RESPONSE_KEY,
        "piece",
        "node",
        F.transform("edges", restore_endpoints).alias("edges"),
    )
    first_chunks = _response_keys(graph, seeds, direction).selectExpr(
        "*", "0L AS piece"
    )
    return (
        entries.unionByName(first_chunks, allowMissingColumns=True)
        .groupBy(*_RESPONSE_KEY, "piece")
        .agg(
            F.expr(
                "array_sort(collect_list(node), (a, b) -> if(a.id < b.id, -1, 1)) AS nodes"
            ),
            F.expr("sort_array(flatten(collect_list(edges))) AS edges"),
        )
    )


def neighbor_counts(graph: Graph, seeds: Seeds, direction: str = "both") -> DataFrame:
    """Return each seed's `edge_count` per neighbor `node_type`, excluding null node types."""
    if direction not in DIRECTIONS:
        raise ValueError(
            f"Invalid direction {direction!r}: expected one of {DIRECTIONS}"
        )
    steps = traverse_edges(graph, seeds, direction)
    return (
        skew_join(
            steps, neighbor_types(_neighbor_nodes(graph, seeds, steps)), "neighbor_id"
        )
        .groupBy(*_RESPONSE_KEY, "node_type")
        .agg(F.sum("copies").alias("edge_count"))
    )


def neighbor_summary(graph: Graph, seeds: Seeds, direction: str = "both") -> DataFrame:
    """Aggregate `neighbor_counts` to one row per seed, with a `total` and a `details` map.

    A seed with no neighbors or an invalid id gets a total of 0 and an empty map.
    """
    counts = neighbor_counts(graph, seeds, direction)
    entries_sql = (
        "collect_list(struct(node_type, edge_count)) FILTER (WHERE edge_count > 0)"
    )
    return (
        counts.unionByName(
            _response_keys(graph, seeds, direction), allowMissingColumns=True
        )
        .groupBy(*_RESPONSE_KEY)
        .agg(
            F.expr("coalesce(sum(edge_count), 0) AS total"),
            F.expr(f"map_from_entries(sort_array({entries_sql})) AS details"),
        )
    )


def degree_by_type(graph: Graph) -> DataFrame:
    """Return the `neighbor_counts` of every id, with one count column per direction."""
    steps = incidences(graph.edges).filter("seed_id IS NOT NULL")
    counts = (
        skew_join(steps, neighbor_types(graph.nodes), "neighbor_id", "left")
        .groupBy("seed_id", "node_type")
        .agg(
            F.expr("sum(if(side = 'out', copies, 0)) AS out_count"),
            F.expr("sum(if(side = 'in', copies, 0)) AS in_count"),
            F.expr("sum(copies) AS both_count"),
        )
        .filter("both_count > 0")
    )
    with small_tasks(graph.spark):
        return staged(counts)


def incidences(edges: DataFrame, *properties: str) -> DataFrame:
    """Explode each edge into a (`seed_id`, `side`, `neighbor_id`) row per endpoint in one scan."""
    return edges.selectExpr(
        "id AS edge_id",
        "edge_type",
        "source_id",
        "target_id",
        *properties,
        "explode(array('out', 'in')) AS side",
    ).selectExpr(
        "*",
        "if(side = 'out', source_id, target_id) AS seed_id",
        "if(side = 'out', target_id, source_id) AS neighbor_id",
    )


def traverse_edges(graph: Graph, seeds: Seeds, direction: str = "both") -> DataFrame:
    """Return the `incidences` that match the seeds, tagged with the requested `direction`."""
    edges = graph.edges
    if isinstance(seeds, DataFrame):
        # Every edge is shuffled once per endpoint, so drop the redundant id columns first.
        compact_incidences = incidences(edges).selectExpr(
            "edge_id", "seed_id", "neighbor_id", "side = 'out' AS outgoing", "edge_type"
        )
        source, target = _original_endpoints(
            edges, *map(F.col, ("outgoing", "seed_id", "neighbor_id"))
        )
        steps = skew_join(
            compact_incidences, _response_keys(graph, seeds, direction), "seed_id"
        ).select(
            "edge_id",
            "edge_type",
            source.alias("source_id"),
            target.alias("target_id"),
            F.expr("if(outgoing, 'out', 'in') AS side"),
            "seed_id",
            "neighbor_id",
            "direction",
        )
        return steps.filter("direction IN (side, 'both')")
    is_seed = F.col("seed_id").isNotNull()
    if seeds is not EVERY_NODE:
        seed = F.lit(read_node_ref(seeds))
        is_seed = F.col("seed_id") == seed
        edges = edges.filter(
            any_of(
                F.col(name) == seed
                for name in _SEED_COLUMNS_BY_DIRECTION.get(direction, [])
            )
        )
    steps = incidences(edges).withColumn("direction", F.lit(direction))
    return steps.filter(is_seed & F.expr("direction IN (side, 'both')"))


def seed_table(graph: Graph, seeds: Seeds, **defaults: str | int) -> DataFrame:
    """Normalize `seeds` to a DataFrame of `seed_id` and the `defaults` columns, added if absent."""
    if seeds is EVERY_NODE:
        seeds = incidences(graph.edges).filter("seed_id IS NOT NULL")
    elif not isinstance(seeds, DataFrame):
        seed = F.lit(read_node_ref(seeds)).cast("bigint")
        seeds = graph.spark.range(1).select(seed.alias("seed_id"))
    elif dict(seeds.dtypes)["seed_id"] == "string":
        seeds = seeds.withColumn("seed_id", parse_node_ref(F.col("seed_id")))
    missing_columns = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in seeds.columns
    }
    return seeds.withColumns(missing_columns).select("seed_id", *defaults)


def neighbor_types(nodes: DataFrame) -> DataFrame:
    """Count rows per `neighbor_id` and non-null `node_type` as `copies`, to weight edge counts."""
    return (
        nodes.filter("node_type IS NOT NULL")
        .groupBy(F.col("id").alias("neighbor_id"), "node_type")
        .agg(F.count("*").alias("copies"))
    )


def _original_endpoints(
    edges: DataFrame, is_outgoing: Column, seed: Column, neighbor: Column
) -> tuple[Column, Column]:
    """Return the source and target of a traversed edge, cast to their types in `edges`."""
    return (
        F.when(is_outgoing, seed)
        .otherwise(neighbor)
        .cast(edges.schema["source_id"].dataType),
        F.when(is_outgoing, neighbor)
        .otherwise(seed)
        .cast(edges.schema["target_id"].dataType),
    )


def _neighbor_nodes(graph: Graph, seeds: Seeds, steps: DataFrame) -> DataFrame:
    """Return the nodes to join to `steps`.

    For a single low-degree seed, push its neighbor ids down to the scan to prune row groups.
    """
    if isinstance(seeds, DataFrame) or seeds is EVERY_NODE:
        return graph.nodes
    neighbor_rows = steps.select("neighbor_id").dropna().take(_MAX_PUSHDOWN_IDS + 1)
    if len(neighbor_rows) > _MAX_PUSHDOWN_IDS:
        return graph.nodes
    return graph.nodes.filter(
        F.col("id").isin({row.neighbor_id for row in neighbor_rows})
    )


def _packed_records(nodes: DataFrame, neighbor_ids: DataFrame) -> DataFrame:
    return pack_properties(
        node_records(filter_by_ids(nodes, neighbor_ids.select("id").distinct(), "id"))
    )


def _response_keys(graph: Graph, seeds: Seeds, direction: str) -> DataFrame:
    """Return the distinct (`seed_id`, `direction`) pairs that require a response."""
    return seed_table(graph, seeds, direction=direction).distinct()
