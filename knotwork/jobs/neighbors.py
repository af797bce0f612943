"""Node lookup and neighbor expansion jobs, over a request log or the whole graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.algorithms import reach
from knotwork.functions.ids import parse_node_ref
from knotwork.graph import NODE_COLUMNS
from knotwork.operators import degrees, lookup, neighbors, patterns, requests
from knotwork.operators.search import Criteria
from knotwork.operators.topology import SimpleGraph
from knotwork.sources.store import open_graph, read_table
from knotwork.vocabulary import ENTITY, INTERMEDIARY, OFFICER

_OFFICERS = {"node_type": OFFICER}
_ENTITIES_IN_XVM = {"node_type": ENTITY, "jurisdiction": "XVM"}


def lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the node for each lookup request, with `found` false if there is no match."""
    return requests.answer_lookups(
        read_table(spark, data_dir, "nodes"), _read_request_log(spark, data_dir)
    )


def node_lookup(
    spark: SparkSession, data_dir: str, node: int | str | None = None
) -> DataFrame:
    """Look up one node, or by default every node in the request log, for cache warming."""
    nodes = read_table(spark, data_dir, "nodes")
    if node is not None:
        return lookup.lookup_node(nodes, node).select(*NODE_COLUMNS, "properties.*")
    requested_ids = _read_request_log(spark, data_dir).select(
        parse_node_ref(F.col("node_ref")).alias("id")
    )
    return lookup.lookup_node_records(nodes, requested_ids)


def node_id_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each distinct node reference in the request log."""
    return requests.check_node_refs(_read_request_log(spark, data_dir))


def neighbors_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat row per edge and adjacent node for each neighbors request."""
    return neighbors.neighbors(
        open_graph(spark, data_dir), _read_seeds(spark, data_dir)
    )


def neighbor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge list of each neighbors response, one row per edge."""
    return neighbors.neighbor_edges(
        open_graph(spark, data_dir), _read_seeds(spark, data_dir)
    )


def neighborhood(
    spark: SparkSession, data_dir: str, piece_size: int = 1000
) -> DataFrame:
    """Build each neighbors response in chunks and list the node and edge ids per chunk."""
    graph = open_graph(spark, data_dir)
    seeds = _read_seeds(spark, data_dir)
    return neighbors.neighborhood(graph, seeds, piece_size=piece_size).selectExpr(
        "seed_id",
        "direction",
        "piece",
        "bigint(size(nodes)) AS node_count",
        "bigint(size(edges)) AS edge_count",
        "array_join(CAST(nodes.id AS array<string>), ',') AS node_ids",
        "array_join(CAST(edges.id AS array<string>), ',') AS edge_ids",
    )


def neighbor_count_by_type(
    spark: SparkSession,
    data_dir: str,
    node: int | str | None = None,
    direction: str = "both",
) -> DataFrame:
    """Count a node's edges by neighbor type; defaults to every requested node and direction."""
    seeds = _read_seeds(spark, data_dir, "count") if node is None else node
    return neighbors.neighbor_counts(open_graph(spark, data_dir), seeds, direction)


def neighbor_count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and a breakdown like 'address=2,entity=3' for each count request."""
    responses = requests.answer_counts(
        open_graph(spark, data_dir), _read_request_log(spark, data_dir)
    )
    breakdown = (
        "transform(map_entries(details), entry -> concat(entry.key, '=', entry.value))"
    )
    return responses.withColumn("details", F.expr(f"array_join({breakdown}, ',')"))


def neighbors_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every node's outgoing edges, joined to their target nodes."""
    return neighbors.neighbors(open_graph(spark, data_dir), neighbors.EVERY_NODE, "out")


def neighbors_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every node's incoming edges, joined to their source nodes."""
    return neighbors.neighbors(open_graph(spark, data_dir), neighbors.EVERY_NODE, "in")


def neighbors_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every node's edges in both directions, joined to the adjacent nodes."""
    return neighbors.neighbors(
        open_graph(spark, data_dir), neighbors.EVERY_NODE, "both"
    )


def hub_neighbors(
    spark: SparkSession,
    data_dir: str,
    node: int | str | None = None,
    direction: str = "both",
) -> DataFrame:
    """Return the neighbors of one node; defaults to the highest-degree node."""
    graph = open_graph(spark, data_dir)
    seed = degrees.highest_degree_node(graph.edges) if node is None else node
    return neighbors.neighbors(graph, seed, direction).drop("direction")


def neighbor_nodes(
    spark: SparkSession,
    data_dir: str,
    node_type: str = INTERMEDIARY,
    direction: str = "out",
) -> DataFrame:
    """Return distinct neighbors per node of a type; defaults to each intermediary's clients."""
    graph = open_graph(spark, data_dir)
    seeds = lookup.node_ids(graph.nodes, node_type).toDF("seed_id")
    return neighbors.neighbor_nodes(graph, seeds, direction).select(
        "seed_id", "id", "node_type", "display_name", "properties.*"
    )


def degree_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every node's edges by neighbor type: outgoing, incoming and both."""
    return neighbors.degree_by_type(open_graph(spark, data_dir))


def triplets(
    spark: SparkSession,
    data_dir: str,
    source: Criteria | None = _OFFICERS,
    edge: Criteria | None = None,
    target: Criteria | None = _ENTITIES_IN_XVM,
) -> DataFrame:
    """Return triplets matching the criteria; defaults to edges from officers to XVM entities."""
    return patterns.triplets(
        open_graph(spark, data_dir), source, edge, target
    ).selectExpr(
        "edge.id AS edge_id",
        "edge.edge_type",
        "edge.source_id",
        "source.display_name AS source_name",
        "edge.target_id",
        "target.display_name AS target_name",
    )


def neighbors_khop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a k-hop traversal to the requested depth for each 'out' or 'in' neighbors request."""
    seeds = _read_seeds(spark, data_dir).filter("direction IN ('out', 'in')")
    return reach.reach(open_graph(spark, data_dir), seeds)


def khop_avoiding_hubs(
    spark: SparkSession, data_dir: str, hub_degree: int = 25
) -> DataFrame:
    """Run a k-hop traversal for each bidirectional neighbors request, stopping at hubs."""
    seeds = _read_seeds(spark, data_dir).filter("direction = 'both'")
    return reach.reach_avoiding_hubs(
        SimpleGraph.of(open_graph(spark, data_dir)), seeds, hub_degree
    )


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "node_requests")


def _read_seeds(
    spark: SparkSession, data_dir: str, endpoint: str = "neighbors"
) -> DataFrame:
    return requests.requested_seeds(_read_request_log(spark, data_dir), endpoint)
