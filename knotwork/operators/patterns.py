"""Graph pattern matching: single edges, two-hop paths, common neighbors and triangles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import Graph
from knotwork.operators.lookup import node_labels, with_names
from knotwork.operators.search import Criteria, build_predicate
from knotwork.operators.topology import (
    SimpleGraph,
    adjacency_of,
    links_of_type,
    pair_endpoint_ids,
)
from knotwork.plans.joins import filter_by_ids, attach, skew_join
from knotwork.plans.staging import staged
from knotwork.vocabulary import OFFICER_OF, REGISTERED_ADDRESS

# Pre-aggregate duplicate node rows to avoid join fan-out. The hash conditions allow skewed
# partitions to be split, as in `skew_join`.
TYPE_MATRIX_SQL = """
WITH typed AS (
    SELECT id, node_type, count(*) AS copies FROM nodes GROUP BY id, node_type
)
SELECT s.node_type AS source_type,
       e.edge_type,
       t.node_type AS target_type,
       sum(s.copies * t.copies) AS match_count,
       count(DISTINCT e.source_id) AS source_count,
       count(DISTINCT e.target_id) AS target_count
FROM edges AS e
JOIN typed AS s ON e.source_id = s.id AND hash(e.source_id) = hash(s.id)
JOIN typed AS t ON e.target_id = t.id AND hash(e.target_id) = hash(t.id)
GROUP BY s.node_type, e.edge_type, t.node_type
"""


def triplets(
    graph: Graph,
    source: Criteria | None = None,
    edge: Criteria | None = None,
    target: Criteria | None = None,
    fuzzy: bool = False,
) -> DataFrame:
    """Join edges to their endpoint nodes, returning `source`, `edge` and `target` structs.

    Each part can be filtered by search criteria on any of its columns. Edges with a null or
    unknown endpoint are dropped. Duplicate node ids produce one row per combination.
    """

    def filter_and_pack(
        alias: str, table: DataFrame, criteria: Criteria | None, *join_keys: str
    ) -> DataFrame:
        filtered = table.filter(build_predicate(table, criteria or {}, fuzzy))
        return filtered.selectExpr(*join_keys, f"struct(*) AS {alias}")

    matched = filter_and_pack("edge", graph.edges, edge, "source_id", "target_id")
    for endpoint, criteria in (("target", target), ("source", source)):
        if criteria and "id" in criteria:
            # Spark does not propagate predicates across a `skew_join`, so filter the edges too.
            matched = matched.filter(
                build_predicate(matched, {f"{endpoint}_id": criteria["id"]}, fuzzy)
            )
        matched = skew_join(
            matched,
            filter_and_pack(endpoint, graph.nodes, criteria, f"id {endpoint}_id"),
            f"{endpoint}_id",
        )
    return matched.select("source", "edge", "target")


def type_matrix(graph: Graph) -> DataFrame:
    """Count connections by source, edge and target type, using SQL over the graph's views."""
    graph.create_views()
    return graph.spark.sql(TYPE_MATRIX_SQL)


def officer_address_paths(graph: Graph) -> DataFrame:
    """Return distinct officer -> entity -> address paths among known nodes, with their names.

    `officer_at_address` indicates whether the officer is also registered at that address.
    """
    address_links = links_of_type(
        graph.edges, REGISTERED_ADDRESS, "entity_id", "address_id"
    )
    officer_links = links_of_type(graph.edges, OFFICER_OF, "officer_id", "entity_id")
    officer_addresses = address_links.toDF("officer_id", "address_id").withColumn(
        "officer_at_address", F.lit(True)
    )
    # Any node can have an address, but only those with officers can be the middle of a path.
    address_links = filter_by_ids(
        address_links, officer_links.select("entity_id").distinct(), "entity_id"
    )
    labels = node_labels(graph.nodes)
    # Look up names before the join fans out, while the rows of a skewed address hold only two ids.
    address_links = with_names(
        address_links, labels, address_name="address_id", entity_name="entity_id"
    )
    officer_links = with_names(officer_links, labels, officer_name="officer_id")
    paths = skew_join(officer_links, address_links, "entity_id")
    roles = ("officer", "entity", "address")
    columns = [f"{role}_{suffix}" for suffix in ("id", "name") for role in roles]
    return (
        skew_join(paths, officer_addresses, ["officer_id", "address_id"], "left")
        .select(*columns, "officer_at_address")
        .fillna({"officer_at_address": False})
    )


def common_neighbors(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Add `from_degree`, `to_degree`, `common_count` and `jaccard` to (`from_id`, `to_id`) rows.

    Only the lower-degree node is expanded, once per distinct pair, and its neighbors are
    semi-joined to those of the other node. Pairing a node with a hub therefore adds no cost.
    """
    adjacency = staged(adjacency_of(graph, pair_endpoint_ids(pairs)))
    degrees = adjacency.groupBy("id").agg(F.count("*").alias("degree"))
    pairs_with_degrees = staged(
        attach(pairs, degrees, "from_id", "to_id")
        .fillna({"from_degree": 0, "to_degree": 0})
        .selectExpr(
            "*",
            "if(array(from_degree, from_id) < array(to_degree, to_id), from_id, to_id) AS lesser",
            "if(lesser <=> from_id, to_id, from_id) AS greater",
        )
    )
    pair_keys = ["lesser", "greater"]
    distinct_pairs = (
        pairs_with_degrees.select(*pair_keys).filter("lesser != greater").distinct()
    )
    common_counts = (
        skew_join(distinct_pairs, adjacency.toDF("lesser", "via"), "lesser")
        .join(adjacency.toDF("greater", "via"), ["greater", "via"], "left_semi")
        .groupBy(*pair_keys)
        .agg(F.count("*").alias("shared"))
    )
    return skew_join(pairs_with_degrees, common_counts, pair_keys, "left").selectExpr(
        *pairs.columns,
        "from_degree",
        "to_degree",
        "if(from_id = to_id, from_degree, coalesce(shared, 0)) AS common_count",
        "coalesce(try_divide(common_count, from_degree + to_degree - common_count), 0D) AS jaccard",
    )


def triangle_counts(simple_graph: SimpleGraph) -> DataFrame:
    """Return each id's `degree`, number of `triangles` and local `clustering` coefficient.

    Each link is oriented toward its higher-degree endpoint. This bounds the out-degree by
    sqrt(2 * links), even for hubs, and each triangle is found exactly once by intersecting two
    adjacency lists (Schank and Wagner, 2005).
    """
    degrees = staged(simple_graph.degrees)
    out_neighbors = staged(
        attach(simple_graph.links, degrees, "low", "high")
        .selectExpr(
            "if(low_degree <= high_degree, low, high) AS first",
            "if(low_degree <= high_degree, high, low) AS second",
        )
        .groupBy("first")
        .agg(F.collect_list("second").alias("after_first"))
    )
    oriented_edges = out_neighbors.withColumn("second", F.explode("after_first"))
    triangles = (
        skew_join(
            oriented_edges,
            out_neighbors.toDF("second", "after_second"),
            "second",
            "left",
        )
        .selectExpr(
            "first",
            "second",
            "explode(array_intersect(after_first, after_second)) third",
        )
        .selectExpr("explode(array(first, second, third)) AS id")
        .groupBy("id")
        .agg(F.count("*").alias("triangles"))
    )
    return (
        simple_graph.ids.join(degrees, "id", "left")
        .join(triangles, "id", "left")
        .fillna({"degree": 0, "triangles": 0})
        .selectExpr(
            "*",
            "if(degree < 2, 0D, 2D * triangles / (degree * (degree - 1D))) clustering",
        )
    )
