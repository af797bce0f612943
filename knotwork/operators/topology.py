"""Simplified views of the multigraph."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.graph import Graph
from knotwork.operators.lookup import node_ids
from knotwork.operators.neighbors import traverse_edges
from knotwork.plans.joins import filter_by_ids, skew_join
from knotwork.plans.partitions import small_tasks
from knotwork.plans.staging import restaged, staged


@dataclass(frozen=True)
class SimpleGraph:
    """An undirected graph with no self-loops or parallel edges: `ids` (id), `links` (low, high)."""

    ids: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, graph: Graph) -> "SimpleGraph":
        """Build a simple graph from the edges between distinct known nodes, staging the links."""
        ids = node_ids(graph.nodes)
        edges = graph.edges.select("source_id", "target_id")
        endpoints = edges.selectExpr(
            "explode(array(source_id, target_id)) AS id"
        ).distinct()
        with small_tasks(graph.spark):
            # Few endpoints are unknown, so filtering them out rarely requires shuffling the edges.
            unknown_ids = staged(endpoints.join(ids, "id", "left_anti"))
            for id_column in edges.columns:
                edges = skew_join(
                    edges, unknown_ids.toDF(id_column), id_column, "left_anti"
                )
            return cls(ids, restaged(unknown_ids, undirected_links(edges)))

    @property
    def adjacency(self) -> DataFrame:
        """Each link in both directions, as `id` and `neighbor_id`."""
        return symmetrize_links(self.links)

    @property
    def degrees(self) -> DataFrame:
        """The `degree` (neighbor count) of each `id`, excluding isolated nodes."""
        return self.adjacency.groupBy("id").agg(F.count("*").alias("degree"))

    def hubs(self, min_degree: int, limit: int) -> list[int]:
        """Return up to `limit` ids with at least `min_degree` neighbors, highest degree first."""
        hub_degrees = self.degrees.filter(F.col("degree") >= min_degree)
        return [
            row.id for row in hub_degrees.orderBy(F.desc("degree"), "id").take(limit)
        ]


def adjacency_of(graph: Graph, ids: DataFrame) -> DataFrame:
    """Compute the rows of `SimpleGraph.adjacency` for only the given distinct `ids`."""
    known_ids = node_ids(graph.nodes)
    incident_edges = traverse_edges(
        graph, filter_by_ids(ids, known_ids, "id").toDF("seed_id")
    )
    pairs = incident_edges.filter("seed_id != neighbor_id").selectExpr(
        "seed_id AS id", "neighbor_id"
    )
    return filter_by_ids(pairs.distinct(), known_ids, "neighbor_id")


def pair_endpoint_ids(pairs: DataFrame) -> DataFrame:
    """Return the distinct ids that appear in `from_id` or `to_id`."""
    return pairs.selectExpr("explode(array(from_id, to_id)) AS id").distinct()


def undirected_links(
    pairs: DataFrame, a: str = "source_id", b: str = "target_id"
) -> DataFrame:
    """Return distinct unordered id pairs as `low` and `high`, excluding nulls and self-loops."""
    links = pairs.filter(f"{a} != {b}").selectExpr(
        f"least({a}, {b}) low", f"greatest({a}, {b}) high"
    )
    return links.distinct()


def symmetrize_links(links: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each (`low`, `high`) link in both directions, as `id` and `neighbor_id`."""
    forward = links.selectExpr("low AS id", "high AS neighbor_id", *extra_columns)
    return forward.union(links.select("high", "low", *extra_columns))


def complete_edges(edges: DataFrame, edge_type: str | None = None) -> DataFrame:
    """Return edges with two non-null endpoints (known nodes or not), optionally of one type."""
    complete = edges.filter("source_id IS NOT NULL AND target_id IS NOT NULL")
    return (
        complete
        if edge_type is None
        else complete.filter(F.col("edge_type") == edge_type)
    )


def links_of_type(
    edges: DataFrame, edge_type: str, source_alias: str, target_alias: str
) -> DataFrame:
    """Return the distinct endpoint pairs of one type of `complete_edges`, with the given aliases."""
    endpoints = complete_edges(edges, edge_type).select("source_id", "target_id")
    return endpoints.toDF(source_alias, target_alias).distinct()


def collapse_parallel_edges(edges: DataFrame) -> DataFrame:
    """Return one weighted link per (`source_id`, `target_id`), with a `reciprocal` flag.

    Both directions of a pair are aggregated in the same group to avoid a self-join.
    """

    def aggregate_direction(source: str, target: str, condition: str) -> Column:
        filter_clause = f"FILTER (WHERE {condition})"
        return F.expr(
            f"""struct(
                {source} AS source_id,
                {target} AS target_id,
                count(1) {filter_clause} AS edge_count,
                min(id) {filter_clause} AS first_edge_id,
                array_join(sort_array(collect_set(edge_type) {filter_clause}), ',') AS edge_types)"""
        )

    directions = F.array(
        aggregate_direction("low", "high", "source_id <= target_id"),
        aggregate_direction("high", "low", "source_id > target_id"),
    )
    return (
        complete_edges(edges)
        .selectExpr(
            "*",
            "least(source_id, target_id) low",
            "greatest(source_id, target_id) high",
        )
        .groupBy("low", "high")
        .agg(directions.alias("ways"))
        .selectExpr("inline(ways)", "array_min(ways.edge_count) > 0 AS reciprocal")
        .filter("edge_count > 0")
    )
