"""Node degree statistics, hub ranking and uniform neighbor sampling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import Graph
from knotwork.operators.lookup import node_labels, node_types
from knotwork.operators.topology import SimpleGraph
from knotwork.plans.joins import skew_join
from knotwork.plans.ranking import top_k

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def count_endpoints(edges: DataFrame) -> DataFrame:
    """Count edge endpoints per non-null `id`, as `degree`. A self-loop counts twice."""
    endpoints = edges.selectExpr("explode(array(source_id, target_id)) AS id").filter(
        "id IS NOT NULL"
    )
    return endpoints.groupBy("id").agg(F.count("*").alias("degree"))


def highest_degree_node(edges: DataFrame) -> int | None:
    """Return the highest-degree id (lowest id on ties), or None if no edge has an endpoint."""
    top = count_endpoints(edges).orderBy(F.desc("degree"), "id").first()
    return top.id if top else None


def node_degrees(graph: Graph) -> DataFrame:
    """Return each node's `id`, `node_type` and `degree` (endpoint count, 0 for isolated nodes)."""
    degrees = node_types(graph.nodes).join(count_endpoints(graph.edges), "id", "left")
    return degrees.fillna({"degree": 0})


def degree_distribution(graph: Graph) -> DataFrame:
    """Return the `node_count` per `node_type` and `degree`."""
    return (
        node_degrees(graph)
        .groupBy("node_type", "degree")
        .agg(F.count("*").alias("node_count"))
    )


def degree_quantiles(
    graph: Graph, quantiles: Mapping[str, float] = _QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate degree quantiles per node type, with rank error up to `node_count` / `accuracy`."""
    summary = (
        node_degrees(graph)
        .groupBy("node_type")
        .agg(
            F.count("*").alias("node_count"),
            F.max("degree").alias("max_degree"),
            F.percentile_approx("degree", list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
        )
    )
    quantile_columns = {
        name: F.col("estimates")[index] for index, name in enumerate(quantiles)
    }
    return summary.withColumns(quantile_columns).drop("estimates")


def top_hubs(graph: Graph, k: int = 25) -> DataFrame:
    """Return the top `k` nodes per type by distinct neighbor count, breaking ties by lowest id."""
    counts = SimpleGraph.of(graph).degrees.withColumnRenamed("degree", "neighbor_count")
    order = [F.desc("neighbor_count"), F.asc("id")]
    hubs = top_k(
        node_labels(graph.nodes).join(counts, "id"), ["node_type"], order, k, "hub_rank"
    )
    return hubs.select("node_type", "hub_rank", "id", "display_name", "neighbor_count")


def sample_neighbors(graph: SimpleGraph, size: int = 25, seed: int = 0) -> DataFrame:
    """Uniformly sample up to `size` neighbors per id and add its exact `neighbor_count`.

    Selects the neighbors with the lowest hash of the id pair, so samples are independent across
    ids and deterministic across runs and retries.
    """
    counts = graph.degrees.withColumnRenamed("degree", "neighbor_count")
    pair_hash = F.xxhash64(F.lit(seed), "id", "neighbor_id")
    sampled = top_k(
        graph.adjacency, ["id"], [pair_hash, F.col("neighbor_id")], size, "draw"
    )
    return skew_join(sampled.drop("draw"), counts, "id", "left")
