"""Batch processing of logged requests for individual nodes.

A request has `request_id`, `endpoint` ('node', 'neighbors' or 'count'), `node_ref` (the raw id
string), `direction` (null means 'both') and `max_depth` (null means 1). The log may contain
duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.columns import first_label
from knotwork.functions.ids import parse_node_ref
from knotwork.graph import Graph
from knotwork.operators.lookup import lookup_nodes
from knotwork.operators.neighbors import DIRECTIONS, neighbor_summary
from knotwork.plans.joins import skew_join


def requested_seeds(requests: DataFrame, endpoint: str = "neighbors") -> DataFrame:
    """Return an endpoint's maximum requested `depth` per valid `seed_id` and its `direction`."""
    return (
        _parse_requests(requests, endpoint)
        .filter("seed_id IS NOT NULL")
        .groupBy("seed_id", "direction")
        .agg(F.expr("max(coalesce(max_depth, 1)) AS depth"))
    )


def answer_lookups(nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per 'node' request, with `id`, `found` and the node's columns."""
    lookups = (
        requests.filter("endpoint = 'node'").select("request_id", "node_ref").distinct()
    )
    return lookup_nodes(nodes, lookups)


def answer_counts(graph: Graph, requests: DataFrame) -> DataFrame:
    """Return one row per 'count' request, with `status`, `total` and a `details` map.

    A 'bad_id' request gets 0 and an empty map; a 'bad_direction' request gets null for both.
    """
    error_conditions = {
        "bad_id": F.isnull("seed_id"),
        "bad_direction": ~F.col("direction").isin(*DIRECTIONS),
    }
    count_requests = (
        _parse_requests(requests, "count")
        .select("request_id", "seed_id", "direction")
        .withColumn("status", first_label(error_conditions, otherwise="ok"))
    )
    summaries = neighbor_summary(graph, count_requests.filter("status = 'ok'"))
    return skew_join(
        count_requests.distinct(), summaries, ["seed_id", "direction"], "left"
    ).selectExpr(
        "request_id",
        "status",
        "if(status = 'bad_id', 0, total) AS total",
        "if(status = 'bad_id', map(), details) AS details",
    )


def check_node_refs(requests: DataFrame) -> DataFrame:
    """Return each distinct `node_ref` with its parsed `id`, `valid` flag and `request_count`."""
    node_id = parse_node_ref(F.col("node_ref"))
    return (
        requests.groupBy("node_ref")
        .agg(F.count_distinct("request_id").alias("request_count"))
        .withColumns({"id": node_id, "valid": node_id.isNotNull()})
    )


def _parse_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    return (
        requests.filter(F.col("endpoint") == endpoint)
        .withColumn("seed_id", parse_node_ref(F.col("node_ref")))
        .fillna({"direction": "both"})
    )
