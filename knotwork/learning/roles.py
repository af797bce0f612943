"""Cluster nodes into structural roles by their edge type counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import Graph
from knotwork.operators.lookup import node_ids
from knotwork.operators.neighbors import incidences
from knotwork.plans.staging import staged
from knotwork.vocabulary import STRUCTURAL_EDGE_TYPES

_DIRECTED_EDGE_TYPES = [
    (direction, edge_type)
    for edge_type in STRUCTURAL_EDGE_TYPES
    for direction in ("out", "in")
]


def role_clusters(graph: Graph, roles: int = 8, seed: int = 0) -> DataFrame:
    """Return each `id` with its k-means `cluster_id` and its `distance` to the cluster centroid.

    The features are ln(1 + count) of a node's outgoing and incoming edges of each structural
    type, which separates roles such as nominee, holding layer and mail drop.
    """
    profiles = staged(edge_profiles(graph))
    if profiles.isEmpty():
        return profiles.selectExpr("id", "0 AS cluster_id", "0D AS distance")
    points = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=roles, seed=seed, tol=1e-3, predictionCol="cluster_id").fit(points)
    assignments = model.transform(points)
    dims = range(len(_DIRECTED_EDGE_TYPES))
    # The model's centers lag one assignment step behind, so recompute them (only `roles` rows).
    centroid = F.array(*(F.expr(f"avg(profile[{dim}])") for dim in dims))
    centroids = assignments.groupBy("cluster_id").agg(centroid.alias("mean"))
    squared_distance_expr = " + ".join(
        f"pow(profile[{dim}] - mean[{dim}], 2)" for dim in dims
    )
    return assignments.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "id", "cluster_id", f"sqrt({squared_distance_expr}) AS distance"
    )


def edge_profiles(graph: Graph) -> DataFrame:
    """Return each `id` with its `profile`: ln(1 + count) per structural edge type and direction."""
    log_counts = [
        F.expr(f"log1p(count_if(side = '{direction}' AND edge_type = '{edge_type}'))")
        for direction, edge_type in _DIRECTED_EDGE_TYPES
    ]
    edges_by_node = incidences(graph.edges).groupBy(F.col("seed_id").alias("id"))
    return (
        node_ids(graph.nodes)
        .join(edges_by_node.agg(F.array(*log_counts).alias("profile")), "id", "left")
        .withColumn(
            "profile", F.coalesce("profile", F.lit([0.0] * len(_DIRECTED_EDGE_TYPES)))
        )
    )
