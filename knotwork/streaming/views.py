"""Materialized views updated incrementally per batch, without reprocessing earlier edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knotwork import files
from knotwork.algorithms.identity import extend_clusters
from knotwork.operators.neighbors import neighbor_types, incidences
from knotwork.operators.topology import complete_edges
from knotwork.plans.joins import filter_by_ids, skew_join
from knotwork.plans.staging import staged
from knotwork.streaming.keyed_table import DEFAULT_BUCKETS, KeyedTable, hash_bucket
from knotwork.streaming.runner import run_batches
from knotwork.vocabulary import SAME_AS


def track_neighbor_counts(
    edges: DataFrame, nodes: DataFrame, folder: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Maintain `edge_count` and `last_recorded_at` per node id and neighbor `node_type`."""
    node_types = staged(neighbor_types(nodes).withColumnRenamed("copies", "edge_count"))

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("seed_id", "node_type").agg(
            F.sum("edge_count").alias("edge_count"),
            F.max("last_recorded_at").alias("last_recorded_at"),
        )

    neighbors = (
        incidences(edges, "recorded_at")
        .filter("seed_id IS NOT NULL")
        .selectExpr("seed_id", "neighbor_id", "recorded_at AS last_recorded_at")
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return merge_counts(skew_join(batch, node_types, "neighbor_id"))

    schema = aggregate_batch(neighbors).schema
    seed_bucket = hash_bucket("seed_id", buckets)
    return KeyedTable(
        nodes.sparkSession, folder, schema, merge_counts, seed_bucket
    ).follow(neighbors, aggregate_batch)


def track_identity_clusters(
    edges: DataFrame, folder: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Maintain the `canonical_id` and `cluster_size` of every `id` linked by `same_as` edges.

    A second, internal table indexes members by canonical id, so each batch reads only the affected
    clusters. Stale rows under an id that is no longer canonical are never looked up again.
    """

    def merge_assignments(df: DataFrame) -> DataFrame:
        # Clusters only grow, so the latest row has the smallest canonical id and the largest size.
        return df.groupBy("id").agg(
            F.min("canonical_id").alias("canonical_id"),
            F.max("cluster_size").alias("cluster_size"),
        )

    mapping_table = KeyedTable(
        edges.sparkSession,
        folder,
        StructType.fromDDL("id bigint, canonical_id bigint, cluster_size bigint"),
        merge_assignments,
        hash_bucket("id", buckets),
    )
    members_table = KeyedTable(
        edges.sparkSession,
        files.join(folder, "_members"),
        StructType.fromDDL("id bigint, canonical_id bigint"),
        lambda df: df.distinct(),
        hash_bucket("canonical_id", buckets),
    )

    def update_clusters(batch: DataFrame, batch_id: int) -> DataFrame:
        members_table.redo(batch_id)
        endpoint_ids = staged(
            batch.selectExpr("explode(array(source_id, target_id)) AS id").distinct()
        )
        assignments = filter_by_ids(
            mapping_table.read_around(endpoint_ids), endpoint_ids, "id"
        )
        affected_ids = staged(assignments.select("canonical_id").distinct())
        clusters = filter_by_ids(
            members_table.read_around(affected_ids), affected_ids, "canonical_id"
        )
        changes = staged(extend_clusters(clusters, batch))
        members_table.apply(lambda: changes.drop("cluster_size"), batch_id)
        return changes

    same_as_edges = complete_edges(edges, SAME_AS).select(
        "id", "source_id", "target_id", "edge_type"
    )
    run_batches(
        same_as_edges,
        folder,
        lambda batch, batch_id: mapping_table.apply(
            lambda: update_clusters(batch, batch_id), batch_id
        ),
    )
    return mapping_table.read()
