"""Entity resolution: merge records that are linked by `same_as` edges."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.components import component_labels, add_group_id_and_size
from knotwork.graph import LINK_COLUMNS
from knotwork.operators.topology import complete_edges, undirected_links
from knotwork.plans.joins import attach, skew_join
from knotwork.plans.staging import staged
from knotwork.vocabulary import SAME_AS


class MergeResult(NamedTuple):
    """The `identity_clusters` mapping and the other edges, rewired to canonical ids with counts."""

    mapping: DataFrame
    edges: DataFrame


def identity_clusters(edges: DataFrame) -> DataFrame:
    """Return each `id` linked by `same_as`, with its `canonical_id` and `cluster_size`.

    The canonical id is the smallest id in the cluster.
    """
    labels = component_labels(staged(undirected_links(complete_edges(edges, SAME_AS))))
    return add_group_id_and_size(labels, "canonical_id", "cluster_size")


def extend_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the `identity_clusters` rows to upsert into `clusters` for a batch of new `edges`.

    Existing clusters are contracted to single nodes, so only the new links are iterated over.
    """
    links = undirected_links(_to_canonical(complete_edges(edges, SAME_AS), clusters))
    labels = staged(component_labels(staged(links)))
    existing_members = skew_join(
        clusters.filter("id != canonical_id"),
        labels.toDF("canonical_id", "label"),
        "canonical_id",
    )
    members = labels.union(existing_members.select("id", "label"))
    return add_group_id_and_size(members, "canonical_id", "cluster_size")


def merge_same_as(edges: DataFrame) -> MergeResult:
    """Rewire all complete edges except `same_as` to canonical ids, with one row per resulting link."""
    mapping = identity_clusters(edges)
    other_edges = complete_edges(edges).filter(~F.col("edge_type").eqNullSafe(SAME_AS))
    rewired = (
        _to_canonical(other_edges, mapping)
        .groupBy(*LINK_COLUMNS)
        .agg(
            F.count("*").alias("edge_count"),
            F.count_if("rewired").alias("rewired_count"),
            F.min("id").alias("first_edge_id"),
        )
    )
    return MergeResult(mapping, rewired)


def _to_canonical(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    id_map = clusters.filter("id != canonical_id").select("id", "canonical_id")
    return attach(edges, id_map, "source_id", "target_id").selectExpr(
        "id",
        "coalesce(source_canonical_id, source_id) AS source_id",
        "coalesce(target_canonical_id, target_id) AS target_id",
        "edge_type",
        "coalesce(source_canonical_id, target_canonical_id) IS NOT NULL AS rewired",
    )
