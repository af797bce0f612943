"""Graph maintenance: upsert incoming data, retract datasets and extract subgraphs.

Inputs are never modified. Each operation returns the new tables and a record of the changes.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.columns import column, first_label
from knotwork.graph import LINK_COLUMNS, NODE_COLUMNS, Graph
from knotwork.operators.lookup import node_ids, record_order
from knotwork.operators.neighbors import traverse_edges
from knotwork.operators.search import Criteria, build_predicate
from knotwork.operators.topology import complete_edges
from knotwork.plans.joins import (
    filter_by_ids,
    attach,
    flag_membership,
    null_safe_anti_join,
    union_all,
)
from knotwork.plans.partitions import small_tasks
from knotwork.plans.ranking import first_per_group
from knotwork.plans.staging import staged
from knotwork.sources.delivery import IngestResult, assign_edge_ids


class UpsertResult(NamedTuple):
    """The merged nodes table and a change log with each id's `action` and any `previous_name`."""

    nodes: DataFrame
    changes: DataFrame


class SubgraphResult(NamedTuple):
    """The resulting graph and a listing of the affected rows by `table_name` and `id`."""

    graph: Graph
    listing: DataFrame


def upsert_nodes(existing: DataFrame, incoming: DataFrame) -> UpsertResult:
    """Upsert incoming nodes into the existing table, deduplicating to one row per id.

    The incoming name and type take precedence, even if the name is null. Existing nodes keep
    their properties; new nodes keep only the properties present in the existing schema.
    """

    def deduplicate_by_id(nodes: DataFrame, alias: str) -> DataFrame:
        return first_per_group(nodes, ["id"], record_order(nodes)).select(
            "id", F.struct("*").alias(alias)
        )

    aligned = union_all([existing.limit(0), incoming]).select(
        *map(column, existing.columns)
    )
    old, new = F.col("old"), F.col("new")
    is_unchanged = F.expr(
        "old.display_name <=> new.display_name AND old.node_type <=> new.node_type"
    )
    action_conditions = {
        "insert": old.isNull(),
        "keep": new.isNull(),
        "same": is_unchanged,
    }
    action = first_label(action_conditions, otherwise="update")
    label_source = F.coalesce(new, old)
    property_source = F.coalesce(old, new)
    node_fields = [
        (label_source if name in NODE_COLUMNS else property_source)[name].alias(name)
        for name in existing.columns
    ]
    merged = staged(
        deduplicate_by_id(existing, "old")
        .join(deduplicate_by_id(aligned, "new"), "id", "full")
        .select(
            F.struct(*node_fields).alias("node"),
            action.alias("action"),
            F.when(action == "update", old["display_name"]).alias("previous_name"),
        )
    )
    changes = merged.select(
        "node.id", "node.display_name", "node.node_type", "action", "previous_name"
    )
    return UpsertResult(merged.select("node.*"), changes)


def find_new_edges(existing: DataFrame, incoming: DataFrame) -> IngestResult:
    """Return the incoming links that do not exist yet, with ids starting after `last_edge_id`.

    Incoming rows with a null endpoint are quarantined.
    """
    incoming_links = complete_edges(incoming).select(*LINK_COLUMNS).distinct()
    new_links = null_safe_anti_join(existing, incoming_links, LINK_COLUMNS)
    quarantined = incoming.filter("source_id IS NULL OR target_id IS NULL")
    return IngestResult(
        assign_edge_ids(new_links, start=last_edge_id(existing) + 1), quarantined
    )


def last_edge_id(edges: DataFrame) -> int:
    """Return the maximum edge id, or 0 if there are no edges."""
    return edges.agg(F.max("id")).first()[0] or 0


def retract_dataset(graph: Graph, dataset: str) -> SubgraphResult:
    """Remove a dataset's rows, cascading to the edges of nodes that have no rows left.

    The listing contains the removed node and edge ids, with `reason` 'dataset' or 'lost_end'.
    """
    is_retracted = F.col("dataset").eqNullSafe(dataset)
    removal_flags = graph.nodes.groupBy("id").agg(
        F.bool_and(is_retracted).alias("gone")
    )
    with small_tasks(graph.spark):
        removed_ids = staged(removal_flags.filter("gone").select("id"))
    edges = flag_membership(
        graph.edges, removed_ids, _source_gone="source_id", _target_gone="target_id"
    )
    reason = first_label(
        {"dataset": is_retracted, "lost_end": F.expr("_source_gone OR _target_gone")}
    )
    remaining = Graph(
        graph.nodes.filter(~is_retracted),
        edges.filter(reason.isNull()).select(*map(column, graph.edges.columns)),
    )
    removed = Graph(
        removed_ids.withColumn("reason", F.lit("dataset")),
        edges.select("id", reason.alias("reason")).filter("reason IS NOT NULL"),
    )
    with small_tasks(graph.spark):
        return SubgraphResult(remaining, staged(removed.per_table(lambda _, df: df)))


def extract_subgraph(graph: Graph, core_criteria: Criteria) -> SubgraphResult:
    """Return the subgraph induced by the nodes matching `core_criteria` and their neighbors.

    In the listing, `is_core` flags the matching node ids and their incident edges.
    """
    core_ids = node_ids(graph.nodes.filter(build_predicate(graph.nodes, core_criteria)))
    incident_edges = traverse_edges(graph, core_ids.toDF("seed_id"))
    candidates = (
        core_ids.selectExpr("id", "true AS is_core")
        .union(incident_edges.selectExpr("neighbor_id", "false"))
        .groupBy("id")
        .agg(F.bool_or("is_core").alias("is_core"))
    )
    members = staged(candidates.join(node_ids(graph.nodes), "id"))

    edges = attach(graph.edges, members, "source_id", "target_id", how="inner")
    subgraph = Graph(
        filter_by_ids(graph.nodes, members.select("id"), "id"),
        edges.select(*map(column, graph.edges.columns)),
    )
    core_flags = Graph(
        members, edges.selectExpr("id", "source_is_core OR target_is_core AS is_core")
    )
    return SubgraphResult(subgraph, core_flags.per_table(lambda _, df: df))
