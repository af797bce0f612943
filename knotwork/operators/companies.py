"""Reports on entities, their registered addresses and their intermediaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import Graph
from knotwork.operators.lookup import node_ids, node_labels, with_names
from knotwork.operators.topology import links_of_type
from knotwork.plans.joins import filter_by_ids, skew_join
from knotwork.plans.staging import staged
from knotwork.vocabulary import (
    ENTITY,
    INTERMEDIARY_OF,
    OFFICER_OF,
    REGISTERED_ADDRESS,
    SHAREHOLDER_OF,
    STRUCTURAL_EDGE_TYPES,
)


def entity_relationships(edges: DataFrame, *properties: str) -> DataFrame:
    """Return structural edges keyed by entity `id`, with `edge_type` and `party_id`.

    The party is the entity's officer, shareholder, intermediary or address.
    """
    is_outgoing = f"edge_type = '{REGISTERED_ADDRESS}'"
    return edges.filter(F.col("edge_type").isin(*STRUCTURAL_EDGE_TYPES)).selectExpr(
        f"if({is_outgoing}, source_id, target_id) AS id",
        "edge_type",
        f"if({is_outgoing}, target_id, source_id) AS party_id",
        *properties,
    )


def build_entity_profiles(graph: Graph) -> DataFrame:
    """Return each entity's officer and shareholder counts and its latest intermediary and address.

    Only edges between existing nodes are included. The latest edge is chosen by start date, with
    nulls treated as earliest and ties broken by the highest edge id.
    """
    labels = staged(node_labels(graph.nodes))
    all_relationships = entity_relationships(graph.edges, "start_date", "id AS edge_id")
    relationships = filter_by_ids(all_relationships, labels.select("id"), "party_id")
    party_counts = (
        relationships.filter(F.col("edge_type").isin(OFFICER_OF, SHAREHOLDER_OF))
        .selectExpr("id", "party_id", f"edge_type = '{OFFICER_OF}' AS is_officer")
        .distinct()
        .groupBy("id")
        .agg(
            F.expr("count_if(is_officer) AS officer_count"),
            F.expr("count_if(NOT is_officer) AS shareholder_count"),
        )
    )
    recency = F.struct("start_date", "edge_id", "party_id")
    edge_type_by_column = {
        "intermediary_id": INTERMEDIARY_OF,
        "address_id": REGISTERED_ADDRESS,
    }
    latest = (
        relationships.filter(F.col("edge_type").isin(*edge_type_by_column.values()))
        .groupBy("id")
        .agg(
            *(
                F.max(F.when(F.col("edge_type") == edge_type, recency))[
                    "party_id"
                ].alias(name)
                for name, edge_type in edge_type_by_column.items()
            )
        )
    )
    profiles = node_ids(graph.nodes, ENTITY).join(labels, "id")
    profiles = profiles.join(party_counts, "id", "left").join(latest, "id", "left")
    named_profiles = with_names(
        profiles,
        labels,
        "left",
        intermediary_name="intermediary_id",
        address_name="address_id",
    )
    return named_profiles.selectExpr(
        "id",
        "display_name",
        "coalesce(officer_count, 0) AS officer_count",
        "coalesce(shareholder_count, 0) AS shareholder_count",
        "intermediary_id",
        "intermediary_name",
        "address_id",
        "address_name",
    )


def shared_addresses(graph: Graph, min_entities: int = 10) -> DataFrame:
    """Count entities and their officers per known address with at least `min_entities` entities."""
    all_registrations = links_of_type(
        graph.edges, REGISTERED_ADDRESS, "entity_id", "address_id"
    )
    registrations = staged(
        filter_by_ids(all_registrations, node_ids(graph.nodes, ENTITY), "entity_id")
    )
    entity_counts = (
        registrations.groupBy("address_id")
        .agg(F.count("*").alias("entity_count"))
        .filter(F.col("entity_count") >= min_entities)
    )
    shared_ids = entity_counts.select("address_id")
    officer_links = links_of_type(graph.edges, OFFICER_OF, "officer_id", "entity_id")
    officer_counts = (
        skew_join(
            filter_by_ids(registrations, shared_ids, "address_id"),
            officer_links,
            "entity_id",
        )
        .groupBy("address_id")
        .agg(F.count_distinct("officer_id").alias("officer_count"))
    )
    labels = node_labels(filter_by_ids(graph.nodes, shared_ids, "id"))
    return (
        with_names(
            entity_counts.join(officer_counts, "address_id", "left"),
            labels,
            address_name="address_id",
        )
        .select("address_id", "address_name", "entity_count", "officer_count")
        .fillna({"officer_count": 0})
    )


def intermediary_portfolios(graph: Graph) -> DataFrame:
    """Summarize each intermediary's clients that exist in the node table.

    Reports client and struck-off counts, jurisdictions and the incorporation date range. All rows
    for a client are considered, but each client is counted once per metric.
    """
    clients = links_of_type(graph.edges, INTERMEDIARY_OF, "intermediary_id", "id")
    client_stats = graph.nodes.groupBy("id").agg(
        F.expr("count(struck_off_date) > 0 AS struck_off"),
        F.min("incorporation_date").alias("earliest"),
        F.max("incorporation_date").alias("latest"),
    )
    totals = (
        skew_join(clients, client_stats, "id")
        .groupBy("intermediary_id")
        .agg(
            F.count("*").alias("client_count"),
            F.count_if("struck_off").alias("struck_off_count"),
            F.min("earliest").alias("first_incorporation"),
            F.max("latest").alias("last_incorporation"),
        )
    )
    jurisdiction_stats = (
        skew_join(clients, jurisdictions(graph.nodes), "id")
        .groupBy("intermediary_id", "jurisdiction")
        .agg(F.count("*").alias("clients"))
        .groupBy("intermediary_id")
        .agg(
            F.count("*").alias("jurisdiction_count"),
            F.expr(
                "min(struct(-clients, jurisdiction)).jurisdiction AS top_jurisdiction"
            ),
        )
    )
    return totals.join(jurisdiction_stats, "intermediary_id", "left").selectExpr(
        "intermediary_id",
        "client_count",
        "struck_off_count",
        "coalesce(jurisdiction_count, 0) AS jurisdiction_count",
        "top_jurisdiction",
        "first_incorporation",
        "last_incorporation",
    )


def jurisdictions(nodes: DataFrame) -> DataFrame:
    """Return the distinct (`id`, `jurisdiction`) pairs, excluding null jurisdictions."""
    return (
        nodes.select("id", "jurisdiction").filter("jurisdiction IS NOT NULL").distinct()
    )
