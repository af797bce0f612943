"""Entity features derived from related parties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.companies import entity_relationships
from knotwork.operators.topology import complete_edges
from knotwork.plans.joins import skew_join
from knotwork.plans.staging import staged
from knotwork.vocabulary import (
    INTERMEDIARY_OF,
    OFFICER_OF,
    REGISTERED_ADDRESS,
    SHAREHOLDER_OF,
)

# Maps each party role to the edge type that links the party to an entity.
ROLES = {
    "officer": OFFICER_OF,
    "shareholder": SHAREHOLDER_OF,
    "intermediary": INTERMEDIARY_OF,
    "address": REGISTERED_ADDRESS,
}
PARTY_KEY = ["party_id", "edge_type"]


def distinct_ties(edges: DataFrame) -> DataFrame:
    """Deduplicate and stage the `entity_relationships` that have both endpoints."""
    return staged(entity_relationships(complete_edges(edges)).distinct())


def party_features(relationships: DataFrame) -> DataFrame:
    """Compute `<role>_count` (number of parties) and `<role>_crowd` per entity `id` and role.

    `<role>_crowd` is the maximum number of entities linked to any of those parties in that role.
    """
    party_degrees = relationships.groupBy(*PARTY_KEY).agg(F.count("*").alias("crowd"))
    agg_exprs = []
    for role, edge_type in ROLES.items():
        agg_exprs.append(F.expr(f"count_if(edge_type = '{edge_type}') AS {role}_count"))
        agg_exprs.append(
            F.expr(f"max(if(edge_type = '{edge_type}', crowd, 0)) AS {role}_crowd")
        )
    return (
        skew_join(relationships, party_degrees, PARTY_KEY, "left")
        .groupBy("id")
        .agg(*agg_exprs)
    )
