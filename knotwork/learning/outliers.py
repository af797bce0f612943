"""Outlier detection: rank entities by how unusual their structure is for their jurisdiction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.algorithms.ownership import ownership_depths
from knotwork.functions.columns import ascending
from knotwork.graph import Graph
from knotwork.learning.entity_features import distinct_ties, party_features
from knotwork.plans.joins import skew_join
from knotwork.plans.ranking import first_per_group, number_rows
from knotwork.plans.staging import staged
from knotwork.vocabulary import ENTITY

MEASURES = (
    "officer_count",
    "officer_crowd",
    "shareholder_count",
    "ownership_layers",
    "ownership_ring_size",
    "address_count",
    "address_crowd",
)


def unusual_structures(graph: Graph) -> DataFrame:
    """Return every entity with its `MEASURES`, outlier `score`, `lead_rank` and `main_reason`.

    A measure's surprisal is the negative log of the fraction of entities in the jurisdiction with
    an equal or greater value. The score is the sum of the surprisals (Li et al., ECOD, 2022).
    The measures come from `party_features` and `ownership_depths`.
    """
    entities = staged(_compute_measures(graph))
    # Wrap the key in a struct so that null jurisdictions form a regular peer group.
    peer_key = F.struct("jurisdiction").alias("peers")
    measure_values = entities.unpivot(
        ["id", peer_key], list(MEASURES), "measure", "value"
    )
    # The windows run over one row per distinct value, not one per entity.
    peer_window = Window.partitionBy("peers", "measure")
    tail_count = F.sum("count").over(peer_window.orderBy(F.desc("value")))
    surprisals = (
        measure_values.groupBy("peers", "measure", "value")
        .count()
        .withColumn("surprise", F.ln(F.sum("count").over(peer_window) / tail_count))
    )
    reason = F.struct("surprise", "measure")
    scores = (
        skew_join(measure_values, surprisals, ["peers", "measure", "value"], "left")
        .groupBy("id")
        .agg(
            # Decimal sums are order-independent, so identical entities get identical scores.
            F.sum(F.col("surprise").cast("decimal(8, 6)"))
            .cast("double")
            .alias("score"),
            F.max(F.when(F.col("surprise") > 0, reason))["measure"].alias(
                "main_reason"
            ),
        )
    )
    ranked = number_rows(
        entities.join(scores, "id"), [F.desc("score"), F.asc("id")], "lead_rank"
    )
    return ranked.select(
        "lead_rank",
        "id",
        "display_name",
        "jurisdiction",
        "score",
        "main_reason",
        *MEASURES
    )


def _compute_measures(graph: Graph) -> DataFrame:
    attribute_cols = ["jurisdiction", "display_name"]
    entity_rows = graph.nodes.filter(F.col("node_type") == ENTITY).select(
        "id", *attribute_cols
    )
    ownership = ownership_depths(graph.edges).selectExpr(
        "id", "bigint(layers) AS ownership_layers", "ring_size AS ownership_ring_size"
    )
    return (
        first_per_group(entity_rows, ["id"], ascending(*attribute_cols))
        .join(party_features(distinct_ties(graph.edges)), "id", "left")
        .join(ownership, "id", "left")
        .select("id", *attribute_cols, *MEASURES)
        .fillna(0, list(MEASURES))
    )
