"""Predict which entities are struck off."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.values import non_finite_to_null
from knotwork.graph import Graph
from knotwork.learning.classifier import is_held_out, score_examples
from knotwork.learning.entity_features import PARTY_KEY, distinct_ties, party_features
from knotwork.plans.joins import skew_join
from knotwork.plans.staging import staged
from knotwork.vocabulary import ENTITY

_OUTPUT_COLUMNS = ("id", "held_out", "struck_off")

# Pseudo-count that smooths a party's rate toward the base rate, so small samples have less weight.
_PRIOR_PEER_COUNT = 10


def strike_off_risk(graph: Graph) -> DataFrame:
    """Return each entity's `id`, `held_out` flag, `struck_off` label and `score` from 0 to 1.

    Features come from its properties, its related parties, and the strike-off rate of those
    parties' other training entities. `status` and `note` are excluded to avoid target leakage.
    """
    entities = staged(_build_property_features(graph.nodes))
    ties = distinct_ties(graph.edges)
    party_counts = party_features(ties)
    log_counts = party_counts.select(
        "id", *(F.log1p(name).alias(name) for name in party_counts.columns[1:])
    )
    examples = entities.join(log_counts, "id", "left").join(
        _compute_peer_strike_off_rates(ties, entities), "id", "left"
    )
    feature_cols = [name for name in examples.columns if name not in _OUTPUT_COLUMNS]
    return score_examples(examples, "struck_off", feature_cols).select(
        *_OUTPUT_COLUMNS, "score"
    )


def _build_property_features(nodes: DataFrame) -> DataFrame:
    return (
        non_finite_to_null(nodes)
        .groupBy("id")
        .agg(
            F.bool_or(F.col("node_type") == ENTITY).alias("is_entity"),
            F.expr("count(struck_off_date) > 0 AS struck_off"),
            *(
                F.min(name).alias(name)
                for name in ("jurisdiction", "company_type", "dataset")
            ),
            F.expr("(year(min(incorporation_date)) - 2000) / 10 AS decade"),
            F.expr("count(incorporation_date) = 0 AS undated"),
            F.expr("log1p(abs(min(share_capital))) AS capital"),
            F.expr("count(share_capital) = 0 AS no_capital"),
        )
        .filter("is_entity")
        .drop("is_entity")
        .withColumn("held_out", is_held_out("id"))
    )


def _compute_peer_strike_off_rates(ties: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute the smoothed excess strike-off rate of training entities that share a party.

    Uses leave-one-out target encoding: an entity's own label is excluded from its parties' totals.
    """
    base_rate = (
        entities.filter("NOT held_out").selectExpr("avg(int(struck_off))").first()[0]
        or 0.0
    )
    residual = F.when(
        ~F.col("held_out"), F.col("struck_off").cast("double") - base_rate
    )
    labeled_ties = skew_join(
        ties, entities.select("id", residual.alias("own")), "id", "left"
    )
    party_totals = labeled_ties.groupBy(*PARTY_KEY).agg(
        F.sum("own").alias("excess"), F.count("own").alias("peers")
    )
    leave_one_out_expr = f"(excess - coalesce(own, 0)) / (peers - int(own IS NOT NULL) + {_PRIOR_PEER_COUNT})"
    peer_rate = F.avg(F.expr(leave_one_out_expr)).alias("peer_fate")
    return (
        skew_join(labeled_ties, party_totals, PARTY_KEY, "left")
        .groupBy("id")
        .agg(peer_rate)
    )
