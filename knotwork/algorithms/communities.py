"""Modularity-based community detection."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.components import (
    compose_labels,
    labels_from_pointers,
    add_group_id_and_size,
)
from knotwork.operators.topology import SimpleGraph, symmetrize_links
from knotwork.plans.joins import attach, skew_join
from knotwork.plans.partitions import small_tasks
from knotwork.plans.staging import discard, restaged, staged


class _Level(NamedTuple):
    """The communities at one level. A community's volume is the sum of its members' degrees."""

    communities: DataFrame
    total_volume: int | None
    modularity: float | None


def find_communities(graph: SimpleGraph, min_gain: float = 0.02) -> DataFrame:
    """Return each `id` with its `community_id` (the smallest member id) and `community_size`.

    Each node starts in its own community. At each level, communities merge into their closest
    neighbors in parallel and are contracted to single nodes, until the modularity gain is at most
    `min_gain`. A level that lowers modularity is rolled back. The result is deterministic.
    """
    links = graph.links.withColumn("weight", F.lit(1))
    label_maps = [graph.ids.selectExpr("id", "id AS label")]
    with small_tasks(links.sparkSession):
        level = _compute_level_stats(links)
        while level.total_volume:
            label_map = _select_merges(level)
            contracted = _contract_graph(links, label_map)
            links = (
                restaged(links, contracted)
                if len(label_maps) > 1
                else staged(contracted)
            )
            prev_level, level = level, _compute_level_stats(links)
            discard(prev_level.communities)
            gain = level.modularity - prev_level.modularity
            if gain > 0:
                label_maps.append(label_map)
            if gain <= min_gain:
                break
        return add_group_id_and_size(
            compose_labels(label_maps), "community_id", "community_size"
        )


def _compute_level_stats(links: DataFrame) -> _Level:
    """Compute each community's `volume` and `closest` neighbor, plus total volume and modularity.

    The closest neighbor has the highest link weight relative to its volume, so it is rarely a hub.
    """
    adjacency = symmetrize_links(links, "weight")
    volumes = adjacency.groupBy("id").agg(F.sum("weight").alias("volume"))
    neighbor_score = F.struct(
        F.expr("weight / neighbor_volume AS share"),
        F.expr("xxhash64(id ^ neighbor_id) AS lot"),
        "neighbor_id",
        "neighbor_volume",
        "weight",
    )
    communities = staged(
        attach(adjacency, volumes, "neighbor_id")
        .groupBy("id")
        .agg(
            F.sum("weight").alias("volume"),
            F.expr("sum(if(id = neighbor_id, weight, 0)) AS inside"),
            F.max(F.when(F.col("id") != F.col("neighbor_id"), neighbor_score)).alias(
                "closest"
            ),
        )
    )
    modularity = "sum(inside) / sum(volume) - sum(pow(volume, 2)) / pow(sum(volume), 2)"
    return _Level(
        communities, *communities.selectExpr("sum(volume)", modularity).first()
    )


def _select_merges(level: _Level) -> DataFrame:
    """Return labels that merge communities into their closest neighbors.

    A merge is accepted only if it increases modularity even when all other candidates for the same
    neighbor merge too. This stops a hub from absorbing every community that is loosely linked to it.
    """
    candidates = level.communities.select("id", "volume", "closest.*")
    candidate_volumes = candidates.groupBy("neighbor_id").agg(
        F.sum("volume").alias("suitor_volume")
    )
    merged_volume = F.expr("neighbor_volume + suitor_volume - volume")
    improves_modularity = (
        F.col("weight") / F.col("volume") > merged_volume / level.total_volume
    )
    merge_target = F.when(improves_modularity, F.col("neighbor_id")).otherwise(
        F.col("id")
    )
    with_volumes = skew_join(candidates, candidate_volumes, "neighbor_id", "left")
    return labels_from_pointers(with_volumes.select("id", merge_target.alias("pick")))


def _contract_graph(links: DataFrame, labels: DataFrame) -> DataFrame:
    label_cols = ("low_label", "high_label")
    return (
        attach(links, labels, "low", "high")
        .groupBy(
            F.least(*label_cols).alias("low"), F.greatest(*label_cols).alias("high")
        )
        .agg(F.sum("weight").alias("weight"))
    )
