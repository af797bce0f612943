"""Tests for ML models, covering holdout accuracy and label leakage."""

import json
import math
import random
from collections import Counter
from datetime import datetime
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from knotwork import Graph, open_graph
from knotwork.jobs import models
from knotwork.learning import duplicates, links, node_types, outliers, strike_off
from knotwork.sources.store import read_table
from knotwork.vocabulary import STRUCTURAL_EDGE_TYPES
from tests import brute_force
from tests.brute_force import roc_auc
from tests.support import (
    EDGES_SCHEMA,
    NODES_SCHEMA,
    make_dataframe,
    make_graph,
    read_records,
    rows,
)


def holdout_auc(scored: list, label: str) -> float:
    positives, negatives = (
        [r.score for r in scored if r.held_out and r[label] is v] for v in (True, False)
    )
    return roc_auc(positives, negatives)


def test_predicts_node_types_for_holdout_ids(spark, medium_folder):
    predictions = models.predict_node_type(spark, medium_folder).collect()
    nodes = read_records(medium_folder, "nodes")
    labeled_ids = {node["id"] for node in nodes if node["node_type"]}
    expected_ids = {
        node["id"]
        for node in nodes
        if node["id"] % 5 == 0 or node["id"] not in labeled_ids
    }
    assert sorted(row.id for row in predictions) == sorted(expected_ids)
    assert all(row.predicted_type and 0 <= row.confidence <= 1 for row in predictions)
    assert (
        fmean(
            row.predicted_type == row.known_type
            for row in predictions
            if row.known_type
        )
        > 0.95
    )


def test_holdout_node_types_do_not_leak_into_predictions(spark, rough_folder):
    graph = open_graph(spark, rough_folder)
    relabeled = graph.nodes.withColumn(
        "node_type", F.expr("if(id % 5 = 0, 'vessel', node_type)")
    )
    before, after = (
        rows(
            node_types.predict_node_types(Graph(nodes, graph.edges)).drop("known_type")
        )
        for nodes in (graph.nodes, relabeled)
    )
    assert before == after


def test_duplicate_party_scores_exceed_holdout_auc_threshold(spark, medium_folder):
    scored = models.match_duplicate_parties(spark, medium_folder).collect()
    assert len(scored) == len(read_records(medium_folder, "node_pairs"))
    assert all(0 <= row.score <= 1 for row in scored)
    assert holdout_auc(scored, "same_party") > 0.88


def test_duplicate_scores_ignore_pair_order_same_as_edges_and_holdout_labels(
    spark, rough_folder
):
    graph = open_graph(spark, rough_folder)
    pairs = read_table(spark, rough_folder, "node_pairs")
    leaky_edges = pairs.filter("same_party").selectExpr(
        "-pair_id AS id",
        "from_id AS source_id",
        "to_id AS target_id",
        "' Same_As ' AS edge_type",
    )
    leaky_graph = Graph(
        graph.nodes, graph.edges.unionByName(leaky_edges, allowMissingColumns=True)
    )
    flipped_pairs = pairs.selectExpr(
        "pair_id",
        "to_id from_id",
        "from_id to_id",
        "same_party != (pair_id % 5 = 0) same_party",
    )
    before = dict(
        rows(duplicates.score_duplicate_pairs(graph, pairs), "pair_id", "score")
    )
    after = dict(
        rows(
            duplicates.score_duplicate_pairs(leaky_graph, flipped_pairs),
            "pair_id",
            "score",
        )
    )
    assert after == pytest.approx(before)


def test_strike_off_scores_exceed_holdout_auc_threshold(spark, medium_folder):
    scored = models.strike_off_risk(spark, medium_folder).collect()
    nodes = read_records(medium_folder, "nodes")
    struck_off_ids = {node["id"] for node in nodes if node["struck_off_date"]}
    entity_ids = {node["id"] for node in nodes if node["node_type"] == "entity"}
    labels = [(node, node % 5 == 0, node in struck_off_ids) for node in entity_ids]
    assert sorted(row[:3] for row in scored) == sorted(labels)
    assert all(0 <= row.score <= 1 for row in scored)
    assert holdout_auc(scored, "struck_off") > 0.7


def test_strike_off_scores_ignore_status_notes_and_holdout_dates(spark, rough_folder):
    graph = open_graph(spark, rough_folder)
    masked = graph.nodes.withColumns(
        {
            "status": F.lit("live"),
            "note": F.lit(""),
            "struck_off_date": F.expr("if(id % 5 = 0, NULL, struck_off_date)"),
        }
    )
    before, after = (
        dict(rows(strike_off.strike_off_risk(Graph(nodes, graph.edges)), "id", "score"))
        for nodes in (graph.nodes, masked)
    )
    assert after == pytest.approx(before)


def test_link_prediction_recalls_future_appointments(spark, medium_folder):
    past_links, future_links = set(), set()
    for edge in read_records(medium_folder, "edges"):
        link = (edge["source_id"], edge["target_id"])
        recorded_at = edge["recorded_at"]
        if edge["edge_type"] == "officer_of" and None not in link:
            (
                future_links
                if recorded_at and recorded_at >= datetime(2025, 11, 1)
                else past_links
            ).add(link)
    officers, entities = map(set, zip(*past_links))
    new_links = {
        (o, e) for o, e in future_links - past_links if o in officers and e in entities
    }
    predictions = models.predict_officer_links(spark, medium_folder)
    predicted_links = set(rows(predictions, "officer_id", "entity_id"))
    assert not predicted_links & past_links
    assert all(
        officer in officers and entity in entities
        for officer, entity in predicted_links
    )
    assert len(new_links & predicted_links) / len(new_links) > 0.5


@pytest.mark.parametrize("hub_degree", [3, 1000])
def test_suggestions_match_brute_force_regardless_of_hub_threshold(spark, hub_degree):
    rng = random.Random(2)
    appointments = {(rng.randrange(30), rng.randrange(20, 160)) for _ in range(150)}
    appointments |= {(1, entity) for entity in range(100, 150)} | {
        (n, 25) for n in range(0, 24, 2)
    }
    adjacency, (officers, entities) = brute_force.build_adjacency(appointments), map(
        set, zip(*appointments)
    )
    expected = []
    for officer in sorted(officers):
        min_costs, walks = {}, [
            (node, len(adjacency[officer])) for node in adjacency[officer]
        ]
        for _ in range(3):
            for node, cost in walks:
                if (
                    node in entities
                    and node != officer
                    and (officer, node) not in appointments
                ):
                    min_costs[node] = min(cost, min_costs.get(node, cost))
            walks = [
                (dst, n * len(adjacency[src]))
                for src, n in walks
                for dst in adjacency[src]
            ]
        top_nodes = sorted(min_costs, key=lambda node: (min_costs[node], node))[:10]
        expected += [
            (officer, rank, node, 1 / min_costs[node])
            for rank, node in enumerate(top_nodes, 1)
        ]
    edges = make_graph(spark, appointments, "officer_of").edges
    assert rows(links.suggest_appointments(edges, hub_degree=hub_degree)) == expected


def test_suggestions_via_hub_use_lowest_entity_ids(spark):
    hub_appointments = [(1, entity) for entity in range(100, 120)]
    edges = make_graph(
        spark, [*hub_appointments, (2, 100), (2, 102)], "officer_of"
    ).edges
    suggestions = rows(links.suggest_appointments(edges, k=3, hub_degree=5))
    assert [row[:3] for row in suggestions] == [(2, 1, 101), (2, 2, 103), (2, 3, 104)]
    assert [row[3] for row in suggestions] == pytest.approx([1 / 2 / 2 / 20] * 3)


def test_role_clusters_are_compact_and_report_centroid_distances(spark, medium_folder):
    counts = Counter(
        (edge[endpoint], endpoint, edge["edge_type"])
        for edge in read_records(medium_folder, "edges")
        for endpoint in ("source_id", "target_id")
    )
    feature_keys = [
        (endpoint, kind)
        for endpoint in ("source_id", "target_id")
        for kind in STRUCTURAL_EDGE_TYPES
    ]
    assignments = rows(models.node_role_clusters(spark, medium_folder))
    ids, clusters, distances = map(np.array, zip(*assignments))
    assert list(ids) == sorted(
        {node["id"] for node in read_records(medium_folder, "nodes")}
    )
    features = np.log1p([[counts[node, *key] for key in feature_keys] for node in ids])
    cluster_ids, cluster_indices = np.unique(clusters, return_inverse=True)
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in cluster_ids]
    )
    centroid_distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert set(cluster_ids) <= set(range(8))
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(ids)), cluster_indices]
    )
    assert (distances**2).sum() / ((features - features.mean(axis=0)) ** 2).sum() < 0.3
    assert (centroid_distances.argmin(axis=1) == cluster_indices).mean() > 0.98


def test_neighbor_embeddings_have_higher_cosine_similarity(spark, medium_folder):
    adjacency = brute_force.load_adjacency(medium_folder)
    degrees = {
        node: len(neighbors) for node, neighbors in adjacency.items() if neighbors
    }
    embeddings = models.node_embeddings(spark, medium_folder).collect()
    assert {row.id: row.neighbor_count for row in embeddings} == degrees
    vectors = {row.id: json.loads(row.embedding) for row in embeddings}
    assert all(
        len(v) == 32 and abs(math.hypot(*v) - 1) < 1e-5 for v in vectors.values()
    )
    rng, ids = random.Random(5), list(degrees)
    sampled_pairs = [rng.sample(ids, 2) for _ in range(20_000)]
    edge_scores = [
        math.sumprod(vectors[a], vectors[b]) for a in ids for b in adjacency[a]
    ]
    non_edge_scores = [
        math.sumprod(vectors[a], vectors[b])
        for a, b in sampled_pairs
        if b not in adjacency[a]
    ]
    assert roc_auc(edge_scores, non_edge_scores) > 0.9


def test_outliers_are_scored_within_each_jurisdiction(spark):
    boards = {**dict.fromkeys(range(1, 10), ("AAA", 1)), 10: ("AAA", 5), 11: (None, 0)}
    boards |= dict.fromkeys(range(20, 25), ("BBB", 5))
    nodes = [
        (entity, f"Entity {entity}", "entity", jurisdiction)
        for entity, (jurisdiction, _) in boards.items()
    ]
    appointments = [
        (100 * e + i, e) for e, (_, size) in boards.items() for i in range(size)
    ]
    edges = [
        (officer, officer, entity, "officer_of") for officer, entity in appointments
    ]
    graph = Graph(
        make_dataframe(spark, nodes, f"{NODES_SCHEMA}, jurisdiction string"),
        make_dataframe(spark, edges, EDGES_SCHEMA),
    )
    ranked = outliers.unusual_structures(graph)
    first, *rest = rows(ranked, "lead_rank", "id", "score", "main_reason")
    assert first == (1, 10, pytest.approx(math.log(10)), "officer_count")
    inlier_ids = sorted(boards.keys() - {10})
    assert rest == [
        (rank, entity, 0.0, None) for rank, entity in enumerate(inlier_ids, start=2)
    ]
