"""Tests for majority control, successor detection and officer entity resolution."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

from pyspark.sql import functions as F

from knotwork import Graph, open_graph
from knotwork.algorithms.ownership import majority_control
from knotwork.jobs import companies, models
from knotwork.learning.resolution import resolve_officers
from knotwork.operators.succession import find_successor_entities
from knotwork.sources.store import read_table
from tests.support import EDGES_SCHEMA, NODES_SCHEMA, make_dataframe, read_records, rows


def expected_control(edges: list[dict]) -> list[tuple]:
    shares = defaultdict(dict)
    for edge in sorted(edges, key=lambda edge: edge["id"]):
        holder, company, share = edge["source_id"], edge["target_id"], edge["share_pct"]
        is_holding = edge["edge_type"] == "shareholder_of" and None not in (
            holder,
            company,
            share,
        )
        if is_holding and holder != company and 0 < share <= 100:
            shares[holder][company] = Decimal(repr(share)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
    control = {}
    for controller in list(shares):
        group, next_group = set(), {controller}
        while next_group != group:
            group, share_totals = next_group, Counter()
            for member in group:
                share_totals.update(shares[member])
            next_group = group | {
                company for company, total in share_totals.items() if total > 50
            }
        control |= {
            (controller, company): share_totals[company]
            for company in group - {controller}
        }
    subsidiaries = {
        company
        for controller, company in control
        if (company, controller) not in control
    }
    return sorted(
        (
            parent,
            company,
            float(shares[parent].get(company, 0)),
            float(total),
            parent not in subsidiaries,
        )
        for (parent, company), total in control.items()
    )


def test_majority_control_sums_shares_exactly_and_handles_cycles(spark):
    holdings = [
        *[(1, 2, 10.0), (1, 2, 50.005), (1, 2, float("nan"))],
        *[(1, 3, 30.0), (2, 3, 20.01), (3, 2, 5.0)],
        *[(1, 4, 16.1), (2, 4, 17.8), (3, 4, 16.1)],
        *[
            (5, 6, 60.0),
            (6, 5, 70.0),
            (6, 7, 51.0),
            (7, 7, 90.0),
            (8, 7, 101.0),
            (None, 7, 80.0),
        ],
        (7, 9, 100.0),
    ]
    edges = [
        (i, src, dst, "shareholder_of", share)
        for i, (src, dst, share) in enumerate(holdings)
    ]
    assert rows(
        majority_control(
            make_dataframe(spark, edges, f"{EDGES_SCHEMA}, share_pct double")
        )
    ) == [
        (1, 2, 50.01, 55.01, True),
        (1, 3, 30.0, 50.01, True),
        (5, 6, 60.0, 60.0, True),
        (5, 7, 0.0, 51.0, True),
        (5, 9, 0.0, 100.0, True),
        (6, 5, 70.0, 70.0, True),
        (6, 7, 51.0, 51.0, True),
        (6, 9, 0.0, 100.0, True),
        (7, 9, 100.0, 100.0, False),
    ]


def test_majority_control_matches_reference_implementation(spark, rough_folder):
    expected = expected_control(read_records(rough_folder, "edges"))
    assert (
        expected and rows(companies.majority_control(spark, rough_folder)) == expected
    )


def test_finds_successors_including_via_high_degree_officers(spark):
    rng = random.Random(0)
    base_date = date(1969, 6, 1)
    dates = [
        None,
        *(base_date + timedelta(n) for n in (-366, -365, -1, 0, 1, 214, 365, 366, 730)),
    ]
    lifespans = {entity: rng.choices(dates, k=2) for entity in range(80)}
    boards = {
        entity: rng.choices(range(-9, 0), range(1, 10), k=entity % 6)
        for entity in lifespans
    }
    expected = [
        (a, b, lifespans[a][1], gap, shared_count)
        for a, b in permutations(lifespans, 2)
        if lifespans[a][1]
        and lifespans[b][0]
        and 0 <= (gap := (lifespans[b][0] - lifespans[a][1]).days) <= 365
        if (shared_count := len({*boards[a]} & {*boards[b]})) >= 2
    ]
    nodes = [
        (entity, "Shell", "entity", *lifespan) for entity, lifespan in lifespans.items()
    ]
    appointments = [
        (officer, entity) for entity, board in boards.items() for officer in board
    ]
    graph = Graph(
        make_dataframe(
            spark,
            nodes,
            f"{NODES_SCHEMA}, incorporation_date date, struck_off_date date",
        ),
        make_dataframe(
            spark,
            [(i, *pair, "officer_of") for i, pair in enumerate(appointments)],
            EDGES_SCHEMA,
        ),
    )
    assert expected and rows(find_successor_entities(graph, tile_side=3)) == expected


def test_resolved_parties_agree_with_same_as_edges_and_holdout_labels(
    spark, medium_folder
):
    resolved = rows(models.resolve_officers(spark, medium_folder))
    party_ids = {officer: party_id for officer, party_id, _ in resolved}
    sizes = Counter(party_ids.values())
    officers = {
        n["id"]
        for n in read_records(medium_folder, "nodes")
        if n["node_type"] == "officer"
    }
    assert [row[0] for row in resolved] == sorted(officers)
    assert all(
        party_ids[party] == party <= officer and sizes[party] == size
        for officer, party, size in resolved
    )

    def get_match_flags(pairs) -> list[bool]:
        distinct_pairs = {
            frozenset(pair) for pair in pairs if len({*pair} & officers) == 2
        }
        return [party_ids[a] == party_ids[b] for a, b in distinct_pairs]

    edges = read_records(medium_folder, "edges")
    labeled_pairs = read_records(medium_folder, "node_pairs")
    positives = get_match_flags(
        (e["source_id"], e["target_id"]) for e in edges if e["edge_type"] == "same_as"
    )
    holdout = [p for p in labeled_pairs if p["pair_id"] % 5 == 0]
    negatives = get_match_flags(
        (p["from_id"], p["to_id"]) for p in holdout if p["same_party"] is False
    )
    assert sum(positives) >= 0.8 * len(positives)
    assert sum(negatives) <= 0.1 * len(negatives)
    assert sum(size * (size - 1) // 2 for size in sizes.values()) <= 4 * len(positives)


def test_same_name_officers_with_lower_ids_do_not_prevent_a_match(spark):
    # All names and typos are synthetic.
    names = (
        ["Orvel Quandry"] * 2
        + ["ORSEL QUANDRY"]
        + ["Ana Tilbor"] * 150
        + ["Ana Tilbur"]
    )
    appointments, labeled_pairs = [(1, 9001), (2, 9001), (152, 9002), (153, 9002)], []
    # Labeled pairs vary in spelling, name frequency and degree, but only a shared entity predicts a match.
    for case in range(48):
        first_id, is_match = len(names), case % 2 == 0
        name = f"Judged {case} {case} {case}"
        names += [name, name + "e" * (case // 2 % 2)] + [name] * (case // 4 % 2 * 5)
        appointments += [
            (first_id + n, 7000 + first_id + n) for n in range(case // 8 % 2 * 2)
        ]
        appointments += [
            (first_id, 5000 + case),
            (first_id + 1, (5000 if is_match else 6000) + case),
        ]
        labeled_pairs.append((5 * case + 1, first_id, first_id + 1, is_match))
    nodes = [(n, name, "officer", "XVM", "a") for n, name in enumerate(names)]
    nodes += [
        (n, f"Firm {n}", "entity", "XVM", "a")
        for n in {entity for _, entity in appointments}
    ]
    graph = Graph(
        make_dataframe(
            spark, nodes, f"{NODES_SCHEMA}, country_codes string, dataset string"
        ),
        make_dataframe(
            spark,
            [(i, *pair, "officer_of") for i, pair in enumerate(appointments)],
            EDGES_SCHEMA,
        ),
    )
    labels = make_dataframe(
        spark,
        labeled_pairs,
        "pair_id long, from_id long, to_id long, same_party boolean",
    )
    matched = resolve_officers(graph, labels).filter("id < 154 AND party_size > 1")
    assert rows(matched) == [(1, 1, 2), (2, 1, 2), (152, 152, 2), (153, 152, 2)]


def test_same_as_edges_and_holdout_labels_do_not_leak_into_resolution(
    spark, rough_folder
):
    graph = open_graph(spark, rough_folder)
    labels = read_table(spark, rough_folder, "node_pairs")
    spurious_edges = graph.edges.withColumns(
        {"edge_type": F.lit("SAME_AS "), "target_id": F.lit(1)}
    )
    edges = graph.edges.filter("edge_type IS DISTINCT FROM 'same_as'").union(
        spurious_edges
    )
    flipped_labels = labels.withColumn(
        "same_party", F.expr("same_party != (pair_id % 5 = 0)")
    )
    result = resolve_officers(Graph(graph.nodes, edges), flipped_labels)
    assert rows(result) == rows(resolve_officers(graph, labels))


def test_empty_graph_returns_empty_results(spark, small_folder):
    nodes, edges, labels = (
        read_table(spark, small_folder, name).limit(0)
        for name in ("nodes", "edges", "node_pairs")
    )
    assert majority_control(edges).isEmpty()
    assert find_successor_entities(Graph(nodes, edges)).isEmpty()
    assert resolve_officers(Graph(nodes, edges), labels).isEmpty()
