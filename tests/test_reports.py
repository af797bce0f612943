"""Tests for approximate reports against exact results, and for report edge cases."""

import math
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest

from knotwork.algorithms.similarity import near_duplicate_texts
from knotwork.jobs import quality
from knotwork.operators import officers, timeline
from knotwork.operators.quality import profile_columns
from tests.brute_force import normalize_name
from tests.support import EDGES_SCHEMA, make_dataframe, make_graph, read_records, rows

DATED_EDGES_SCHEMA = f"{EDGES_SCHEMA}, start_date date, end_date date"


def similar_pairs(texts: set[str], threshold: float) -> dict[tuple, float]:
    trigrams = {
        t: {t[i : i + 3] for i in range(len(t) - 2)}
        for t in sorted(texts)
        if len(t) >= 3
    }
    similarities = {}
    for (a, grams_a), (b, grams_b) in combinations(trigrams.items(), 2):
        overlap = len(grams_a & grams_b)
        if (
            similarity := overlap / (len(grams_a) + len(grams_b) - overlap)
        ) >= threshold:
            similarities[a, b] = similarity
    return similarities


def test_near_duplicate_addresses_have_exact_scores_and_high_recall(
    spark, medium_folder
):
    nodes = read_records(medium_folder, "nodes")
    texts = {
        normalize_name(n["display_name"] or "")
        for n in nodes
        if n["node_type"] == "address"
    }
    expected = similar_pairs(texts, 0.8)
    actual = rows(quality.near_duplicate_addresses(spark, medium_folder))
    assert all(expected[a, b] == similarity for a, b, similarity in actual)
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected) > 20


def test_near_duplicates_compare_full_text_by_code_point(spark):
    long_text = " ".join(f"lot {number}" for number in range(900))
    texts = {
        "ab",
        "aaa",
        "aaaa",
        "𠀋ロケソノタチツテトナニ",
        "𠀌ロケソノタチツテトナニ",
        long_text,
        long_text + " b",
    }
    texts.add(long_text[:2000] + " ".join(f"bay {number:x}x" for number in range(900)))
    actual = near_duplicate_texts(
        make_dataframe(spark, [(text,) for text in [*texts, None]], "text string")
    )
    assert {(a, b): similarity for a, b, similarity in rows(actual)} == similar_pairs(
        texts, 0.8
    )


def test_distinct_counts_are_estimated_within_five_percent(spark, medium_folder):
    links = defaultdict(list)
    for edge in read_records(medium_folder, "edges"):
        link = (edge["source_id"], edge["target_id"])
        dataset = edge["dataset"]
        if None not in link:
            links["type", dataset, edge["edge_type"]].append(link)
            links["dataset", dataset, None].append(link)
            links["all", None, None].append(link)
    summary = rows(quality.approx_graph_summary(spark, medium_folder))
    assert len(summary) == len(links)
    for row in summary:
        group = links[row[:3]]
        exact_counts = [len(set(column)) for column in (*zip(*group), group)]
        assert row[3] == len(group)
        assert list(row[4:]) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_degree_quantiles_are_within_rank_error_tolerance(spark, medium_folder):
    degrees = defaultdict(list)
    for node_type, degree, count in rows(
        quality.degree_distribution(spark, medium_folder)
    ):
        degrees[node_type] += [degree] * count
    actual = rows(quality.approx_degree_quantiles(spark, medium_folder))
    assert [row[:3] for row in actual] == [
        (node_type, len(d), d[-1]) for node_type, d in degrees.items()
    ]
    for node_type, count, _, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99, 0.999), estimates, strict=True):
            ranks = [
                rank
                for rank, d in enumerate(degrees[node_type], start=1)
                if d == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks)
                <= 0.0005 * count + 1
            )


def test_officer_tenures_merge_adjacent_intervals_and_split_on_gaps(spark):
    intervals = [
        (1, 10),
        (2, 3),
        (11, 12),
        (14, 14),
        (16, None),
        (20, 21),
        (9, 8),
        (None, 5),
    ]
    edges = [
        (edge_id, 1, 2, "officer_of", *(day and date(2020, 1, day) for day in interval))
        for edge_id, interval in enumerate(intervals)
    ]
    edges.append((99, 1, 3, "officer_of", date(2020, 1, 1), date.max))
    assert rows(
        timeline.officer_tenures(make_dataframe(spark, edges, DATED_EDGES_SCHEMA))
    ) == [
        (1, 2, date(2020, 1, 1), date(2020, 1, 12), 3),
        (1, 2, date(2020, 1, 14), date(2020, 1, 14), 1),
        (1, 2, date(2020, 1, 16), None, 2),
        (1, 3, date(2020, 1, 1), date.max, 1),
    ]


def test_counts_active_edges_when_year_range_exceeds_one_bitmask(spark):
    edges = [
        (1, 1, 2, None, date(1850, 6, 1), date(1970, 12, 31)),
        (2, 1, None, None, date(1961, 12, 31), date(1990, 12, 30)),
        (3, 1, 3, None, date(2029, 1, 1), None),
    ]
    actual = timeline.links_in_force_by_year(
        make_dataframe(spark, edges, DATED_EDGES_SCHEMA), 1900, 2030
    )
    counts_by_range = {
        (1900, 1960): (1, 1, 1),
        (1961, 1970): (2, 1, 1),
        (1971, 1989): (1, 1, 0),
    }
    counts_by_range[2029, 2030] = (1, 1, 1)
    assert rows(actual) == [
        (date(year, 12, 31), None, *counts)
        for (first_year, last_year), counts in counts_by_range.items()
        for year in range(first_year, last_year + 1)
    ]


def test_identical_boards_exclude_supersets(spark):
    boards = {10: [1, 2], 11: [2, 1, 1], 12: [1, 2, 3], 13: [4], 14: [4], 15: [0, 3]}
    appointments = [
        (officer, entity) for entity, board in boards.items() for officer in board
    ]
    groups = officers.identical_boards(
        make_graph(spark, appointments, "officer_of").edges
    )
    assert rows(groups) == [(10, 10, 2, 2), (11, 10, 2, 2)]


def test_profile_columns_handles_special_values_and_empty_table(spark):
    records = [(0.0, "", None), (-0.0, "𠀋𠀋", None), (math.nan, None, None)]
    df = make_dataframe(spark, records, "`x.y` double, text string, blank string")
    assert rows(profile_columns(df)) == [
        ("blank", 3, 3, 0, 0, None),
        ("text", 3, 1, 2, 1, 2),
        ("x.y", 3, 1, 1, 2, None),
    ]
    assert rows(profile_columns(df.limit(0)))[0] == ("blank", 0, 0, 0, 0, None)
