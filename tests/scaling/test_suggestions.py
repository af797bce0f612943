from unittest.mock import Mock

from knotwork.learning import links
from tests.support import EDGES_SCHEMA, make_dataframe, make_graph, rows


def test_candidate_lists_avoid_fallback_for_low_degree_officers_near_hub(
    spark, monkeypatch
):
    entities = range(2000, 3100)
    edge_rows = [(entity - 2000, entity, "officer_of") for entity in entities]
    edge_rows += [(entity, 9000, "registered_address") for entity in entities]
    edges = make_dataframe(
        spark, [(n, *edge) for n, edge in enumerate(edge_rows)], EDGES_SCHEMA
    )
    monkeypatch.setattr(links, "_read_heads", Mock(side_effect=AssertionError))
    expected = [
        (linked_entity - 2000, rank, entity, 1 / (2 * len(entities)))
        for linked_entity in entities
        for rank, entity in enumerate(
            [e for e in entities[:11] if e != linked_entity][:10], 1
        )
    ]
    assert rows(links.suggest_appointments(edges)) == expected


def test_candidate_lists_avoid_fallback_when_appointments_exceed_merge_limit(
    spark, monkeypatch
):
    appointments = [
        *((1, entity) for entity in range(100, 1300)),
        (2, 100),
        (2, 50),
        (2, 51),
    ]
    monkeypatch.setattr(links, "_read_heads", Mock(side_effect=AssertionError))
    result = links.suggest_appointments(
        make_graph(spark, appointments, "officer_of").edges, k=2
    )
    expected = [(1, 1, 50), (1, 2, 51), (2, 1, 101), (2, 2, 102)]
    assert rows(result) == [
        (*suggestion, 1 / (1200 * 2 * 3)) for suggestion in expected
    ]
