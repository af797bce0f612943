"""Tests for node lookup by user-supplied ID."""

import pytest

from knotwork import lookup_node, lookup_nodes
from knotwork.functions.ids import read_node_ref
from tests.support import NODES_SCHEMA, make_dataframe, rows

REFS = {
    "7": 7,
    "007": 7,
    "0" * 5000 + "7": 7,
    "0": 0,
    "9223372036854775807": 2**63 - 1,
    "9223372036854775808": None,
    "9" * 5000: None,
    **dict.fromkeys(
        ["", "-8", "+7", " 7", "7\n", "7.0", "7e0", "７", "²", "invalid123", None]
    ),
}


def test_single_and_batch_lookups_parse_ids_consistently(spark, awkward_graph):
    refs = make_dataframe(spark, enumerate(REFS), "n int, node_ref string")
    results = rows(
        lookup_nodes(awkward_graph.nodes, refs), "n", "id", "found", "display_name"
    )
    assert [row[1:] for row in results] == [
        (node_id, node_id == 7, "ÉCOLE" if node_id == 7 else None)
        for node_id in REFS.values()
    ]
    assert {ref: read_node_ref(ref) for ref in REFS} == REFS


def test_lookup_returns_properties_struct_with_nan_as_null(awkward_graph):
    (node,) = lookup_node(awkward_graph.nodes, "2").collect()
    assert node.asDict(recursive=True) == {
        "id": 2,
        "node_type": "company",
        "display_name": "A_b",
        "properties": {"score": None},
    }


@pytest.mark.parametrize("ref", ["99999999", "invalid123", "-8", None, 2**70])
def test_unknown_or_invalid_id_returns_no_rows(awkward_graph, ref):
    assert lookup_node(awkward_graph.nodes, ref).isEmpty()


def test_integer_id_is_used_without_parsing(awkward_graph):
    assert rows(lookup_node(awkward_graph.nodes, -8), "display_name") == [("Negative",)]


def test_duplicate_id_returns_first_row_in_sort_order(spark):
    duplicates = [
        (1, "A", None, 0.0, {"k": 0}),
        (1, None, "entity", 0.0, {"k": 1}),
        (1, "B", "entity", float("nan"), {"k": 2}),
        (1, "B", "entity", 5.0, {"k": 3}),
        (1, "a", "entity", 0.0, {"k": 4}),
        (1, "A", "officer", 0.0, {"k": 5}),
    ]
    nodes = make_dataframe(
        spark,
        duplicates,
        f"{NODES_SCHEMA}, `share.capital` double, tags map<string,int>",
    )
    assert rows(lookup_node(nodes, 1)) == [(1, "entity", "B", (5.0, {"k": 3}))]
    batch_result = lookup_nodes(
        nodes, make_dataframe(spark, [("1",)], "node_ref string")
    )
    assert rows(batch_result) == [(1, True, "entity", "B", 5.0, {"k": 3})]


def test_batch_lookup_accepts_integer_ids_in_custom_column(spark, awkward_graph):
    results = lookup_nodes(
        awkward_graph.nodes, make_dataframe(spark, [(-8,), (9,)], "id int"), "id"
    )
    expected = [(-8, True, "Negative"), (9, False, None)]
    assert rows(results, "id", "found", "display_name") == expected
    assert rows(lookup_node(awkward_graph.nodes, -8), "display_name") == [("Negative",)]
