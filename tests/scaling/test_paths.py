from knotwork import Graph
from knotwork.operators import lookup, patterns
from tests.support import EDGES_SCHEMA, NODES_SCHEMA, make_dataframe, rows


def test_address_names_are_joined_before_path_fan_out(spark, monkeypatch):
    def spy_with_names(df, labels, **names):
        assert "address_name" not in names or df.count() <= 2
        return lookup.with_names(df, labels, **names)

    edge_rows = [(officer, 30, "officer_of") for officer in range(30)]
    edge_rows += [(30, 31, "registered_address"), (4, 31, "registered_address")]
    nodes = make_dataframe(
        spark, [(n, f"N{n}", "entity") for n in range(32)], NODES_SCHEMA
    )
    edges = make_dataframe(
        spark, [(n, *edge) for n, edge in enumerate(edge_rows)], EDGES_SCHEMA
    )
    monkeypatch.setattr(patterns, "with_names", spy_with_names)
    expected = [(n, 30, 31, f"N{n}", "N30", "N31", n == 4) for n in range(30)]
    assert rows(patterns.officer_address_paths(Graph(nodes, edges))) == expected


def test_address_name_lookup_skips_parties_without_officers(spark, monkeypatch):
    def spy_with_names(df, labels, **names):
        assert "address_name" not in names or rows(df) == [(1, 2)]
        return lookup.with_names(df, labels, **names)

    edge_rows = [
        (0, 1, "officer_of"),
        *((party, 2, "registered_address") for party in (0, 1, 3)),
    ]
    nodes = make_dataframe(
        spark, [(n, f"N{n}", "entity") for n in range(4)], NODES_SCHEMA
    )
    edges = make_dataframe(
        spark, [(n, *edge) for n, edge in enumerate(edge_rows)], EDGES_SCHEMA
    )
    monkeypatch.setattr(patterns, "with_names", spy_with_names)
    paths = patterns.officer_address_paths(Graph(nodes, edges))
    assert rows(paths) == [(0, 1, 2, "N0", "N1", "N2", True)]


def test_paths_ignore_duplicates_and_dangling_edges_but_keep_null_names(spark):
    nodes = [
        (1, "Zoe", "officer"),
        (1, "Abe", None),
        (1, None, "officer"),
        (2, None, None),
    ]
    nodes += [
        (3, "Firm", "entity"),
        (3, "Firm", "entity"),
        (4, "Quay", "address"),
        (5, "", None),
    ]
    appointments = [
        (1, 3),
        (1, 3),
        (2, 3),
        (3, 3),
        (9, 3),
        (None, 3),
        (1, None),
        (1, 8),
    ]
    address_links = [
        (3, 4),
        (3, 4),
        (3, 5),
        (3, 7),
        (3, None),
        (None, 4),
        (8, 4),
        (1, 5),
        (1, 7),
    ]
    edge_rows = [(*appointment, "officer_of") for appointment in appointments] + [
        (4, 3, "OFFICER_OF"),
        (2, 4, None),
    ]
    edge_rows += [(*link, "registered_address") for link in address_links]
    edges = make_dataframe(
        spark, [(n, *edge) for n, edge in enumerate(edge_rows)], EDGES_SCHEMA
    )
    graph = Graph(make_dataframe(spark, nodes, NODES_SCHEMA), edges)
    assert rows(patterns.officer_address_paths(graph)) == [
        (1, 3, 4, "Zoe", "Firm", "Quay", False),
        (1, 3, 5, "Zoe", "Firm", "", True),
        (2, 3, 4, None, "Firm", "Quay", False),
        (2, 3, 5, None, "Firm", "", False),
        (3, 3, 4, "Firm", "Firm", "Quay", True),
        (3, 3, 5, "Firm", "Firm", "", True),
    ]
    assert (
        rows(patterns.officer_address_paths(Graph(graph.nodes, edges.limit(0)))) == []
    )
