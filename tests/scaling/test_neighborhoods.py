from knotwork import Graph
from knotwork.operators import neighbors
from knotwork.plans.ranking import number_within
from tests.support import EDGES_SCHEMA, NODES_SCHEMA, make_dataframe, rows


def test_traversal_does_not_shuffle_redundant_endpoint_columns(
    spark, awkward_graph, shuffled_columns
):
    traversed = neighbors.traverse_edges(
        awkward_graph, make_dataframe(spark, [(6,)], "seed_id bigint")
    )
    assert not any(
        {"source_id", "target_id"} & columns for columns in shuffled_columns(traversed)
    )
    assert rows(traversed) == [
        (8, "owns", 2, 6, "in", 6, 2, "both"),
        (9, "located_at", 6, 4, "out", 6, 4, "both"),
    ]


def test_neighbors_are_ranked_without_edge_endpoints(awkward_graph, monkeypatch):
    def spy_number_within(df, *args):
        assert not {"source", "target"} & set(
            df.schema["edges"].dataType.elementType.names
        )
        return number_within(df, *args)

    monkeypatch.setattr(neighbors, "number_within", spy_number_within)
    edges = [(8, "owns", 2, 6), (9, "located_at", 6, 4)]
    assert rows(neighbors.neighborhood(awkward_graph, 6), "edges") == [(edges,)]


def test_neighborhood_preserves_nulls_duplicates_self_loops_and_empty_responses(spark):
    nodes = [
        (1, "A", "entity"),
        (2, "Z", "entity"),
        (2, "B", "entity"),
        (3, None, None),
    ]
    edges = [
        (1, 1, 2, "owns"),
        (2, 3, 1, None),
        (3, 1, 1, "same_as"),
        (4, 1, None, "owns"),
    ]
    edges += [
        (5, None, 1, "owns"),
        (6, 9, 3, "owns"),
        (6, 9, 3, "owns"),
        (7, 1, 9, "owns"),
    ]
    graph = Graph(
        make_dataframe(spark, nodes, NODES_SCHEMA),
        make_dataframe(spark, edges, EDGES_SCHEMA),
    )
    requests = [
        (1, "both"),
        (1, "in"),
        (1, "in"),
        (1, "up"),
        (1, None),
        (9, "out"),
        (None, "both"),
    ]
    seeds = make_dataframe(spark, requests, "seed_id bigint, direction string")
    a = (1, "entity", "A", ())
    b = (2, "entity", "B", ())
    c = (3, None, None, ())
    owns = (1, "owns", 1, 2)
    untyped = (2, None, 3, 1)
    self_loop = (3, "same_as", 1, 1)
    assert rows(neighbors.neighborhood(graph, seeds, piece_size=2)) == [
        (1, "both", 0, [a, b], [owns, owns, self_loop, self_loop]),
        (1, "both", 1, [c], [untyped]),
        (1, "in", 0, [a, c], [untyped, self_loop]),
        (1, "up", 0, [], []),
        (1, None, 0, [], []),
        (9, "out", 0, [c], [(6, "owns", 9, 3)] * 2),
        (None, "both", 0, [], []),
    ]
    assert rows(neighbors.neighborhood(graph, seeds.limit(0))) == []


def test_neighborhood_preserves_edge_endpoint_data_types(spark, awkward_graph):
    schema = "id bigint, source_id int, target_id bigint, edge_type string"
    graph = Graph(
        awkward_graph.nodes, make_dataframe(spark, [(1, 2, 2**40, "owns")], schema)
    )
    result = neighbors.neighborhood(
        graph, make_dataframe(spark, [(2**40,)], "seed_id bigint")
    )
    expected_type = "array<struct<id:bigint,type:string,source:int,target:bigint>>"
    assert dict(result.dtypes)["edges"] == expected_type
    assert rows(result, "edges") == [([(1, "owns", 2, 2**40)],)]
