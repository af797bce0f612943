from knotwork import Graph
from knotwork.operators.quality import clean_graph
from knotwork.session import default_setting
from tests.support import EDGES_SCHEMA, NODES_SCHEMA, make_dataframe, rows


def test_valid_rows_are_retained_without_shuffle(spark, capsys):
    nodes = [
        (1, "B", "entity"),
        (1, "A", "entity"),
        (2, "C", "officer"),
        (2, "D", None),
    ]
    nodes += [(3, "E", None)]
    edges = [(1, 2, 1, "officer_of"), (2, 3, 1, "officer_of"), (3, 2, 9, "officer_of")]
    with default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        valid, rejected = clean_graph(
            Graph(
                make_dataframe(spark, nodes, NODES_SCHEMA),
                make_dataframe(spark, edges, EDGES_SCHEMA),
            )
        )
        valid.nodes.explain()
        valid.edges.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert (rows(valid.nodes), rows(valid.edges)) == (nodes[1:3], edges[:1])
    expected_node_rejections = [(1, "repeated_id"), (2, "null_type"), (3, "null_type")]
    assert rows(rejected.nodes, "id", "reason") == expected_node_rejections
    assert rows(rejected.edges, "id", "reason") == [
        (2, "missing_source"),
        (3, "missing_target"),
    ]
