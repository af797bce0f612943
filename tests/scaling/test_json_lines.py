import pytest

from knotwork import Graph
from knotwork.sources.json_lines import write_json_lines
from tests.support import EDGES_SCHEMA, make_dataframe, rows


def test_written_lines_are_not_reserialized_or_parsed(awkward_graph, tmp_path, capsys):
    write_json_lines(awkward_graph, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Scan") == plan.count("FileScan text") == 2
    assert "from_json" not in plan


@pytest.mark.parametrize(
    "id_type, stored, returned",
    [
        ("bigint", [-(2**63), 0, 7, 7, None], [-(2**63), 0, 7, 7, None]),
        ("string", ["7", "a:1,b", ""], [None] * 3),
        ("double", [1.0, float("nan")], [None] * 2),
    ],
)
def test_lines_include_ids_only_for_integer_types(
    spark, tmp_path, id_type, stored, returned
):
    # The synthetic name mimics the start of a JSON line.
    nodes = [('\n{"id":5,', None, node_id) for node_id in stored]
    schema = f"display_name string, node_type string, id {id_type}"
    graph = Graph(
        make_dataframe(spark, nodes, schema), make_dataframe(spark, [], EDGES_SCHEMA)
    )
    lines = write_json_lines(graph, str(tmp_path))
    assert rows(lines, "table_name", "id") == [
        ("nodes", node_id) for node_id in returned
    ]
