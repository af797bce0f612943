from knotwork import Graph
from knotwork.operators.maintenance import retract_dataset
from knotwork.sources.store import write_graph
from tests.support import rows


def test_remaining_graph_is_sorted_in_small_tasks(large_star, tmp_path):
    nodes = large_star.nodes.selectExpr("*", "if(id = 7, 'old', 'new') AS dataset")
    edges = large_star.edges.selectExpr("*", "'new' AS dataset")
    remaining, removed = retract_dataset(Graph(nodes, edges), "old")
    stored = write_graph(remaining, str(tmp_path / "graph"))
    assert rows(removed) == [("edges", 7, "lost_end"), ("nodes", 7, "dataset")]
    assert (stored.nodes.count(), stored.edges.count()) == (2000, 1999)
    assert len(stored.edges.inputFiles()) > 1
