from knotwork import SimpleGraph
from knotwork.algorithms import communities
from knotwork.plans.staging import staged
from tests.support import rows


def test_communities_are_computed_in_small_tasks(large_star, monkeypatch):
    def spy_staged(df):
        staged_df = staged(df)
        file_counts.append(len(staged_df.inputFiles()))
        return staged_df

    file_counts = []
    graph = SimpleGraph.of(large_star)
    monkeypatch.setattr(communities, "staged", spy_staged)
    assert rows(communities.find_communities(graph)) == [
        (n, 0, 2001) for n in range(2001)
    ]
    assert len(graph.links.inputFiles()) > 1 and file_counts[0] > 1
