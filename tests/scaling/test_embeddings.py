from itertools import pairwise

import numpy as np
import pytest

from knotwork.learning import embeddings
from knotwork.plans.joins import skew_join
from tests import brute_force
from tests.support import rows, make_simple_graph


def test_vectors_are_joined_to_links_only_for_high_degree_nodes(spark, monkeypatch):
    def spy_skew_join(left, right, *args):
        if any("float" in dtype for _, dtype in right.dtypes):
            row_counts.append(left.count())
        return skew_join(left, right, *args)

    row_counts = []
    ids = [n * 3**25 for n in range(-50, 50)]
    links = [*pairwise(ids), *((1, neighbor) for neighbor in ids[:40])]
    graph = make_simple_graph(spark, links)
    first_step = dict(
        rows(embeddings.node_embeddings(graph, steps=1), "id", "embedding")
    )
    monkeypatch.setattr(embeddings, "skew_join", spy_skew_join)
    second_step = dict(rows(embeddings.node_embeddings(graph), "id", "embedding"))
    for node, neighbors in brute_force.build_adjacency(links).items():
        vector_sum = np.sum([first_step[n] for n in [node, *neighbors]], axis=0)
        assert second_step[node] == pytest.approx(
            vector_sum / np.linalg.norm(vector_sum), abs=1e-7
        )
    assert sum(row_counts) == 41
