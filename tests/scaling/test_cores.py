from itertools import combinations, pairwise

from knotwork.algorithms import cores
from knotwork.plans.joins import attach
from tests import brute_force
from tests.support import make_simple_graph


def test_later_iterations_join_only_links_of_updated_nodes(spark, monkeypatch):
    def spy_attach(*args, **kwargs):
        joined = attach(*args, **kwargs)
        row_counts.append(joined.count())
        return joined

    # The branched tail is peeled one block per iteration, and every block holds part of a clique.
    row_counts, tail = [], range(0, 60, 10)
    clique = [start + n for start in tail for n in range(2, 8)]
    links = [
        *combinations(clique, 2),
        *pairwise([2, *tail]),
        *((n, n + 1) for n in tail),
    ]
    monkeypatch.setattr(cores, "attach", spy_attach)
    result = cores.core_numbers(make_simple_graph(spark, links), block_size=8)
    assert dict(result.collect()) == brute_force.core_numbers(
        brute_force.build_adjacency(links)
    )
    assert sum(row_counts) < 5 * len(links)
