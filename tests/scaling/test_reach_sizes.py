from itertools import pairwise

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from knotwork.algorithms.reach import estimate_reach_sizes
from tests import brute_force
from tests.support import make_simple_graph


def test_hub_sketch_is_not_replicated_per_link(spark, monkeypatch):
    def spy_agg(grouped, *columns):
        for name in (name for name, dtype in grouped._df.dtypes if dtype == "binary"):
            sketch_bytes.append(grouped._df.select(F.sum(F.length(name))).first()[0])
        return original_agg(grouped, *columns)

    sketch_bytes, original_agg = [], GroupedData.agg
    links = [*((-1, n) for n in range(1500)), *((2**60, n) for n in range(1490, 2600))]
    links += [
        *((n, n + 3000) for n in range(0, 2600, 4)),
        *pairwise([0, *range(7000, 7006)]),
    ]
    monkeypatch.setattr(GroupedData, "agg", spy_agg)
    result = estimate_reach_sizes(
        make_simple_graph(spark, [*links, (9000, 9000)])
    ).collect()

    neighbors = brute_force.build_adjacency(links) | {9000: set()}
    assert len(result) == len(neighbors) and sum(sketch_bytes) < 200 * len(links)
    for node, *estimates in result:
        distances = brute_force.bfs_distances(neighbors, node, 3).values()
        exact = [sum(distance <= hops for distance in distances) for hops in (1, 2, 3)]
        assert estimates[0] == exact[0] and estimates == pytest.approx(exact, rel=0.1)
