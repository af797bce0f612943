from itertools import pairwise, product

from knotwork.algorithms import loops, paths
from knotwork.plans.joins import skew_join
from tests import brute_force
from tests.support import make_dataframe, make_simple_graph


def test_each_hop_shuffles_only_hub_links(spark, monkeypatch):
    def spy_skew_join(frontier, links, on):
        shuffled_counts.append(links.count())
        return skew_join(frontier, links, on)

    shuffled_counts = []
    hub_links = [(100, node) for node in range(0, 50, 5)]
    links = [*pairwise(range(60)), *hub_links]
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(loops, "skew_join", spy_skew_join)
    monkeypatch.setitem(vars(paths), "LINKS_PER_BUCKET", 40)
    pairs = make_dataframe(
        spark, product([1, 7, 55, 100], range(60)), "from_id long, to_id long"
    )
    result = paths.shortest_paths(make_simple_graph(spark, links), pairs).collect()

    neighbors = brute_force.build_adjacency(links)
    assert len(result) == 240 and max(shuffled_counts) == len(hub_links)
    for source, target, hops, path in result:
        assert hops == brute_force.bfs_distances(neighbors, source, 4).get(target)
        assert hops is None or (path[0], path[-1], len(path)) == (
            source,
            target,
            hops + 1,
        )
        assert all(b in neighbors[a] for a, b in pairwise(path or []))
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
    assert not spark.catalog.listTables(pattern="knotwork_*")
