"""Plain Python reference implementations used to verify the distributed algorithms."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

from tests.support import read_records

Neighbors = dict[int, set[int]]


def build_adjacency(
    edges: Iterable[tuple], ids: Iterable[int] | None = None
) -> Neighbors:
    edges = list(edges)
    adjacency = {
        node: set() for node in ids or {endpoint for edge in edges for endpoint in edge}
    }
    for a, b in edges:
        if a != b and a in adjacency and b in adjacency:
            adjacency[a].add(b)
            adjacency[b].add(a)
    return adjacency


def load_edge_pairs(folder: str) -> list[tuple]:
    return [
        (edge["source_id"], edge["target_id"]) for edge in read_records(folder, "edges")
    ]


def load_adjacency(folder: str) -> Neighbors:
    return build_adjacency(
        load_edge_pairs(folder), [node["id"] for node in read_records(folder, "nodes")]
    )


def bfs_distances(
    adjacency: Neighbors, start: int, max_hops: float = float("inf")
) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        if distances[node] < max_hops:
            for neighbor in adjacency.get(node, ()):
                if neighbor not in distances:
                    distances[neighbor] = distances[node] + 1
                    queue.append(neighbor)
    return distances


def core_numbers(adjacency: Neighbors) -> dict[int, int]:
    cores, remaining, k = {}, set(adjacency), 0
    while remaining:
        low_degree_nodes = {
            node for node in remaining if len(adjacency[node] & remaining) <= k
        }
        cores.update(dict.fromkeys(low_degree_nodes, k))
        remaining -= low_degree_nodes
        k += not low_degree_nodes
    return cores


def pagerank(
    ids: set[int], edges: Iterable[tuple], iterations: int
) -> dict[int, float]:
    arcs = {(a, b) for a, b in edges if a != b and a in ids and b in ids}
    out_degrees = Counter(a for a, _ in arcs)
    scores = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in ids if not out_degrees[node])
        contributions = defaultdict(float)
        for a, b in arcs:
            contributions[b] += scores[a] / out_degrees[a]
        scores = {
            n: 0.15 / len(ids) + 0.85 * (contributions[n] + dangling_mass / len(ids))
            for n in ids
        }
    return scores


def betweenness(adjacency: Neighbors) -> dict[int, float]:
    """Compute betweenness centrality with Brandes's algorithm, vectorized per BFS level."""
    index = {node: i for i, node in enumerate(adjacency)}
    degrees = np.array([len(neighbors) for neighbors in adjacency.values()])
    offsets = degrees.cumsum() - degrees
    targets = np.array(
        [index[neighbor] for neighbors in adjacency.values() for neighbor in neighbors],
        int,
    )
    centrality = np.zeros(len(index))
    for source in range(len(index)):
        n_paths, dependency = np.zeros((2, len(index)))
        n_paths[source], frontier, levels = 1, np.array([source]), []
        while len(frontier):
            frontier_degrees = degrees[frontier]
            shifts = offsets[frontier] - (frontier_degrees.cumsum() - frontier_degrees)
            arcs = np.repeat(shifts, frontier_degrees) + np.arange(
                frontier_degrees.sum()
            )
            parents = np.repeat(frontier, frontier_degrees)
            children = targets[arcs]
            is_new = n_paths[children] == 0
            levels.append((parents[is_new], children[is_new]))
            n_new_paths = np.bincount(
                children[is_new], n_paths[parents[is_new]], len(index)
            )
            n_paths = n_paths + n_new_paths
            frontier = np.flatnonzero(n_new_paths > 0)
        for parents, children in reversed(levels[1:]):
            contributions = (
                n_paths[parents] / n_paths[children] * (1 + dependency[children])
            )
            np.add.at(dependency, parents, contributions)
        centrality += dependency / 2
    return dict(zip(adjacency, centrality.tolist(), strict=True))


def modularity(adjacency: Neighbors, community: dict[int, int]) -> float:
    volumes = Counter()
    for node, neighbors in adjacency.items():
        volumes[community[node]] += len(neighbors)
    internal_degree = sum(
        community[a] == community[b] for a in adjacency for b in adjacency[a]
    )
    total = volumes.total()
    return internal_degree / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )


def roc_auc(positives: list[float], negatives: list[float]) -> float:
    """Return the area under the ROC curve, counting tied scores as half."""
    negatives = sorted(negatives)
    return (
        sum(bisect_left(negatives, x) + bisect_right(negatives, x) for x in positives)
        / 2
        / len(positives)
        / len(negatives)
    )


def normalize_name(name: str) -> str:
    return re.sub(r"\s+", " ", name.lower(), flags=re.ASCII).strip(" ")


def fuzzy_contains(text: str, value: str) -> bool:
    pattern = "".join(
        {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in value.lower()
    )
    return re.search(pattern, text.lower(), re.DOTALL) is not None


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]
