"""Connected and strongly connected components.

Group membership is represented as labels: a DataFrame of `id` and `label`, where each label is a
node id and nodes with the same label belong to the same group.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.loops import iterate_until_stable
from knotwork.operators.topology import SimpleGraph, symmetrize_links, undirected_links
from knotwork.plans.joins import filter_by_ids, attach, skew_join, union_all
from knotwork.plans.staging import discard, restaged, staged


def connected_components(graph: SimpleGraph) -> DataFrame:
    """Return each `id` with its `component_id` (the smallest member id) and `component_size`."""
    initial_labels = graph.ids.selectExpr("id", "id AS label")
    labels = relabel(initial_labels, component_labels(graph.links))
    return add_group_id_and_size(labels, "component_id", "component_size")


def component_labels(links: DataFrame) -> DataFrame:
    """Label the nodes in `links` (low, high) by connected component.

    Each iteration merges every node into a neighbor chosen by hash and contracts the links
    (Boegeholz et al., 2020). The graph shrinks by a constant factor each time, so the number of
    iterations is logarithmic in the node count regardless of diameter, and no component is ever
    collected in one place.
    """
    min_hash_neighbor = F.expr("min_by(neighbor_id, xxhash64(neighbor_id)) AS pick")
    label_maps = []
    while True:
        label_maps.append(
            labels_from_pointers(
                symmetrize_links(links).groupBy("id").agg(min_hash_neighbor)
            )
        )
        labeled = attach(links, label_maps[-1], "low", "high")
        links, prev_links = (
            staged(undirected_links(labeled, "low_label", "high_label")),
            links,
        )
        if len(label_maps) > 1:
            discard(prev_links)
        if links.isEmpty():
            discard(links)
            return compose_labels(label_maps)


def strong_component_labels(edges: DataFrame) -> DataFrame:
    """Label the nodes in `edges` (source_id, target_id) by strongly connected component.

    Every node on a cycle gets a row; others may be omitted. Each iteration finds every node's
    lowest-hash ancestor and descendant. If these are the same node, it identifies the component.
    Among the remaining nodes, an edge whose endpoints have different (ancestor, descendant) pairs
    cannot be on a cycle, so it is removed before the next iteration.
    """
    resolved = [edges.selectExpr("source_id AS id", "source_id AS label").limit(0)]
    edges = staged(edges)
    for seed in count():
        edges = _trim_sources_and_sinks(edges)
        if edges.isEmpty():
            discard(edges)
            return union_all(resolved)
        labels = _propagate_min_hash_labels(edges, seed)
        resolved.append(
            labels.filter("ancestor = descendant").selectExpr("id", "ancestor AS label")
        )
        unresolved = labels.filter("ancestor != descendant").select(
            "id", F.struct("ancestor", "descendant").alias("firsts")
        )
        labeled = attach(edges, unresolved, "source_id", "target_id", how="inner")
        edges = restaged(
            edges,
            labeled.filter("source_firsts = target_firsts").select(*edges.columns),
        )


def labels_from_pointers(pointers: DataFrame) -> DataFrame:
    """Label each `id` by following its `pick` pointer for a few steps (pointer jumping).

    Two nodes that point to each other get the same label, as do all nodes that point to either.
    """
    pointers = staged(pointers)
    min_hash_label = "if(xxhash64(next) < xxhash64(pick), next, pick) AS label"
    labels = (
        skew_join(pointers, pointers.toDF("pick", "next"), "pick", "left")
        .selectExpr("id", min_hash_label)
        .filter("id IS NOT NULL")
    )
    compressed_labels = staged(relabel(labels, labels))
    discard(pointers)
    return compressed_labels


def relabel(labels: DataFrame, label_map: DataFrame) -> DataFrame:
    """Map each `label` through `label_map` (`id` to `label`), leaving unmatched labels unchanged."""
    lookup = label_map.selectExpr("id AS label", "label AS merged")
    joined = skew_join(labels, lookup, "label", "left")
    return joined.selectExpr("id", "coalesce(merged, label) AS label")


def compose_labels(label_maps: list[DataFrame]) -> DataFrame:
    """Compose successive label mappings into one. The later, smaller mappings are joined first."""
    labels = label_maps[-1]
    for label_map in reversed(label_maps[:-1]):
        labels = relabel(label_map, labels)
    return labels


def add_group_id_and_size(labels: DataFrame, id_col: str, size_col: str) -> DataFrame:
    """Replace `label` with the group's smallest id (`id_col`) and member count (`size_col`)."""
    labels = staged(labels)
    groups = labels.groupBy("label").agg(
        F.min("id").alias(id_col), F.count("*").alias(size_col)
    )
    return skew_join(labels, groups, "label", "left").drop("label")


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop edges of source and sink nodes, repeating while each pass at least halves the count."""
    edge_count = edges.count()
    prev_edge_count = float("inf")
    while 0 < edge_count <= prev_edge_count / 2:
        internal_nodes = (
            edges.selectExpr(
                "stack(2, source_id, true, target_id, false) AS (id, leaves)"
            )
            .groupBy("id")
            .agg((F.min("leaves") != F.max("leaves")).alias("passable"))
            .filter("passable")
        )
        edges = restaged(
            edges,
            filter_by_ids(edges, internal_nodes.select("id"), "source_id", "target_id"),
        )
        edge_count, prev_edge_count = edges.count(), edge_count
    return edges


def _propagate_min_hash_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `id` with its lowest-hash `ancestor` and `descendant`, including itself.

    Labels propagate forward along edges (`down`) to find ancestors, and backward to find
    descendants. Besides its neighbors' labels, each node receives its label's label (pointer
    jumping), which speeds up convergence on long cycles.
    """
    forward_links = edges.selectExpr(
        "source_id AS id", "true AS down", "target_id AS listener"
    )
    links = forward_links.union(edges.selectExpr("target_id", "false", "source_id"))
    label_hash = F.xxhash64(F.lit(seed), "label")

    def propagate(labels: DataFrame) -> DataFrame:
        routes = links.union(labels.select("label", "down", "id"))
        messages = skew_join(routes, labels, ["id", "down"]).select(
            "listener", "down", "label"
        )
        min_hash_label = F.min_by("label", label_hash).alias("label")
        return labels.union(messages).groupBy("id", "down").agg(min_hash_label)

    nodes = links.selectExpr("explode(array(id, listener)) AS id", "down").distinct()
    labels = iterate_until_stable(
        nodes.withColumn("label", F.col("id")), propagate, falling=label_hash
    )
    return labels.groupBy("id").agg(
        F.expr("max(if(down, label, NULL)) AS ancestor"),
        F.expr("max(if(down, NULL, label)) AS descendant"),
    )
