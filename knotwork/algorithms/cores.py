"""K-core decomposition: compute the core number of each node."""

import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.components import component_labels
from knotwork.functions.columns import ascending
from knotwork.operators.topology import SimpleGraph, symmetrize_links
from knotwork.plans.joins import filter_by_ids, attach, skew_join
from knotwork.plans.ranking import number_rows
from knotwork.plans.staging import discard, restaged, staged, union_staged

# Pickle this module's helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Nodes above this degree go into smaller blocks, which bounds the number of links per block.
_HIGH_DEGREE_THRESHOLD = 128

_PACKED_LINKS_SCHEMA = "block bigint, ids binary, ends binary"
_PEELED_SCHEMA = "id bigint, peeled bigint"


def core_numbers(graph: SimpleGraph, block_size: int = 16_384) -> DataFrame:
    """Return each node's `core_number`: the largest k for which it belongs to the k-core.

    All nodes in a degree-2 chain share a core number, so each chain is first contracted to one
    node, in a number of iterations logarithmic in its length. An isolated cycle has core number 2.
    """
    degrees = staged(graph.degrees)
    chain_ids = degrees.filter("degree = 2").select("id")
    chains = staged(
        component_labels(staged(filter_by_ids(graph.links, chain_ids, "low", "high")))
    )
    links = attach(graph.links, chains, "low", "high").selectExpr(
        "coalesce(low_label, low) AS low", "coalesce(high_label, high) AS high"
    )
    contracted = SimpleGraph(graph.ids, staged(links.filter("low != high")))
    cores = _converge_core_numbers(contracted, block_size).withColumnRenamed(
        "id", "unit"
    )
    id_map = graph.ids.join(chains, "id", "left").withColumn(
        "unit", F.coalesce("label", "id")
    )
    return skew_join(id_map, cores, "unit", "left").selectExpr(
        "id", "int(coalesce(core_number, nvl2(label, 2, 0))) AS core_number"
    )


def _converge_core_numbers(graph: SimpleGraph, block_size: int) -> DataFrame:
    """Compute core numbers for non-isolated nodes, counting duplicate links separately.

    Estimates start at the node degrees and only decrease (Montresor et al., 2013). Nodes are
    partitioned into blocks of `block_size`, and each block is peeled as far as its external
    neighbors' estimates allow. A block is reprocessed only when one of those estimates drops below
    that of a node it supported. External neighbors are aggregated into counts per estimate, so a
    hub needs few rows, and a long cascade of removals within a block takes one iteration. Links
    within a block are packed once to avoid shuffling them as individual rows in every iteration.
    """
    blocks = _assign_blocks(staged(graph.degrees), block_size)
    block_links = staged(
        attach(graph.links, blocks.select("id", "block"), "low", "high")
    )
    internal_links = block_links.filter("low_block = high_block").selectExpr(
        "low_block AS block", "low", "high"
    )
    packed_links = staged(
        internal_links.groupBy("block").applyInArrow(_pack_links, _PACKED_LINKS_SCHEMA)
    )
    external_links = staged(
        symmetrize_links(block_links.filter("low_block != high_block"))
    )
    discard(block_links)
    estimates = staged(blocks.selectExpr("id", "block", "degree AS core_number"))
    neighbor_estimates = attach(external_links, estimates.drop("block"), "neighbor_id")
    levels = neighbor_estimates.selectExpr(
        "id", "neighbor_core_number AS level", "1L AS neighbors"
    )
    support_deltas = [_compute_support_deltas(levels, estimates, 0)]
    active_blocks = staged(estimates.select("block").distinct())
    while True:
        links, levels = (
            filter_by_ids(df, active_blocks, "block")
            for df in (packed_links, union_staged(support_deltas))
        )
        by_block = links.groupBy("block").cogroup(levels.groupBy("block"))
        peeled = staged(
            by_block.applyInArrow(
                partial(_find_lowered_estimates, len(support_deltas) - 1),
                _PEELED_SCHEMA,
            )
        )
        new_estimates = estimates.join(peeled, "id", "left").selectExpr(
            "id",
            "block",
            "least(core_number, peeled) AS core_number",
            "core_number AS before",
        )
        estimates = restaged(estimates, new_estimates)
        decreased = staged(estimates.filter("core_number < before").drop("block"))
        level_changes = attach(
            external_links, decreased, "neighbor_id", how="inner"
        ).selectExpr(
            "id",
            "stack(2, neighbor_before, -1L, neighbor_core_number, 1L) AS (level, neighbors)",
        )
        support_deltas.append(
            _compute_support_deltas(level_changes, estimates, len(support_deltas))
        )
        discard(peeled, active_blocks, decreased)
        if support_deltas[-1].isEmpty():
            discard(packed_links, external_links, *support_deltas)
            return estimates.select("id", "core_number")
        active_blocks = staged(support_deltas[-1].select("block").distinct())


def _compute_support_deltas(
    levels: DataFrame, estimates: DataFrame, turn: int
) -> DataFrame:
    """Return the net change in `neighbors` per `id` and `level` for iteration `turn`.

    Levels are capped at the node's current estimate.
    """
    neighbor_sum = F.sum("neighbors").alias("neighbors")
    counts = staged(levels.groupBy("id", "level").agg(neighbor_sum))
    deltas = (
        skew_join(counts, estimates, "id")
        .groupBy("block", "id", F.least("level", "core_number").alias("level"))
        .agg(neighbor_sum)
        .filter("neighbors != 0")
    )
    staged_deltas = staged(deltas.withColumn("turn", F.lit(turn)))
    discard(counts)
    return staged_deltas


def _assign_blocks(degrees: DataFrame, block_size: int) -> DataFrame:
    """Group consecutive ids into blocks, since records created together tend to be linked."""
    hub_block_size = int((block_size * _HIGH_DEGREE_THRESHOLD) ** 0.5)
    flagged = degrees.withColumn("busy", F.col("degree") > _HIGH_DEGREE_THRESHOLD)
    numbered = number_rows(flagged, ascending("busy", "id"), "index", start=0)
    block_expr = (
        f"if(busy, -1 - index div {hub_block_size}, index div {block_size:d}) AS block"
    )
    return numbered.selectExpr("id", "degree", block_expr)


def _pack_links(links: pa.Table) -> pa.Table:
    """Pack a block's links into one row: distinct node `ids`, and `ends` as indices into them."""
    endpoints = np.column_stack([links["low"].to_numpy(), links["high"].to_numpy()])
    ids, indices = np.unique(
        endpoints[np.argsort(endpoints[:, 0])].astype(np.int64), return_inverse=True
    )
    packed = indices.astype(np.min_scalar_type(len(ids))).tobytes()
    return pa.table(
        {"block": links["block"][:1], "ids": [ids.tobytes()], "ends": [packed]}
    )


def _find_lowered_estimates(turn: int, inside: pa.Table, outside: pa.Table) -> pa.Table:
    """Return the block's estimates that decrease in iteration `turn`, or all in iteration 0."""
    current = _peel_block(inside, outside)
    if not turn:
        return current
    previous = _peel_block(inside, outside.filter(pc.less(outside["turn"], turn)))
    return current.filter(pc.less(current["peeled"], previous["peeled"]))


def _peel_block(inside: pa.Table, outside: pa.Table) -> pa.Table:
    """Compute core numbers within one block, counting external `neighbors` up to their `level`."""
    linked_ids = np.frombuffer(b"".join(inside["ids"].to_pylist()), np.int64)
    indices = np.frombuffer(
        b"".join(inside["ends"].to_pylist()), np.min_scalar_type(len(linked_ids))
    )
    ids = np.union1d(linked_ids, outside["id"].to_numpy())
    endpoints = np.searchsorted(ids, linked_ids)[indices]
    link_counts = np.bincount(endpoints, minlength=len(ids))
    link_offsets = link_counts.cumsum() - link_counts
    adjacency = endpoints[np.argsort(endpoints) ^ 1]

    support = outside.sort_by("level")
    supported_nodes = np.searchsorted(ids, support["id"].to_numpy())
    levels = support["level"].to_numpy()
    neighbor_counts = support["neighbors"].to_numpy()

    degree = link_counts.copy()
    np.add.at(degree, supported_nodes, neighbor_counts)
    core = np.full(len(ids), -1)
    k = 0
    while (core < 0).any():
        level_slice = slice(*np.searchsorted(levels, [k, k + 1]))
        np.subtract.at(
            degree, supported_nodes[level_slice], neighbor_counts[level_slice]
        )
        removed = np.flatnonzero((core < 0) & (degree <= k))
        while len(removed):
            core[removed] = k
            removed_links = _concat_ranges(link_offsets[removed], link_counts[removed])
            affected, decrements = np.unique(
                adjacency[removed_links], return_counts=True
            )
            degree[affected] -= decrements
            removed = affected[(core[affected] < 0) & (degree[affected] <= k)]
        k += 1
    return pa.table({"id": ids.astype(np.int64), "peeled": core})


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )
