"""Direct and indirect ownership analysis. In a holding edge, the source owns shares in the target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.algorithms.components import (
    add_group_id_and_size,
    strong_component_labels,
)
from knotwork.algorithms.loops import breadth_first, weighted_walks
from knotwork.operators.topology import complete_edges
from knotwork.plans.joins import (
    filter_by_ids,
    attach,
    flag_membership,
    skew_join,
    union_all,
)
from knotwork.plans.staging import discard, staged, union_staged
from knotwork.vocabulary import SHAREHOLDER_OF

# 50% in basis points, the unit in which stakes are summed.
_MAJORITY_THRESHOLD_BPS = 5000


def ultimate_owners(edges: DataFrame) -> DataFrame:
    """Return each owned `entity_id` with every upstream `owner_id` that has no owner of its own.

    `layers` is the length of the shortest ownership chain between them. An entity with no ultimate
    owner, such as one in a cycle with no outside shareholder, gets one row with both columns null.
    """
    links = staged(_get_distinct_holdings(edges).toDF("id", "neighbor_id"))
    levels = breadth_first(_find_top_owners(links), links, ["owner_id"])
    reached = union_staged(levels).filter("hop > 0")
    ownership = reached.selectExpr("id AS entity_id", "owner_id", "hop AS layers")
    owned_ids = links.selectExpr("neighbor_id AS entity_id").distinct()
    unmatched = owned_ids.join(
        ownership.select("entity_id").distinct(), "entity_id", "left_anti"
    )
    return union_all([ownership, unmatched])


def effective_ownership(edges: DataFrame, max_layers: int = 10) -> DataFrame:
    """Return each ultimate owner's `direct_pct` and `effective_pct` in every downstream entity.

    The effective stake is the product of the shares along a chain, summed over all chains of at
    most `max_layers` holdings. For each pair of ids, the latest edge with a share in (0, 100] is used.
    """
    links = staged(
        _get_latest_shares(edges).withColumn("factor", F.col("share_pct") / 100)
    )
    start = _find_top_owners(links).withColumn("weight", F.lit(100.0))
    stakes = (
        weighted_walks(start, links, ["owner_id"], max_layers)
        .groupBy("owner_id", F.col("id").alias("entity_id"))
        .agg(F.sum("weight").alias("effective_pct"))
    )
    direct_stakes = links.selectExpr(
        "id AS owner_id", "neighbor_id AS entity_id", "share_pct"
    )
    return stakes.join(direct_stakes, ["owner_id", "entity_id"], "left").selectExpr(
        "owner_id",
        "entity_id",
        "coalesce(share_pct, 0D) AS direct_pct",
        "effective_pct",
    )


def majority_control(edges: DataFrame) -> DataFrame:
    """Return each `controller_id` with every other `entity_id` in which it controls over 50%.

    `controlled_pct` is the controller's own stake, `direct_pct`, plus the stakes of all entities it
    controls, through any number of layers and cycles. For each pair of ids, the latest edge with a
    share in (0, 100] is used, rounded half up to two decimals. `is_ultimate` is true unless the
    controller is itself controlled by an entity that it does not control in turn.
    """
    bps_expr = "bigint(100 * cast(share_pct AS decimal(5, 2))) AS points"
    shares = staged(_get_latest_shares(edges).selectExpr("id", "neighbor_id", bps_expr))
    direct_stakes = shares.selectExpr(
        "id AS controller_id",
        "neighbor_id AS id",
        "points AS direct",
        "points AS pooled",
        f"points > {_MAJORITY_THRESHOLD_BPS} AS gained",
    )
    # Every controller must hold at least one direct majority stake.
    controllers = direct_stakes.filter("gained").select("controller_id").distinct()
    updates = [staged(filter_by_ids(direct_stakes, controllers, "controller_id"))]
    while not (newly_controlled := updates[-1].filter("gained")).isEmpty():
        updates.append(
            staged(
                _compute_increased_stakes(
                    newly_controlled, shares, union_staged(updates)
                )
            )
        )
    control = staged(
        union_staged(updates)
        .groupBy("controller_id", "id")
        .agg(F.max("direct").alias("direct"), F.max("pooled").alias("pooled"))
        .filter(F.col("pooled") > _MAJORITY_THRESHOLD_BPS)
    )
    discard(shares, *updates)
    reversed_pairs = control.selectExpr("id AS controller_id", "controller_id AS id")
    subsidiaries = (
        control.join(reversed_pairs, reversed_pairs.columns, "left_anti")
        .select("id")
        .distinct()
    )
    return flag_membership(
        control, subsidiaries, is_subordinate="controller_id"
    ).selectExpr(
        "controller_id",
        "id AS entity_id",
        "direct / 100 AS direct_pct",
        "pooled / 100 AS controlled_pct",
        "NOT is_subordinate AS is_ultimate",
    )


def ownership_depths(edges: DataFrame) -> DataFrame:
    """Return each owned `id` with `layers`, the length of its longest upstream ownership chain.

    There is no depth limit. Each ownership cycle is contracted to a single node, so its members
    share the same depth. `ring_size` is the number of members, or 0 for an id outside any cycle.
    """
    holdings = staged(_get_distinct_holdings(edges))
    ring_members = _find_ring_members(holdings)
    labeled_holdings = staged(attach(holdings, ring_members, "source_id", "target_id"))
    source, target = (
        F.coalesce(f"{side}_ring_id", f"{side}_id") for side in ("source", "target")
    )
    links = staged(
        labeled_holdings.filter(source != target)
        .select(
            source.alias("id"), target.alias("neighbor_id"), F.lit(1.0).alias("factor")
        )
        .distinct()
    )
    walks = weighted_walks(
        _find_top_owners(links).selectExpr("id", "1D AS weight"), links, [], None
    )
    depths = walks.groupBy(F.col("id").alias("unit")).agg(F.max("step").alias("layers"))
    id_map = labeled_holdings.select(
        "target_id", target.alias("unit"), "target_ring_size"
    ).distinct()
    return skew_join(id_map, depths, "unit", "left").selectExpr(
        "target_id AS id",
        "nvl(layers, 0) AS layers",
        "nvl(target_ring_size, 0) AS ring_size",
    )


def ownership_cycles(edges: DataFrame) -> DataFrame:
    """Return the ids in ownership cycles, with `ring_id`, `ring_size` and `outside_holders`."""
    holdings = staged(_get_distinct_holdings(edges))
    members = _find_ring_members(holdings)
    incoming = skew_join(
        holdings, members.selectExpr("id AS target_id", "ring_id"), "target_id"
    )
    external_holder_counts = (
        incoming.selectExpr("source_id AS id", "ring_id")
        .distinct()
        .join(members, ["id", "ring_id"], "left_anti")
        .groupBy("ring_id")
        .agg(F.count("*").alias("holders"))
    )
    return skew_join(members, external_holder_counts, "ring_id", "left").selectExpr(
        "id", "ring_id", "ring_size", "coalesce(holders, 0) AS outside_holders"
    )


def _compute_increased_stakes(
    newly_controlled: DataFrame, shares: DataFrame, prev_stakes: DataFrame
) -> DataFrame:
    """Return stakes increased by the `shares` of `newly_controlled` ids, flagging new majorities.

    `prev_stakes` is first filtered to the affected stakes, so late iterations only need to scan it.
    """
    stake_keys = ["controller_id", "id"]
    increments = (
        skew_join(newly_controlled.select(*stake_keys), shares, "id")
        .filter("neighbor_id != controller_id")
        .groupBy("controller_id", F.col("neighbor_id").alias("id"))
        .agg(F.sum("points").alias("added"))
    )
    return (
        union_all([increments, prev_stakes.join(increments, stake_keys, "left_semi")])
        .groupBy(*stake_keys)
        .agg(
            *(
                F.expr(f"nvl(max({name}), 0) AS {name}")
                for name in ("direct", "pooled", "added")
            )
        )
        .selectExpr(
            *stake_keys,
            "direct",
            "pooled + added AS pooled",
            f"pooled <= {_MAJORITY_THRESHOLD_BPS} AND pooled + added > {_MAJORITY_THRESHOLD_BPS} AS gained",
        )
    )


def _find_ring_members(holdings: DataFrame) -> DataFrame:
    labels = strong_component_labels(holdings)
    return staged(
        add_group_id_and_size(labels, "ring_id", "ring_size").filter("ring_size > 1")
    )


def _get_shareholder_edges(edges: DataFrame) -> DataFrame:
    return complete_edges(edges, SHAREHOLDER_OF).filter("source_id != target_id")


def _get_latest_shares(edges: DataFrame) -> DataFrame:
    return (
        _get_shareholder_edges(edges)
        .filter("share_pct > 0 AND share_pct <= 100")
        .groupBy("source_id", "target_id")
        .agg(F.max_by("share_pct", "id"))
        .toDF("id", "neighbor_id", "share_pct")
    )


def _get_distinct_holdings(edges: DataFrame) -> DataFrame:
    return _get_shareholder_edges(edges).select("source_id", "target_id").distinct()


def _find_top_owners(links: DataFrame) -> DataFrame:
    return (
        links.selectExpr("stack(2, id, false, neighbor_id, true) AS (id, held)")
        .groupBy("id")
        .agg(F.bool_or("held").alias("held"))
        .filter("NOT held")
        .selectExpr("id AS owner_id", "id")
    )
