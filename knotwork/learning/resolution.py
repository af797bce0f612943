"""Entity resolution: cluster officers into parties, handling misspellings and name collisions.

Records are blocked by name, within one typo, and those blocks are refined by common neighbor.
All pairs within a block are compared, using bounded-size tiles for large blocks. A member is
pruned from an oversized block only if none of its pairs could reach that block's odds threshold.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.algorithms.components import connected_components
from knotwork.graph import Graph
from knotwork.learning.classifier import is_held_out
from knotwork.learning.duplicates import (
    score_pairs,
    add_odds_upper_bound,
    drop_same_as_edges,
)
from knotwork.operators.topology import SimpleGraph, symmetrize_links, undirected_links
from knotwork.plans.joins import filter_by_ids, skew_join, union_all
from knotwork.plans.pairs import tiled_pairs
from knotwork.plans.staging import discard, staged
from knotwork.vocabulary import OFFICER

# Above this many other members, bounding a member's odds is cheaper than scoring all its pairs.
_IS_OVERSIZED_BLOCK = "rivals > 32"


def resolve_officers(
    graph: Graph, verdicts: DataFrame, min_odds: float = 1.0
) -> DataFrame:
    """Return each officer's `id`, `party_id` (the minimum id in its party) and `party_size`.

    A pairwise classifier is trained on the `same_party` labels of `verdicts` that are not held
    out. Analysts only label suspected duplicates, whereas a record matches all others in its block
    equally well, so the predicted odds are divided by the number of other members (`rivals`).
    Pairs that still reach `min_odds` are merged into one party. Common or placeholder names
    therefore need a common neighbor to match, and officers without a name remain singletons.

    Held-out verdicts and `same_as` edges are not used, so both are available for evaluation.
    """
    officers = graph.nodes.filter(F.col("node_type") == OFFICER)
    names = staged(_build_name_keys(officers))
    spelling_blocks = staged(_drop_singleton_blocks(_block_by_spelling(names)))
    spelling_members = staged(_get_candidate_block_members(spelling_blocks))
    neighbor_blocks = staged(
        _block_by_neighbor(spelling_members, drop_same_as_edges(graph.edges))
    )
    all_members = staged(
        spelling_members.union(_get_candidate_block_members(neighbor_blocks))
    )
    examples = verdicts.filter(~is_held_out("pair_id")).select(
        "from_id", "to_id", "same_party"
    )
    members = staged(
        _prune_block_members(graph, all_members, examples.dropna(), min_odds)
    )
    pairs = staged(
        union_all([_generate_candidate_pairs(members), examples.dropna()]).withColumn(
            "held_out", F.lit(False)
        )
    )
    score = F.col("score")
    matches = score_pairs(graph, pairs).filter(
        score >= min_odds * F.col("rivals") * (1 - score)
    )
    links = staged(undirected_links(matches, "from_id", "to_id"))
    discard(
        names,
        spelling_blocks,
        spelling_members,
        neighbor_blocks,
        all_members,
        members,
        pairs,
    )
    parties = connected_components(SimpleGraph(officers.select("id").distinct(), links))
    return parties.selectExpr(
        "id", "component_id AS party_id", "component_size AS party_size"
    )


def _build_name_keys(officers: DataFrame) -> DataFrame:
    """Normalize each `id`'s names into `letters` and an order-independent token hash, `words`."""
    surname_last = F.regexp_replace(
        F.lower("display_name"), r"^([^,]*+),([^,]*+)$", "$2 $1"
    )
    normalized = F.regexp_replace(surname_last, r"\p{M}", "")
    tokens = F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)
    name_keys = officers.select(
        "id",
        F.array_join(tokens, "").alias("letters"),
        F.xxhash64(F.sort_array(tokens)).alias("words"),
    )
    return name_keys.filter("letters != ''").distinct()


def _block_by_spelling(names: DataFrame) -> DataFrame:
    """Generate blocking keys from each name's deletion variants and token hash.

    Names one typo apart are equal after deleting at most one character from each.
    """
    deletion_hash_expr = (
        "xxhash64(concat(left(letters, gap), substr(letters, gap + 2)))"
    )
    variants_expr = (
        f"transform(sequence(0, length(letters)), gap -> {deletion_hash_expr})"
    )
    block_expr = f"explode(array_append({variants_expr}, words)) AS block"
    return names.selectExpr("id", block_expr, "bigint(NULL) AS neighbor_id")


def _drop_singleton_blocks(entries: DataFrame) -> DataFrame:
    """Keep entries whose blocking key repeats. Few do, so the keys alone are counted first."""
    counts = entries.select("block").hint("rebalance", "block").groupBy("block").count()
    return filter_by_ids(
        entries, staged(counts.filter("count > 1").select("block")), "block"
    )


def _block_by_neighbor(spelling_members: DataFrame, edges: DataFrame) -> DataFrame:
    links = edges.filter("source_id != target_id").selectExpr(
        "source_id AS low", "target_id AS high"
    )
    return skew_join(symmetrize_links(links), spelling_members, "id").selectExpr(
        "id", "xxhash64(block, neighbor_id) AS block", "neighbor_id"
    )


def _get_candidate_block_members(entries: DataFrame) -> DataFrame:
    """Return members of blocks with multiple ids, with the count of other members (`rivals`).

    Identical names share all their spelling variants, so blocks with the same members are
    deduplicated. An oversized block collects the `neighbors` of all the blocks it represents.
    """
    members = entries.distinct()
    blocks = (
        members.groupBy("block", "neighbor_id")
        .agg(
            (F.count("*") - 1).alias("rivals"), F.bit_xor(F.xxhash64("id")).alias("ids")
        )
        .filter("rivals > 0")
        .groupBy("rivals", "ids")
        .agg(
            F.min("block").alias("block"),
            F.expr(
                f"collect_set(neighbor_id) FILTER (WHERE {_IS_OVERSIZED_BLOCK}) AS neighbors"
            ),
        )
    )
    return skew_join(members.drop("neighbor_id"), blocks.drop("ids"), "block")


def _prune_block_members(
    graph: Graph, members: DataFrame, examples: DataFrame, min_odds: float
) -> DataFrame:
    """Drop members of oversized blocks whose odds cannot reach `min_odds` times `rivals`.

    A pair is evaluated in its smallest block, so each of its common neighbors has a block that is
    at least as large. This bounds the evidence for any of a member's pairs, so no match is lost.
    """
    oversized_members = members.filter(_IS_OVERSIZED_BLOCK)
    if oversized_members.isEmpty():
        return members
    block_size_window = Window.partitionBy("id").orderBy(F.desc("rivals"))
    max_shared_neighbors = F.size(
        F.array_distinct(F.flatten(F.collect_list("neighbors").over(block_size_window)))
    )
    with_bounds = add_odds_upper_bound(
        graph, examples, oversized_members.withColumn("shared", max_shared_neighbors)
    )
    # The margin covers rounding differences, since the model is refit when the pairs are scored.
    viable_members = with_bounds.filter(
        1.1 * F.col("best_odds") >= min_odds * F.col("rivals")
    )
    return members.filter(f"NOT ({_IS_OVERSIZED_BLOCK})").union(
        viable_members.select(*members.columns)
    )


def _generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Return distinct candidate pairs, each with the `rivals` count of its smallest block."""
    keyed_members = members.select(F.struct("block", "rivals").alias("sized"), "id")
    return (
        tiled_pairs(keyed_members, "sized", "id")
        .selectExpr("first AS from_id", "second AS to_id", "sized.rivals")
        .groupBy("from_id", "to_id")
        .agg(F.min("rivals").alias("rivals"))
    )
