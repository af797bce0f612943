"""Pairwise duplicate detection, trained on analyst-labeled record pairs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.text import country_list, name_key
from knotwork.functions.values import empty_to_null
from knotwork.graph import NODE_COLUMNS, Graph
from knotwork.learning.classifier import is_held_out, train_scorer, score_examples
from knotwork.operators.lookup import node_records
from knotwork.operators.patterns import common_neighbors
from knotwork.operators.topology import pair_endpoint_ids
from knotwork.plans.joins import filter_by_ids, attach, skew_join, union_all
from knotwork.plans.staging import staged

# Pairwise features for records `a` and `b`. Every feature is symmetric.
_FEATURES = {
    "same_name": "double(a.name = b.name)",
    "name_likeness": "1 - levenshtein(a.name, b.name) / greatest(length(a.name), length(b.name))",
    "shared_words": "try_divide(size(array_intersect(a.words, b.words)), "
    "size(array_union(a.words, b.words)))",
    "name_commonness": "ln(greatest(a.namesakes, b.namesakes))",
    "name_missing": "double(a.name IS NULL OR b.name IS NULL)",
    "countries": "string(arrays_overlap(a.countries, b.countries))",
    "same_type": "string(a.node_type = b.node_type)",
    "same_dataset": "string(a.dataset = b.dataset)",
    "shared_neighbors": "log1p(common_count)",
    "neighbor_overlap": "jaccard",
    "lesser_degree": "log1p(least(from_degree, to_degree))",
}


def score_duplicate_pairs(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Return `held_out`, the `same_party` label and a match `score` in [0, 1] per `pair_id`.

    `same_as` edges, including spelling variants, are excluded to prevent label leakage.
    """
    examples = pairs.select(
        "pair_id",
        "from_id",
        "to_id",
        is_held_out("pair_id").alias("held_out"),
        "same_party",
    )
    return score_pairs(graph, examples).drop("from_id", "to_id")


def score_pairs(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Add a `score` per (`from_id`, `to_id`), training on `same_party` labels not `held_out`."""
    return score_examples(
        _add_pair_features(graph, pairs), "same_party", list(_FEATURES)
    ).drop(*_FEATURES)


def add_odds_upper_bound(
    graph: Graph, labeled_pairs: DataFrame, records: DataFrame
) -> DataFrame:
    """Add `best_odds`, an upper bound for an `id`'s pairs with at most `shared` common neighbors.

    The odds come from the `score_pairs` model trained on all `labeled_pairs`. Log odds are linear
    in the features, so the bound sets each to the maximizing end of its range for that record.
    """
    self_pairs = records.selectExpr(
        "id AS from_id", "id AS to_id", "true AS held_out"
    ).distinct()
    pairs = union_all([labeled_pairs.withColumn("held_out", F.lit(False)), self_pairs])
    examples = staged(_add_pair_features(graph, pairs))
    intercept, weights = _extract_weights(
        train_scorer(examples, "same_party", list(_FEATURES)), examples
    )
    ranges = dict.fromkeys(_FEATURES, ("0", "1")) | {
        "name_commonness": (
            "coalesce(name_commonness, 0)",
            f"log1p({graph.nodes.count()})",
        ),
        "shared_neighbors": ("0", "log1p(shared)"),
        "neighbor_overlap": (
            "0",
            "least(shared / greatest(expm1(lesser_degree), 1), 1)",
        ),
        "lesser_degree": ("0", "lesser_degree"),
    }
    max_weighted_sum = sum(
        F.expr(ranges[name][weight > 0]) * weight for name, weight in weights.items()
    )
    self_pair_features = examples.filter("held_out").withColumnRenamed("from_id", "id")
    return skew_join(records, self_pair_features, "id", "left").select(
        *records.columns, F.exp(intercept + max_weighted_sum).alias("best_odds")
    )


def drop_same_as_edges(edges: DataFrame) -> DataFrame:
    """Filter out `same_as` edges, ignoring case, whitespace and underscores in the edge type."""
    normalized_type = F.regexp_replace(F.lower("edge_type"), r"(?U)[\s_]", "")
    return edges.filter(~normalized_type.eqNullSafe("sameas"))


def _add_pair_features(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Add the `_FEATURES` columns to each pair."""
    neighbor_stats = common_neighbors(
        Graph(graph.nodes, drop_same_as_edges(graph.edges)), pairs
    )
    profiles = staged(_build_profiles(graph.nodes, pair_endpoint_ids(pairs)))
    enriched = attach(neighbor_stats, profiles, "from_id", "to_id")
    return enriched.withColumnsRenamed({"from_profile": "a", "to_profile": "b"}).select(
        *pairs.columns, *(F.expr(expr).alias(name) for name, expr in _FEATURES.items())
    )


def _extract_weights(
    scorer: Callable[[DataFrame], DataFrame], examples: DataFrame
) -> tuple[float, dict[str, float]]:
    """Return the intercept and feature weights, using the largest weight for each categorical."""
    dtypes = dict(examples.dtypes)
    values = {
        name: "category" if dtypes[name] == "string" else "1D" for name in _FEATURES
    }
    probes = (
        examples.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(["", *_FEATURES])).alias("only"))
        .selectExpr("only", "explode(array('true', 'false')) AS category")
        .selectExpr(
            "only", *(f"if(only = '{n}', {v}, NULL) AS {n}" for n, v in values.items())
        )
    )
    scores = scorer(probes).groupBy("only").max("score").collect()
    log_odds = {name: math.log(score / (1 - score)) for name, score in scores}
    return log_odds[""], {name: log_odds[name] - log_odds[""] for name in _FEATURES}


def _build_profiles(nodes: DataFrame, ids: DataFrame) -> DataFrame:
    """Build a comparison profile per id. `namesakes` counts all node rows with the same name."""
    name = empty_to_null(name_key("display_name")).alias("name")
    matched_nodes = filter_by_ids(
        nodes.select(*NODE_COLUMNS, "country_codes", "dataset"), ids, "id"
    )
    records = node_records(matched_nodes).select("*", name)
    name_counts = nodes.groupBy(name).agg(F.count("*").alias("namesakes"))
    words = F.regexp_extract_all("name", F.lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias("words")
    countries = country_list("country_codes").alias("countries")
    profile = F.struct("node_type", "dataset", "name", "namesakes", words, countries)
    return skew_join(records, name_counts, "name", "left").select(
        "id", profile.alias("profile")
    )
