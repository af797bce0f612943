"""Tests for query plans under data skew and for predicate pushdown."""

import re
from collections import Counter
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork import lookup_node, neighbors, open_graph, search, triplets
from knotwork.functions.columns import ascending
from knotwork.jobs.catalog import all_jobs
from knotwork.plans.joins import broadcast_if_small, skew_join
from knotwork.plans.pairs import tiled_pairs
from knotwork.plans.partitions import run_concurrently
from knotwork.plans.ranking import (
    number_rows,
    number_within,
    sort_in_ranges,
    top_k,
    add_exclusive_prefix_sum,
)
from knotwork.plans.staging import discard, scratch_scope, shared_folder, staged
from tests.support import make_dataframe, rows

# Spark settings that make the optimizer plan a few thousand rows as if they were terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def large_scale(spark):
    original_conf = {name: spark.conf.get(name) for name in LARGE_SCALE_CONF}
    for name, value in LARGE_SCALE_CONF.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 12,000 rows, 75% of which have key 0."""
    return spark.range(0, 12_000, 1, 8).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "id AS n"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_skew_join_between_aggregations_splits_hot_key(
    large_scale, plan_of, lopsided, how, key_type
):
    facts = lopsided.withColumn("key", F.col("key").cast(key_type))
    key_counts = facts.groupBy("key").count()
    joined = skew_join(facts, key_counts, "key", how)
    result = joined.groupBy("key").agg(*(F.max(name) for name in joined.columns[1:]))
    assert len(result.collect()) == 3000
    assert "skew=true" in plan_of(result, "simple")


@pytest.mark.parametrize(
    "name",
    [
        "lookup_batch",
        "neighbors_batch",
        "neighbor_count_total",
        "neighbor_nodes",
        "degree_by_type",
        "triplets",
        "sql_type_matrix",
        "watchlist_near_matches",
        "same_name_groups",
        "officer_entity_address_paths",
        "cross_border_officers",
        "identical_boards",
        "links_in_force_by_year",
    ],
)
def test_job_plans_avoid_forced_broadcast_cross_join_and_single_partition(
    spark, small_folder, large_scale, plan_of, name
):
    plan = plan_of(all_jobs()[name](spark, small_folder))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


@pytest.mark.parametrize("k", [2, 300])
def test_top_k_applies_partial_limit_before_every_shuffle(plan_of, lopsided, k):
    top_rows = top_k(lopsided, ["key"], [F.desc("n")], k, "rank")
    _, *shuffle_subplans = plan_of(top_rows, "simple").split("Exchange")
    assert shuffle_subplans and all(
        "Partial" in subplan for subplan in shuffle_subplans
    )
    largest = [n for n in reversed(range(12_000)) if n % 4][:k]
    assert rows(top_rows.filter("key = 0"), "rank", "n") == list(
        enumerate(largest, start=1)
    )


def test_duplicate_rows_are_sorted_and_numbered_across_partitions(
    large_scale, lopsided
):
    keys = lopsided.select("key")
    partition_sizes = Counter(
        rows(sort_in_ranges(keys, ascending("key")).select(F.spark_partition_id()))
    )
    assert max(partition_sizes.values()) < 4500
    numbered = rows(
        number_rows(keys, ascending("key"), "place", start=5), "place", "key"
    )
    assert numbered == [
        (row_number, key) for row_number, (key,) in enumerate(rows(keys), start=5)
    ]


def test_skewed_group_is_numbered_across_partitions(large_scale, lopsided):
    numbered = number_within(lopsided, ["key"], [F.desc("n")], "place")
    expected = lopsided.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY n DESC)"
    )
    assert rows(numbered) == rows(expected)


def test_large_top_k_and_prefix_sums_span_partitions(large_scale, lopsided):
    df = lopsided.selectExpr("nullif(key, 0) AS key", "n")
    top_rows = top_k(df, ["key"], [F.asc("n")], 2000, "rank").filter("key IS NULL")
    smallest = [n for n in range(12_000) if n % 4 or n == 0][:2000]
    assert rows(top_rows, "rank", "n") == list(enumerate(smallest, start=1))
    prefix_sums = add_exclusive_prefix_sum(df, [F.asc("n")], "n", "before")
    assert rows(prefix_sums, "n", "before") == [
        (n, n * (n - 1) // 2) for n in range(12_000)
    ]


def test_table_is_broadcast_only_within_size_threshold(large_scale, plan_of, lopsided):
    for max_bytes, expected in ((10**6, True), (10**4, False)):
        keys = broadcast_if_small(lopsided.select("n"), max_bytes)
        assert ("Broadcast" in plan_of(skew_join(lopsided, keys, "n"))) == expected


def test_tiled_pairs_emits_each_pair_once(spark):
    members = [("big", n) for n in range(40)] + [("pair", 1), ("pair", 2), ("alone", 1)]
    pairs = tiled_pairs(
        make_dataframe(spark, members, "team string, n int"), "team", "n", tile_side=7
    )
    assert rows(pairs) == [
        *(("big", *pair) for pair in combinations(range(40), 2)),
        ("pair", 1, 2),
    ]


def test_staged_tables_remain_in_checkpoint_dir_until_discarded(spark):
    table = staged(spark.range(3))
    paths = [Path(urlsplit(uri).path) for uri in table.inputFiles()]
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )
    discard(table)
    assert not any(path.exists() for path in paths)


def test_scratch_scope_deletes_only_tables_staged_within_it(spark):
    outer_table = staged(spark.range(3))
    with scratch_scope():
        inner_uris = run_concurrently(
            spark,
            lambda table: staged(table).inputFiles()[0],
            [outer_table, outer_table],
        )
    assert not any(Path(urlsplit(uri).path).exists() for uri in inner_uris)
    assert outer_table.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_point_queries_push_down_predicates(spark, small_folder, plan_of):
    graph = open_graph(spark, small_folder)
    assert "EqualTo(id,1001)" in plan_of(lookup_node(graph.nodes, "01001"))
    assert "EqualTo(share_capital,1000.0)" in plan_of(
        search(graph, {"share_capital": "01000.00"})
    )
    neighbors_plan = plan_of(neighbors(graph, 2001, "out"))
    assert "EqualTo(source_id,2001)" in neighbors_plan and "In(id, [" in neighbors_plan
    assert "EqualTo(source_id,2001)" in plan_of(triplets(graph, source={"id": "2001"}))


def test_triplets_prune_unused_columns(spark, small_folder, plan_of):
    plan = plan_of(all_jobs()["triplets"](spark, small_folder))
    assert "EqualTo(jurisdiction,XVM)" in plan
    assert "note" not in plan and "share_pct" not in plan
