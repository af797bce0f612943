"""Iteration primitives: breadth-first search, weighted walks and fixed-point iteration.

Many searches or walks run in parallel over `links`, a DataFrame of `id` and `neighbor_id`. The
`search_keys` columns identify which search a row belongs to. Rows that reach the same node are
aggregated before the next step, so cost scales with the number of nodes reached rather than paths.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched, count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.plans.joins import skew_join, union_all
from knotwork.plans.staging import discard, staged, stage_bucketed, union_staged
from knotwork.session import default_setting

LINKS_PER_BUCKET = 500_000

# Number of walk steps batched into one query to reuse a single shuffle or broadcast of the links.
_STEPS_PER_QUERY = 4

# Above this limit, visited tables are compacted into one so deep searches don't keep slowing down.
_MAX_VISITED_TABLES = 16

# Unless this is disabled, Spark shuffles tables that are bucketed by only one of the join keys.
_CO_PARTITION_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True)
class BucketedLinks:
    """Links bucketed by `id` once, so that searches avoid shuffling them at every hop.

    Links from `hubs` are stored separately so they can be distributed across many tasks.
    """

    ordinary: DataFrame
    of_hubs: DataFrame
    hubs: list[int]
    n_buckets: int

    @classmethod
    def of(
        cls, links: DataFrame, hubs: list[int], n_buckets: int | None = None
    ) -> "BucketedLinks":
        """Bucket and stage `links`, reading them more than once. Bucket size is bounded by default."""
        parallelism = links.sparkSession.sparkContext.defaultParallelism
        n_buckets = n_buckets or max(links.count() // LINKS_PER_BUCKET, parallelism)
        is_hub = F.col("id").isin(hubs)
        non_hub_links = stage_bucketed([links.filter(~is_hub)], "id", n_buckets)
        return cls(non_hub_links, staged(links.filter(is_hub)), hubs, n_buckets)

    def beside(self, *dfs: DataFrame) -> DataFrame:
        """Stage the rows of `dfs`, bucketed by `id` to co-partition them with the links."""
        with default_setting(
            self.ordinary.sparkSession, _CO_PARTITION_KEYS_CONF, "false"
        ):
            return stage_bucketed(dfs, "id", self.n_buckets)

    def joined_to(self, df: DataFrame) -> DataFrame:
        """Join `df`, which should be staged with `beside`, to the links on `id`."""
        hub_matches = skew_join(
            df.filter(F.col("id").isin(self.hubs)), self.of_hubs, "id"
        )
        return self.ordinary.join(df, "id").unionByName(hub_matches)

    def discard(self) -> None:
        """Release the staged links."""
        discard(self.ordinary, self.of_hubs)


def breadth_first(
    start: DataFrame,
    links: DataFrame | BucketedLinks,
    search_keys: Sequence[str],
    aggs: Sequence[Column] = (),
    go_on: str = "true",
    follow: str = "true",
    symmetric: bool = False,
    within: DataFrame | None = None,
) -> list[DataFrame]:
    """Return one staged DataFrame per `hop`, with the nodes each search first reaches at that hop.

    Args:
        start: The rows at hop 0: `search_keys` columns, starting `id` and any values to propagate.
        aggs: One aggregate per propagated value, applied to the rows that reach the same node.
        go_on: A SQL predicate; only matching rows are expanded.
        follow: A SQL predicate on a row joined to a link; only matching links are traversed.
        symmetric: Whether every link also exists in reverse and is never filtered out. If so, only
            the last two levels can be revisited, so earlier levels are not read.
        within: The distinct ids to restrict the search to, if `links` also lead to other nodes.
    """
    join_keys = [*search_keys, "id"]
    group_keys = [*search_keys, F.col("neighbor_id").alias("id")]
    is_bucketed = isinstance(links, BucketedLinks)
    stage_fn = links.beside if is_bucketed else staged
    levels, visited, reached = [], [], start
    for hop in count():
        levels.append(stage_fn(reached.withColumn("hop", F.lit(hop))))
        frontier = levels[-1].filter(go_on)
        compacted_tables = [table for table in visited if table not in levels]
        if frontier.isEmpty():
            discard(*compacted_tables)
            return levels
        expanded = (
            links.joined_to(frontier)
            if is_bucketed
            else skew_join(frontier, links, "id")
        )
        expanded = expanded.filter(follow)
        if is_bucketed and aggs:
            expanded = expanded.repartition(links.n_buckets, "neighbor_id")
        candidates = (
            expanded.groupBy(*group_keys).agg(*aggs)
            if aggs
            else expanded.select(*group_keys).distinct()
        )
        visited = levels[-2:] if symmetric else [*visited, levels[-1]]
        if len(visited) > _MAX_VISITED_TABLES:
            visited = [stage_fn(union_staged(visited))]
            discard(*compacted_tables)
        reached = candidates
        for table in visited if is_bucketed else [union_staged(visited)]:
            reached = reached.join(table, join_keys, "left_anti")
        if within is not None:
            reached = skew_join(reached, within, "id")


def weighted_walks(
    start: DataFrame,
    links: DataFrame,
    search_keys: Sequence[str],
    max_steps: int | None,
) -> DataFrame:
    """Return the total `weight` reaching each `id` at every `step` from 1 to `max_steps`.

    A walk begins with the `weight` of a `start` row, which is multiplied by the `factor` of each
    link traversed. Walks may revisit nodes, and their weights are summed. If `max_steps` is None,
    walks continue until they reach a sink, so the links must be acyclic.
    """
    if max_steps is not None and max_steps < 1:
        raise ValueError("A walk takes at least one step")
    # Spark would infer these filters for only some steps, preventing exchange reuse for the links.
    links = links.filter("id IS NOT NULL AND neighbor_id IS NOT NULL")
    batch_results, frontier = [], start
    for steps in batched(islice(count(1), max_steps), _STEPS_PER_QUERY):
        if batch_results and frontier.isEmpty():
            break
        levels = []
        for step in steps:
            frontier = (
                skew_join(frontier, links, "id")
                .groupBy(*search_keys, F.col("neighbor_id").alias("id"))
                .agg(F.expr("sum(weight * factor) AS weight"))
            )
            levels.append(frontier.withColumn("step", F.lit(step)))
        batch_results.append(staged(union_all(levels)))
        frontier = batch_results[-1].filter(F.col("step") == steps[-1])
    return union_staged(batch_results)


def iterate_until_stable(
    start: DataFrame, update_fn: Callable[[DataFrame], DataFrame], falling: Column
) -> DataFrame:
    """Apply `update_fn` until convergence, keeping only the latest state.

    `falling` is an integer expression that must decrease whenever a row changes. An unchanged sum
    therefore signals convergence without a row-by-row comparison of two states.
    """
    total_expr = F.sum(falling.cast("decimal(38)"))
    state = staged(update_fn(start))
    total = state.agg(total_expr).first()
    while True:
        next_state = staged(update_fn(state))
        discard(state)
        state = next_state
        prev_total = total
        total = next_state.agg(total_expr).first()
        if total == prev_total:
            return state
