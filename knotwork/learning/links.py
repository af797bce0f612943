"""Link prediction: suggest additional entities in which an officer is likely to serve."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.columns import ascending
from knotwork.operators.officers import appointments
from knotwork.operators.topology import symmetrize_links, undirected_links
from knotwork.plans.joins import filter_by_ids, attach, skew_join, union_all
from knotwork.plans.partitions import task_count
from knotwork.plans.ranking import number_within, top_k
from knotwork.plans.staging import discard, staged

# Number of entries per page of a node's ranked entities.
_PAGE_SIZE = 16

# Extra shortlist entries beyond k, to allow for candidates that are filtered out per officer.
_SHORTLIST_MARGIN = 6

# A node with more neighbors than this merges their shortlists in several salted groups.
_MAX_MERGED = 1000


def suggest_appointments(
    edges: DataFrame, k: int = 10, hub_degree: int = 50
) -> DataFrame:
    """Return the top `k` new entities for each officer, with `score` and `suggestion_rank`.

    The score is the probability that a random walk from the officer, over edges of any type, takes
    the most likely path of up to three hops to the entity. A path's `odds` are the product of the
    degrees of its intermediate nodes. The top `k` are exact regardless of node degree.

    Each node sends its neighbors a shortlist of its top entities, so the cost scales with the
    number of links rather than paths. The few officers whose result is not provably exact fall
    back to the full candidate lists.

    `hub_degree` only affects the execution plan of that fallback. Nodes up to this degree are
    expanded per officer. A higher-degree node ranks its reachable entities once, and each of its
    officers reads the top of that ranking.
    """
    officer_entities = staged(appointments(edges))
    adjacency = symmetrize_links(staged(undirected_links(edges)))
    nodes = staged(_compute_node_stats(adjacency, officer_entities))
    shortlisted = staged(
        _suggest_from_shortlists(adjacency, nodes, officer_entities, k)
    )
    fallback_officers = staged(
        filter_by_ids(nodes, shortlisted.filter("NOT is_sure").select("id"), "id")
    )
    suggestions = (
        shortlisted.filter("is_sure")
        .selectExpr("*", "posexplode(entities) AS (place, entity_id)")
        .selectExpr(
            "id AS officer_id",
            "place + 1 AS suggestion_rank",
            "entity_id",
            "1 / (degree * odds[place]) AS score",
        )
    )
    if fallback_officers.isEmpty():
        discard(officer_entities, nodes, fallback_officers)
        return suggestions
    return suggestions.union(
        _suggest_from_full_lists(
            fallback_officers, adjacency, nodes, officer_entities, k, hub_degree
        )
    )


def _compute_node_stats(adjacency: DataFrame, officer_entities: DataFrame) -> DataFrame:
    """Compute `degree`, appointment count (`posts`) and `is_entity` for each linked `id`."""
    endpoints = officer_entities.selectExpr(
        "stack(2, officer_id, true, entity_id, false) AS (id, serves)"
    )
    return (
        union_all([adjacency.select("id"), endpoints])
        .groupBy("id")
        .agg(
            F.expr("double(count_if(serves IS NULL)) AS degree"),
            F.expr("count_if(serves) AS posts"),
            F.expr("count_if(NOT serves) > 0 AS is_entity"),
        )
        .filter("degree > 0")
    )


def _suggest_from_shortlists(
    adjacency: DataFrame, nodes: DataFrame, officer_entities: DataFrame, k: int
) -> DataFrame:
    """Select each officer's top `k` new `entities` and their `odds` from neighbor shortlists.

    Any entity truncated from a shortlist ranks after its last entry. The result is therefore exact
    (`is_sure`) if its k-th entry ranks no later than the last entry of every full shortlist.
    Officers with too many shortlists for a single merge have their candidates ranked as rows.
    """
    size = k + _SHORTLIST_MARGIN
    officers = nodes.filter("posts > 0")
    is_hub = F.col("degree") > _MAX_MERGED
    hub_ids = staged(officers.filter(is_hub).select("id"))
    non_hubs = officers.filter(~is_hub)
    shortlists = _build_shortlists(adjacency, nodes, size)
    hub_lists, non_hub_lists = (
        skew_join(
            filter_by_ids(adjacency, ids, "id"), shortlists, "neighbor_id", "left"
        )
        for ids in (hub_ids, non_hubs.select("id"))
    )

    def entry_expr(rank: int) -> str:
        return f"struct(get(odds, {rank - 1}) AS odds, get(entities, {rank - 1}) AS entity_id)"

    cutoff_expr = f"if(size(entities) = {size}, {entry_expr(size)}, NULL)"
    hub_paths = hub_lists.selectExpr(
        "id seeker", "inline(arrays_zip(entities, odds)) (entity_id, odds)"
    )
    hub_top_k = _select_top_new_entities(
        hub_paths, filter_by_ids(officer_entities, hub_ids, "officer_id"), k
    )
    merge_inputs = [
        non_hub_lists.selectExpr("id", "entities", "odds", "1L AS links"),
        hub_top_k.selectExpr(
            "officer_id AS id", "array(entity_id) AS entities", "array(odds) AS odds"
        ),
        hub_lists.groupBy("id").agg(
            F.expr("count(1) AS links"), F.expr(f"min({cutoff_expr}) AS horizon")
        ),
        skew_join(
            officer_entities.selectExpr("officer_id AS id", "entity_id own"),
            hub_ids,
            "id",
            "left_anti",
        ),
    ]
    merged = _merge_candidate_lists(
        union_all(merge_inputs),
        ["id"],
        degree="sum(links)",
        known="array_append(collect_list(own), id)",
        horizon=f"min(coalesce(horizon, {cutoff_expr}))",
    )
    is_exact_expr = f"horizon IS NULL OR (size(entities) = {k} AND {entry_expr(k)} <= horizon) AS is_sure"
    top_entities = _truncate_candidate_lists(merged, "array_except(entities, known)", k)
    return top_entities.selectExpr("id", "degree", "entities", "odds", is_exact_expr)


def _build_shortlists(adjacency: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """Return the top `size` `entities` within two hops of each `neighbor_id`, with their `odds`."""
    hubs = staged(nodes.filter(F.col("degree") > _MAX_MERGED).select("id", "degree"))
    non_hub_links = skew_join(adjacency, hubs.select("id"), "id", "left_anti")
    salted_hub_links = skew_join(adjacency, hubs, "id").selectExpr(
        "id", "neighbor_id", "pmod(xxhash64(neighbor_id), ceil(sqrt(degree))) AS part"
    )
    shortlists = nodes.filter("is_entity").selectExpr(
        "id AS neighbor_id", "array(id) AS entities", "array(1D) AS odds"
    )
    for _ in range(2):
        partials = _merge_candidate_lists(
            skew_join(salted_hub_links, shortlists, "neighbor_id"), ["id", "part"]
        )
        partials = _truncate_candidate_lists(partials, "array_distinct(entities)", size)
        merged = _merge_candidate_lists(
            union_all([skew_join(non_hub_links, shortlists, "neighbor_id"), partials]),
            ["id"],
        )
        truncated = _truncate_candidate_lists(
            merged, "array_except(entities, array(id))", size
        )
        extended = nodes.join(truncated, "id", "left").selectExpr(
            "id AS neighbor_id",
            "is_entity",
            "coalesce(entities, array()) AS entities",
            "coalesce(transform(odds, further -> degree * further), array()) AS odds",
        )
        shortlists = extended.selectExpr(
            "neighbor_id",
            *(
                f"slice(if(is_entity, array_prepend({name}, {self_value}), {name}), 1, {size}) {name}"
                for name, self_value in (("entities", "neighbor_id"), ("odds", "1D"))
            ),
        )
    return shortlists


def _merge_candidate_lists(
    candidate_lists: DataFrame, group_cols: list[str], **agg_exprs: str
) -> DataFrame:
    """Merge each group's lists, sorted by `odds` then entity id, and compute any `agg_exprs`."""
    ranked_expr = "sort_array(flatten(collect_list(arrays_zip(odds, entities))))"
    # Unzip with a generator so that the two arrays are not re-extracted for every element.
    unzip_expr = (
        "inline(array(struct(ranked.entities AS entities, ranked.odds AS odds)))"
    )
    return (
        candidate_lists.repartition(
            task_count(candidate_lists.sparkSession), *group_cols
        )
        .groupBy(*group_cols)
        .agg(
            *(
                F.expr(expr).alias(name)
                for name, expr in {"ranked": ranked_expr, **agg_exprs}.items()
            )
        )
        .selectExpr(*group_cols, *agg_exprs, unzip_expr)
    )


def _truncate_candidate_lists(
    candidate_lists: DataFrame, wanted: str, size: int
) -> DataFrame:
    """Keep the first `size` entities of the SQL expression `wanted`, each with its minimum odds."""
    min_odds = F.expr(
        "transform(kept, e -> element_at(odds, int(array_position(entities, e))))"
    )
    truncated = candidate_lists.withColumn("kept", F.slice(F.expr(wanted), 1, size))
    return truncated.withColumns({"entities": F.col("kept"), "odds": min_odds}).drop(
        "kept"
    )


def _suggest_from_full_lists(
    officers: DataFrame,
    adjacency: DataFrame,
    nodes: DataFrame,
    officer_entities: DataFrame,
    k: int,
    hub_degree: int,
) -> DataFrame:
    """Compute exact suggestions for `officers`, reading each candidate list as far as needed."""
    degrees = nodes.select("id", "degree")
    entities = nodes.filter("is_entity").select("id")
    # Read beyond k, since the officer itself and all its existing entities may be filtered out.
    read_limits = officers.selectExpr("id", f"posts + {k:d} + 1 AS need")
    first_hop = staged(
        attach(
            skew_join(adjacency, read_limits, "id"), degrees, "neighbor_id"
        ).selectExpr(
            "id AS seeker",
            "need",
            "neighbor_id AS id",
            "1D AS odds",
            "neighbor_degree AS degree",
        )
    )
    is_hub = F.col("degree") > hub_degree
    hubs = (
        first_hop.filter(is_hub)
        .groupBy("id", "degree")
        .agg(F.max("need").alias("need"))
    )
    frontier = union_all(
        [first_hop.filter(~is_hub), hubs.withColumn("seeker", F.col("id"))]
    )
    second_hop = staged(
        skew_join(frontier, adjacency, "id").selectExpr(
            "seeker", "need", "neighbor_id AS id", "degree AS odds", "degree"
        )
    )
    visited = staged(
        filter_by_ids(
            degrees, first_hop.union(second_hop).select("id").distinct(), "id"
        )
    )
    entity_links = filter_by_ids(
        skew_join(adjacency, visited, "id"), entities, "neighbor_id"
    )
    one_hop_pages = _paginate_candidates(
        entity_links.selectExpr("id", "neighbor_id entity_id", "degree odds")
    )
    hub_paths = _read_heads(second_hop.filter(is_hub), one_hop_pages)
    two_hop_pages = _paginate_candidates(
        _aggregate_min_odds(hub_paths).withColumnRenamed("seeker", "id")
    )
    paths = (
        filter_by_ids(
            first_hop.selectExpr("seeker", "id AS entity_id", "odds"),
            entities,
            "entity_id",
        )
        .union(_read_heads(first_hop.union(second_hop.filter(~is_hub)), one_hop_pages))
        .union(_read_heads(first_hop.filter(is_hub), two_hop_pages))
    )
    top_entities = _select_top_new_entities(
        paths, filter_by_ids(officer_entities, officers.select("id"), "officer_id"), k
    )
    return attach(top_entities, officers, "officer_id").selectExpr(
        "officer_id",
        "suggestion_rank",
        "entity_id",
        "1 / (officer_degree * odds) AS score",
    )


def _select_top_new_entities(
    paths: DataFrame, officer_entities: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` reachable entities per `seeker`, excluding existing appointments."""
    candidates = (
        _aggregate_min_odds(paths)
        .withColumnRenamed("seeker", "officer_id")
        .join(officer_entities, ["officer_id", "entity_id"], "left_anti")
        .filter("officer_id != entity_id")
    )
    return top_k(
        candidates, ["officer_id"], ascending("odds", "entity_id"), k, "suggestion_rank"
    )


def _aggregate_min_odds(paths: DataFrame) -> DataFrame:
    return paths.groupBy("seeker", "entity_id").agg(F.min("odds").alias("odds"))


def _paginate_candidates(candidates: DataFrame) -> DataFrame:
    """Split each `id`'s entities into numbered pages of `entries`, by `odds` then `entity_id`."""
    return staged(
        number_within(
            staged(candidates), ["id"], ascending("odds", "entity_id"), "position"
        )
        .groupBy("id", F.expr(f"(position - 1) div {_PAGE_SIZE} AS page"))
        .agg(F.expr("collect_list(struct(entity_id, odds AS further_odds)) AS entries"))
    )


def _read_heads(paths: DataFrame, pages: DataFrame) -> DataFrame:
    """Extend each `seeker`'s paths to at least the top `need` entities of the node they end at."""
    last_pages = pages.groupBy("id").agg(F.max("page").alias("last_page"))
    page_requests = (
        skew_join(paths, last_pages, "id")
        .groupBy("seeker", "need", "id", "last_page")
        .agg(F.min("odds").alias("odds"))
        .withColumn(
            "last_page", F.expr(f"least(last_page, (need - 1) div {_PAGE_SIZE})")
        )
        .withColumn("page", F.expr("explode(sequence(0, last_page))"))
    )
    # Most requests hit the same few pages, so repartition before exploding them to avoid skew.
    return (
        skew_join(page_requests, pages, ["id", "page"])
        .repartition(task_count(pages.sparkSession), "seeker", "id", "page")
        .selectExpr("seeker", "odds", "inline(entries)")
        .selectExpr("seeker", "entity_id", "odds * further_odds AS odds")
    )
