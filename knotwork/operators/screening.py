"""Screen the graph against a watchlist, a DataFrame with `term_id` and `term` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.columns import ascending, column
from knotwork.functions.text import fuzzy_pattern, name_key, searchable_text
from knotwork.functions.values import parse_as
from knotwork.graph import NODE_COLUMNS, Graph
from knotwork.operators.lookup import node_labels, record_order
from knotwork.operators.neighbors import traverse_edges
from knotwork.operators.search import DEFAULT_PAGE_SIZE
from knotwork.plans.joins import skew_join
from knotwork.plans.partitions import repartition_if_small
from knotwork.plans.ranking import top_k
from knotwork.plans.staging import staged
from knotwork.plans.text_joins import edit_distance_join, fuzzy_join


def search_many(
    table: DataFrame,
    terms: DataFrame,
    column_name: str = "display_name",
    fuzzy: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Search one column for every term, returning each matching row with the term's columns.

    Each term matches the same rows as an individual search. Null or unparseable terms match
    nothing. If `limit` is set, only the first `limit` matches per term are returned.
    """
    if column_name not in table.columns:
        raise ValueError(f"Invalid column {column_name!r}")
    row_struct = F.struct("*").alias("row")
    term_struct = F.struct("*").alias("listed")
    if fuzzy:
        matches = fuzzy_join(
            repartition_if_small(table).select(
                row_struct, searchable_text(column(column_name)).alias("text")
            ),
            terms.select(term_struct, fuzzy_pattern(F.col("term")).alias("pattern")),
        )
    else:
        parsed_term = parse_as(F.col("term"), table.schema[column_name].dataType)
        matches = skew_join(
            table.select(row_struct, column(column_name).alias("value")),
            terms.select(term_struct, parsed_term.alias("value")),
            "value",
        )
    matches = matches.select("listed.*", "row.*")
    if limit is None:
        return matches
    return top_k(matches, ["term_id"], record_order(table), limit, "page_position")


def screen_exact(nodes: DataFrame, terms: DataFrame) -> DataFrame:
    """Return node rows whose name equals a term, plus a null-padded row per unmatched term."""
    # Avoid an outer join, because Spark cannot split a skewed name on its null-supplying side.
    matches = staged(search_many(nodes, terms))
    unmatched = terms.join(matches.select("term_id").distinct(), "term_id", "left_anti")
    return matches.unionByName(unmatched, allowMissingColumns=True)


def screen_fuzzy(
    nodes: DataFrame, terms: DataFrame, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the first page of fuzzy name matches for each term, with its `total_matches`.

    Terms are deduplicated by pattern before matching. Matches are counted and limited map-side,
    so even a term that matches every name needs very little storage or shuffle.
    """
    pattern = F.regexp_replace(F.lower("term"), r"\A%+|%+\z|(?<=%)%+", "").alias("term")
    patterns = terms.select(pattern).distinct()
    matches = search_many(nodes.select(*NODE_COLUMNS), patterns, fuzzy=True)
    totals = matches.groupBy("term").agg(F.count("*").alias("total_matches"))
    pages = top_k(matches, ["term"], ascending(*NODE_COLUMNS), limit, "page_position")
    return skew_join(
        terms.select("term_id", pattern), pages.join(totals, "term"), "term"
    ).select("term_id", "page_position", *NODE_COLUMNS, "total_matches")


def screen_near(
    nodes: DataFrame, terms: DataFrame, max_distance: int = 2, min_term_length: int = 6
) -> DataFrame:
    """Return ids whose full name is within `max_distance` edits of a term, with the min `distance`.

    Terms shorter than `min_term_length` are skipped, as they would match almost any short name.
    """
    names = repartition_if_small(nodes.select("id", "display_name"))
    normalized_terms = terms.select("term_id", name_key("term").alias("term"))
    matches = edit_distance_join(
        names.select("id", name_key("display_name").alias("text")),
        normalized_terms.filter(F.length("term") >= min_term_length),
        max_distance,
    )
    return matches.groupBy("term_id", "id").agg(F.min("distance").alias("distance"))


def watchlist_hits(nodes: DataFrame, terms: DataFrame) -> DataFrame:
    """Return distinct (`term_id`, `id`) where a name equals a term, ignoring case and whitespace."""
    term_keys = terms.select("term_id", name_key("term").alias("name_key")).filter(
        "name_key != ''"
    )
    names = nodes.select("id", name_key("display_name").alias("name_key"))
    return skew_join(names, term_keys, "name_key").select("term_id", "id").distinct()


def watched_ids(nodes: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the distinct node ids from `watchlist_hits`."""
    return watchlist_hits(nodes, terms).select("id").distinct()


def expand_hits(graph: Graph, terms: DataFrame) -> DataFrame:
    """Return each watchlist hit's distinct neighbors, with outgoing and incoming edge counts."""
    hits = staged(watchlist_hits(graph.nodes, terms).withColumnRenamed("id", "seed_id"))
    edge_counts = (
        traverse_edges(graph, hits)
        .groupBy("seed_id", "neighbor_id")
        .agg(
            F.expr("count_if(side = 'out') out_edges"),
            F.expr("count_if(side = 'in') in_edges"),
        )
    )
    labels = node_labels(graph.nodes).toDF(
        "neighbor_id", "neighbor_type", "neighbor_name"
    )
    return skew_join(
        skew_join(edge_counts, labels, "neighbor_id"), hits, "seed_id"
    ).select(
        "term_id",
        F.col("seed_id").alias("hit_id"),
        *labels.columns,
        "out_edges",
        "in_edges",
    )
