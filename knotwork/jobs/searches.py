"""Jobs that search nodes and edges and screen names against a watchlist."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.graph import NODE_COLUMNS
from knotwork.operators import saved_searches, screening, search
from knotwork.operators.search import (
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
    Criteria,
    search_table,
)
from knotwork.sources.store import open_graph, read_table, read_tables

# Default search parameters for the jobs below.
_STRUCK_OFF_IN_XVM = {"jurisdiction": "XVM", "status": "struck off"}
_LIVE_TRADING_COMPANIES = {
    "display_name": "trading",
    "status": "live",
    "company_type": "company",
}
_DIRECTORS_SINCE_2010 = {"link": "director", "start_date": "2010-"}
_HOLDINGS = {"display_name": "holding"}
_TYPED_VALUES = (
    ("share_capital", "50000"),
    ("share_capital", "01000.00"),
    ("incorporation_date", "2000-01-01"),
)
_NAME_PATTERNS = ("h_ld%LTD", "ÉQUIPE", "s.a.", "oil\\gas")
_FACETS = ("node_type", "jurisdiction", "status", "dataset")


def search_exact(
    spark: SparkSession, data_dir: str, criteria: Criteria = _STRUCK_OFF_IN_XVM
) -> DataFrame:
    """Return the nodes that match all criteria exactly."""
    return search_table(read_table(spark, data_dir, "nodes"), criteria)


def search_multi(
    spark: SparkSession, data_dir: str, criteria: Criteria = _LIVE_TRADING_COMPANIES
) -> DataFrame:
    """Return the nodes that match all fuzzy criteria."""
    return search_table(read_table(spark, data_dir, "nodes"), criteria, fuzzy=True)


def search_edges(
    spark: SparkSession, data_dir: str, criteria: Criteria = _DIRECTORS_SINCE_2010
) -> DataFrame:
    """Return the edges that match all fuzzy criteria; dates are matched in ISO format."""
    return search_table(read_table(spark, data_dir, "edges"), criteria, fuzzy=True)


def search_typed(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[tuple[str, str]] = _TYPED_VALUES,
) -> DataFrame:
    """Search numeric and date columns using string values, one search per (column, value)."""
    matches = search.search_each(
        read_table(spark, data_dir, "nodes"), searches, fuzzy=False
    )
    return matches.select(
        "column_name",
        "wanted",
        "id",
        "display_name",
        "incorporation_date",
        "share_capital",
    )


def search_fuzzy(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = _NAME_PATTERNS
) -> DataFrame:
    """Run a case-insensitive substring search on node names per pattern, with wildcard support."""
    searches = [("display_name", pattern) for pattern in patterns]
    matches = search.search_each(
        read_table(spark, data_dir, "nodes"), searches, fuzzy=True
    )
    return matches.select("wanted", "id", "display_name", "node_type")


def search_limit(
    spark: SparkSession,
    data_dir: str,
    criteria: Criteria = _HOLDINGS,
    table: str = "nodes",
    fuzzy: bool = True,
    limit: int = MAX_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one result page with all columns; defaults to the first page at maximum size."""
    return search.search_page(
        open_graph(spark, data_dir), criteria, table, fuzzy, limit, offset
    )


def search_offset(
    spark: SparkSession,
    data_dir: str,
    criteria: Criteria = _HOLDINGS,
    table: str = "nodes",
    fuzzy: bool = True,
    limit: int = DEFAULT_PAGE_SIZE,
    offset: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one result page with all columns; defaults to the second page."""
    return search_limit(spark, data_dir, criteria, table, fuzzy, limit, offset)


def search_all_pages(
    spark: SparkSession,
    data_dir: str,
    criteria: Criteria = _HOLDINGS,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Paginate all results of a fuzzy search, in the same order as single-page queries."""
    matches = search_table(read_table(spark, data_dir, "nodes"), criteria, fuzzy=True)
    return search.paginate(matches.select(*NODE_COLUMNS), page_size)


def search_facets(
    spark: SparkSession,
    data_dir: str,
    name: str = "capital",
    facets: Sequence[str] = _FACETS,
) -> DataFrame:
    """Return facet counts over all matches of a name search, to help refine it."""
    nodes = read_table(spark, data_dir, "nodes")
    return search.count_facets(
        search_table(nodes, {"display_name": name}, fuzzy=True), facets
    )


def search_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each saved search is valid, or why it is rejected."""
    searches = read_table(spark, data_dir, "saved_searches")
    validated = saved_searches.validate_searches(open_graph(spark, data_dir), searches)
    return validated.select("search_id", "status")


def search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved search and return its page of nodes or edges."""
    searches = read_table(spark, data_dir, "saved_searches")
    return saved_searches.answer_searches(open_graph(spark, data_dir), searches)


def search_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows on each saved search's page, to identify empty results."""
    searches = read_table(spark, data_dir, "saved_searches")
    return saved_searches.count_searches(open_graph(spark, data_dir), searches)


def search_batch(
    spark: SparkSession,
    data_dir: str,
    column_name: str = "display_name",
    table: str = "nodes",
) -> DataFrame:
    """Count exact and fuzzy matches per watchlist term, to identify overly broad terms."""
    df = read_table(spark, data_dir, table)
    terms = read_table(spark, data_dir, "watchlist").select("term_id", "term")
    counts = terms
    for count_col, fuzzy in (("exact_matches", False), ("fuzzy_matches", True)):
        matches = screening.search_many(df, terms, column_name, fuzzy)
        term_counts = matches.groupBy("term_id").agg(F.count("*").alias(count_col))
        counts = counts.join(term_counts, "term_id", "left")
    return counts.fillna(0)


def search_batch_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact node name matches for each watchlist term, keeping unmatched terms."""
    nodes, watchlist = _read_nodes_and_watchlist(spark, data_dir)
    matches = screening.screen_exact(nodes.select(*NODE_COLUMNS, "dataset"), watchlist)
    return matches.select("term_id", "term", "list_name", "id", "node_type", "dataset")


def search_batch_fuzzy(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the first page of fuzzy name matches and the total count per watchlist term."""
    return screening.screen_fuzzy(*_read_nodes_and_watchlist(spark, data_dir), limit)


def watchlist_near_matches(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Return the nodes whose name is within `max_distance` edits of a watchlist term."""
    return screening.screen_near(
        *_read_nodes_and_watchlist(spark, data_dir), max_distance
    )


def search_then_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct neighbors of each watchlist match, with edge counts."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return screening.expand_hits(open_graph(spark, data_dir), watchlist)


def _read_nodes_and_watchlist(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, ["nodes", "watchlist"])
