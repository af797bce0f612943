"""Search nodes or edges by any column.

Criteria map column names to string values and are combined with AND. Exact search parses each
value as its column's type; fuzzy search follows the rules in `knotwork.functions.text`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.columns import all_of, any_of, column
from knotwork.functions.text import fuzzy_regex, searchable_text
from knotwork.functions.values import nan_to_null, parse_as
from knotwork.graph import Graph
from knotwork.operators.lookup import record_order, sortable_columns
from knotwork.plans.paging import fetch_deep_pages
from knotwork.plans.ranking import MAX_TOP_K, number_rows

DEFAULT_PAGE_SIZE = 25
MAX_PAGE_SIZE = 100

Criteria = Mapping[str, str]


def search(
    graph: Graph, criteria: Criteria, table: str = "nodes", fuzzy: bool = False
) -> DataFrame:
    """Return all rows of 'nodes' or 'edges' that match the criteria. See `search_table`."""
    return search_table(graph.table(table), criteria, fuzzy)


def search_page(
    graph: Graph,
    criteria: Criteria,
    table: str = "nodes",
    fuzzy: bool = False,
    limit: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of `search` results, ordered by id first so that pages never overlap."""
    if not 0 <= limit <= MAX_PAGE_SIZE or offset < 0:
        raise ValueError(
            f"Invalid page: limit must be 0 to {MAX_PAGE_SIZE} and offset at least 0"
        )
    matches = search(graph, criteria, table, fuzzy)
    if offset + limit <= MAX_TOP_K:
        return matches.orderBy(*record_order(matches)).offset(offset).limit(limit)
    request = {"search_id": 0, "page_offset": offset, "page_end": offset + limit}
    packed = matches.select(
        "id",
        F.struct("*").alias("row"),
        *(F.lit(min(value, 2**63 - 1)).alias(name) for name, value in request.items()),
    )
    order_by = [
        F.col("row")[name].asc_nulls_last() for name in sortable_columns(matches)
    ]
    return (
        fetch_deep_pages(packed, order_by).orderBy("rank").limit(limit).select("row.*")
    )


def search_table(
    table: DataFrame, criteria: Criteria | None, fuzzy: bool = False
) -> DataFrame:
    """Return matching rows with all columns and NaN as null. Empty criteria match no rows."""
    predicate = build_predicate(table, criteria, fuzzy) if criteria else F.lit(False)
    return nan_to_null(table.filter(predicate))


def search_each(
    table: DataFrame, searches: Sequence[tuple[str, str]], fuzzy: bool
) -> DataFrame:
    """Run an independent search for each (`column_name`, `wanted`) pair in a single scan."""
    predicates = [
        build_predicate(table, {name: value}, fuzzy) for name, value in searches
    ]
    labels = [
        F.when(
            predicate,
            F.struct(F.lit(name).alias("column_name"), F.lit(value).alias("wanted")),
        )
        for predicate, (name, value) in zip(predicates, searches)
    ]
    matches = table.filter(any_of(predicates)).select(
        F.inline(F.array_compact(F.array(*labels))), "*"
    )
    return nan_to_null(matches)


def build_predicate(
    table: DataFrame, criteria: Criteria, fuzzy: bool = False
) -> Column:
    """Build a predicate that selects the rows of `table` matching all criteria.

    Raises ValueError if a name does not exactly match a column, or if a value is null or cannot
    be parsed as its column's type. Values are cast instead of columns, so exact criteria are
    pushed down to the Parquet scan.
    """
    for name in criteria:
        if name not in table.columns:
            raise ValueError(f"Invalid column {name!r}")
    for name, value in criteria.items():
        if value is None:
            raise ValueError(f"Invalid value None for column {name!r}")
    if fuzzy:
        return all_of(_contains(name, str(value)) for name, value in criteria.items())
    return all_of(_equals(table, name, str(value)) for name, value in criteria.items())


def paginate(matches: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Return every row with its `page_no`, `page_position` and `page_count` (rows on the page)."""
    numbered = number_rows(matches, record_order(matches), "_index", start=0)
    position = F.col("_index") % page_size
    rows_from_page_start = numbered.count() - (F.col("_index") - position)
    return numbered.select(
        F.expr(f"_index div {page_size:d} + 1").alias("page_no"),
        (position + 1).cast("int").alias("page_position"),
        F.least(rows_from_page_start, F.lit(page_size)).cast("int").alias("page_count"),
        *map(column, matches.columns),
    )


def count_facets(matches: DataFrame, facet_columns: Sequence[str]) -> DataFrame:
    """Count rows and distinct ids per value of each facet column, with totals as facet 'all'."""
    counts = [
        F.count("*").alias("match_rows"),
        F.count_distinct("id").alias("match_ids"),
    ]
    facets = [
        F.struct(
            F.lit(name).alias("facet"), column(name).cast("string").alias("facet_value")
        )
        for name in facet_columns
    ]
    by_value = matches.select("id", F.inline(F.array(*facets))).groupBy(
        "facet", "facet_value"
    )
    overall = matches.agg(F.lit("all").alias("facet"), *counts)
    return by_value.agg(*counts).unionByName(overall, allowMissingColumns=True)


def _contains(name: str, value: str) -> Column:
    text = searchable_text(column(name))
    if "%" in value or "_" in value:
        return F.rlike(text, fuzzy_regex(F.lit(value)))
    return text.contains(F.lower(F.lit(value)))


def _equals(table: DataFrame, name: str, value: str) -> Column:
    data_type = table.schema[name].dataType
    parsed_value = parse_as(F.lit(value), data_type)
    # Spark evaluates a query over VALUES at planning time, so this check does not trigger a job.
    if table.sparkSession.sql("VALUES (0)").filter(parsed_value.isNull()).collect():
        raise ValueError(
            f"Invalid value {value!r} for {data_type.simpleString()} column {name!r}"
        )
    return column(name) == parsed_value
