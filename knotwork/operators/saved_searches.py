"""Batch validation and execution of saved searches.

A search is a row of `search_id`, `table_name`, `fuzzy`, `page_limit`, `page_offset` and
`criteria`, an array of (`column_name`, `wanted`). Searches are joined to the graph as data, so
any number of them can run in a few scans and search values are never interpolated into SQL.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from knotwork.functions.columns import all_of, any_of, ascending, column, first_label
from knotwork.functions.text import fuzzy_match, fuzzy_pattern, searchable_text
from knotwork.functions.values import parse_as
from knotwork.graph import TYPE_COLUMN, Graph
from knotwork.operators.search import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE
from knotwork.plans.joins import skew_join, union_all
from knotwork.plans.paging import fetch_deep_pages
from knotwork.plans.partitions import repartition_if_small, run_concurrently
from knotwork.plans.ranking import MAX_TOP_K, top_k
from knotwork.plans.staging import staged
from knotwork.plans.text_joins import fuzzy_join

_DEFAULTS = {
    "table_name": "nodes",
    "fuzzy": False,
    "page_limit": DEFAULT_PAGE_SIZE,
    "page_offset": 0,
}
_PAGE_COLUMNS = ("search_id", "page_offset", "page_end")
_MATCHES_SCHEMA = (
    "search_id bigint, page_offset int, page_end bigint, id bigint, row_type string, "
    "display_name string"
)


def validate_searches(graph: Graph, searches: DataFrame) -> DataFrame:
    """Fill in search defaults and add a `status`: 'ok' or the first validation error.

    If a column appears in several criteria, only the last is kept. Validation uses only the
    graph's schemas.
    """
    criteria = F.col("criteria")

    def is_last_occurrence(criterion: Column, index: Column) -> Column:
        later_criteria = F.slice(criteria, index + 2, F.size(criteria))
        return ~F.exists(
            later_criteria,
            lambda c: c["column_name"].eqNullSafe(criterion["column_name"]),
        )

    def any_criterion(has_error: Callable[[DataFrame, Column], Column]) -> Column:
        def is_invalid(criterion: Column) -> Column:
            return any_of(
                (F.col("table_name") == name) & has_error(table, criterion)
                for name, table in graph.tables.items()
            )

        return F.exists(criteria, is_invalid)

    error_conditions = {
        "bad_page": F.expr(
            f"page_limit NOT BETWEEN 0 AND {MAX_PAGE_SIZE} OR page_offset < 0"
        ),
        "bad_table": ~F.col("table_name").isin(*graph.tables),
        "no_criteria": criteria.isNull() | (F.size(criteria) == 0),
        "bad_column": any_criterion(_has_unknown_column),
        "bad_value": any_criterion(_has_invalid_value),
    }
    return (
        searches.fillna(_DEFAULTS)
        .withColumn("criteria", F.filter(criteria, is_last_occurrence))
        .withColumn("status", first_label(error_conditions, otherwise="ok"))
    )


def answer_searches(graph: Graph, searches: DataFrame) -> DataFrame:
    """Return the requested page of each valid search. Invalid searches produce no rows.

    Matches are ordered by `id`, `row_type` and `display_name`. `page_position` is 1-based and
    `page_count` is the number of rows on the page. Shallow pages apply a top-k limit before the
    shuffle; deep pages sort only the id range around the page.
    """
    runnable = _prepare_searches(validate_searches(graph, searches))
    sort_order = ascending("id", "row_type", "display_name")

    def paginate(matches: DataFrame, max_page_end: int) -> DataFrame:
        if max_page_end > MAX_TOP_K:
            return fetch_deep_pages(matches, sort_order)
        ranked = top_k(matches, ["search_id"], sort_order, max_page_end, "rank")
        return ranked.filter("rank > page_offset AND rank <= page_end")

    return _execute_searches(
        graph, runnable, paginate, f"page_end > {MAX_TOP_K}"
    ).selectExpr(
        "search_id",
        "int(rank - page_offset) AS page_position",
        "id",
        "row_type",
        "display_name",
        "int(count(1) OVER (PARTITION BY search_id)) AS page_count",
    )


def count_searches(graph: Graph, searches: DataFrame) -> DataFrame:
    """Return each search's `status` and `page_count`, counting matches without sorting them."""
    validated = validate_searches(graph, searches)
    page_count = F.expr(
        "greatest(least(count(1), page_end) - page_offset, 0) AS page_count"
    )
    counts = _execute_searches(
        graph,
        _prepare_searches(validated),
        lambda matches, _: matches.groupBy(*_PAGE_COLUMNS).agg(page_count),
    )
    return validated.join(counts, "search_id", "left").selectExpr(
        "search_id", "status", "int(coalesce(page_count, 0)) AS page_count"
    )


def _has_unknown_column(table: DataFrame, criterion: Column) -> Column:
    name = criterion["column_name"]
    return name.isNull() | ~name.isin(table.columns)


def _has_invalid_value(table: DataFrame, criterion: Column) -> Column:
    names_by_type = defaultdict(list)
    for field in table.schema:
        names_by_type[field.dataType].append(field.name)
    name = criterion["column_name"]
    search_value = criterion["wanted"]
    is_unparseable = any_of(
        name.isin(names) & parse_as(search_value, data_type).isNull()
        for data_type, names in names_by_type.items()
    )
    return search_value.isNull() | (~F.col("fuzzy") & is_unparseable)


def _prepare_searches(validated: DataFrame) -> DataFrame:
    """Return valid searches with a nonzero limit, adding the `wanted` map and the join `keys`.

    Exact searches join on all their columns; fuzzy searches join on the column with the longest
    search value.
    """
    length_key_sql = (
        "struct(length(translate(c.wanted, '%_', '')), c.column_name AS name)"
    )
    fuzzy_key_sql = f"array_max(transform(criteria, c -> {length_key_sql})).name"
    return staged(
        validated.filter("status = 'ok' AND page_limit > 0").selectExpr(
            "search_id",
            "table_name",
            "fuzzy",
            "page_offset",
            "bigint(page_offset) + page_limit AS page_end",
            "map_from_entries(criteria) AS wanted",
            f"if(fuzzy, array({fuzzy_key_sql}), sort_array(criteria.column_name)) AS keys",
        )
    )


def _execute_searches(
    graph: Graph,
    searches: DataFrame,
    finalize: Callable[[DataFrame, int], DataFrame],
    split_condition: str = "false",
) -> DataFrame:
    """Run one join per batch of searches and union each `finalize(matches, max_page_end)`.

    Searches are batched by table and match mode (exact or fuzzy). Those that satisfy the SQL
    predicate `split_condition` run in separate batches.
    """
    searches = searches.withColumn("apart", F.expr(split_condition))
    # Only column name combinations are collected, so size is bounded by schema, not row count.
    batches = (
        searches.selectExpr("*", "explode(map_keys(wanted)) AS name")
        .groupBy("table_name", "fuzzy", "apart")
        .agg(
            F.max("page_end"),
            *(F.sort_array(F.collect_set(name)) for name in ("name", "keys")),
        )
        .collect()
    )

    def run_batch(batch: Row) -> DataFrame:
        table_name, fuzzy, is_split, max_page_end, names, key_sets = batch
        display_name_sql = (
            "display_name" if table_name == "nodes" else "string(NULL) AS display_name"
        )
        rows = graph.table(table_name).select(
            "id",
            F.expr(f"{TYPE_COLUMN[table_name]} AS row_type"),
            F.expr(display_name_sql),
            *(column(name).alias(f"cell_{index}") for index, name in enumerate(names)),
        )
        batch_searches = searches.filter(
            f"table_name = '{table_name}' AND fuzzy = {fuzzy}"
        )
        find_matches = _fuzzy_matches if fuzzy else _exact_matches
        matches = find_matches(
            rows, batch_searches.filter(F.col("apart") == is_split), names, key_sets
        )
        return finalize(
            matches.select(*_PAGE_COLUMNS, "id", "row_type", "display_name"),
            max_page_end,
        )

    results = run_concurrently(graph.spark, run_batch, sorted(batches))
    return union_all(
        results or [finalize(graph.spark.createDataFrame([], _MATCHES_SCHEMA), 1)]
    )


def _exact_matches(
    rows: DataFrame, searches: DataFrame, names: list[str], key_sets: list[list[str]]
) -> DataFrame:
    """Equi-join rows to searches, hashing each row once per combination of searched columns."""
    indexes = range(len(names))
    search_values = {
        f"wanted_{i}": parse_as(
            F.col("wanted")[names[i]], rows.schema[f"cell_{i}"].dataType
        )
        for i in indexes
    }
    hashed_searches = (
        searches.withColumns(search_values)
        .withColumn("asked_set", F.array_position(F.lit(key_sets), F.col("keys")))
        .withColumn("digest", _hash_join_key("asked_set", search_values))
        .select(*_PAGE_COLUMNS, "digest", *search_values)
    )

    def mask_unless_key(index: int) -> Column:
        key_set_ids = [
            str(n) for n, keys in enumerate(key_sets, start=1) if names[index] in keys
        ]
        return F.expr(f"if(key_set IN ({', '.join(key_set_ids)}), cell_{index}, NULL)")

    hashed_rows = rows.selectExpr(
        "*", f"explode(sequence(1L, {len(key_sets)})) AS key_set"
    ).withColumn("digest", _hash_join_key("key_set", map(mask_unless_key, indexes)))
    match_conditions = [
        f"(wanted_{i} IS NULL OR wanted_{i} = cell_{i})" for i in indexes
    ]
    return skew_join(hashed_rows, hashed_searches, "digest").filter(
        " AND ".join(match_conditions)
    )


def _hash_join_key(key_set_column: str, values: Iterable[Column | str]) -> Column:
    """Pack a key set id and a hash of its column values into a single bigint join key."""
    return F.shiftleft(key_set_column, 32) + F.hash(*values)


def _fuzzy_matches(
    rows: DataFrame, searches: DataFrame, names: list[str], key_sets: list[list[str]]
) -> DataFrame:
    """Run a `fuzzy_join` on each search's key column, then filter by its remaining criteria."""
    indexes = range(len(names))
    key_entries_sql = ", ".join(
        f"{names.index(key)}, text_{names.index(key)}" for (key,) in key_sets
    )
    texts = (
        repartition_if_small(rows)
        .withColumns(
            {f"text_{i}": searchable_text(F.col(f"cell_{i}")) for i in indexes}
        )
        .selectExpr("*", f"explode(map({key_entries_sql})) AS (lead, text)")
    )
    column_patterns = F.transform(
        F.lit(names), lambda name: fuzzy_pattern(F.col("wanted")[name])
    )
    patterns = searches.select(
        *_PAGE_COLUMNS,
        column_patterns.alias("patterns"),
        (F.array_position(F.lit(names), F.col("keys")[0]) - 1)
        .cast("int")
        .alias("lead"),
    ).selectExpr("*", "get(patterns, lead) AS pattern")
    match_conditions = [
        F.expr(f"lead = {i} OR patterns[{i}].literal IS NULL")
        | fuzzy_match(F.expr(f"text_{i}"), F.expr(f"patterns[{i}]"))
        for i in indexes
    ]
    return fuzzy_join(texts, patterns, channel="lead").filter(all_of(match_conditions))
