"""Tests for batched saved searches against a pure-Python reference implementation."""

import re
from collections import Counter
from datetime import date, datetime

import pytest

from knotwork import open_graph
from knotwork.jobs import searches
from knotwork.operators.saved_searches import answer_searches, validate_searches
from tests.brute_force import fuzzy_contains
from tests.support import make_dataframe, read_records, rows

SEARCHES_SCHEMA = (
    "search_id bigint, table_name string, fuzzy boolean, page_limit int, page_offset int, "
    "criteria array<struct<column_name: string, wanted: string>>"
)


def parse_column_value(column: str, text: str):
    """Parse text as the type inferred from the sample column's name, or raise ValueError."""
    parsers = {
        "id": ("-?[0-9]{1,18}", int),
        "capital": (r"-?[0-9]+(\.[0-9]+)?", float),
        "pct": (r"-?[0-9]+(\.[0-9]+)?", float),
        "date": ("....-..-..", date.fromisoformat),
        "at": ("....-..-.. ..:..:..", datetime.fromisoformat),
    }
    pattern, parse = parsers.get(column.split("_")[-1], ("(?s).*", str))
    if not re.fullmatch(pattern, text):
        raise ValueError(text)
    return parse(text)


def expected_search_result(tables: dict, search: dict) -> tuple[str, list[tuple]]:
    defaults = {
        "table_name": "nodes",
        "page_limit": 25,
        "page_offset": 0,
        "criteria": [],
    }
    table_name, limit, offset, criteria = (
        default if search[field] is None else search[field]
        for field, default in defaults.items()
    )
    filters = {c and c["column_name"]: c and c["wanted"] for c in criteria}
    if not 0 <= limit <= 100 or offset < 0:
        return "bad_page", []
    if table_name not in tables:
        return "bad_table", []
    if not filters:
        return "no_criteria", []
    if filters.keys() - tables[table_name][0].keys():
        return "bad_column", []
    if None in filters.values():
        return "bad_value", []
    if not search["fuzzy"]:
        try:
            filters = {
                column: parse_column_value(column, text)
                for column, text in filters.items()
            }
        except ValueError:
            return "bad_value", []

    def matches_filter(column_value, filter_value) -> bool:
        if search["fuzzy"]:
            return column_value is not None and fuzzy_contains(
                str(column_value), filter_value
            )
        return column_value == filter_value

    matches = [
        (row["id"], row[f"{table_name[:-1]}_type"], row.get("display_name"))
        for row in tables[table_name]
        if all(matches_filter(row[column], value) for column, value in filters.items())
    ]
    matches.sort(key=lambda match: [(value is None, value) for value in match])
    page = matches[offset : offset + limit]
    return "ok", [
        (search["search_id"], n, *row, len(page)) for n, row in enumerate(page, start=1)
    ]


@pytest.fixture(scope="module")
def tables(rough_folder):
    return {name: read_records(rough_folder, name) for name in ("nodes", "edges")}


def test_sample_searches_match_reference(spark, rough_folder, tables):
    expected = {
        s["search_id"]: expected_search_result(tables, s)
        for s in read_records(rough_folder, "saved_searches")
    }
    statuses = sorted(
        (search_id, status) for search_id, (status, _) in expected.items()
    )
    pages = sorted(row for _, page in expected.values() for row in page)
    page_sizes = Counter(row[0] for row in pages)
    assert rows(searches.search_validation(spark, rough_folder)) == statuses
    assert rows(searches.search_pages(spark, rough_folder)) == pages
    counts = [
        (search_id, status, page_sizes[search_id]) for search_id, status in statuses
    ]
    assert rows(searches.search_count(spark, rough_folder)) == counts


def test_pagination_with_large_offsets(spark, rough_folder, tables):
    match_all_criteria = [{"column_name": "id", "wanted": ""}]
    offsets = [900, 901, 2500, len(tables["edges"]) - 7, 2**31 - 1]
    searches_df = make_dataframe(
        spark,
        [(n, "edges", True, 100, n, match_all_criteria) for n in offsets],
        SEARCHES_SCHEMA,
    )
    expected = [
        row
        for s in searches_df.collect()
        for row in expected_search_result(tables, s.asDict(recursive=True))[1]
    ]
    assert rows(
        answer_searches(open_graph(spark, rough_folder), searches_df)
    ) == sorted(expected)


def test_validation_enforces_strict_value_formats(spark, rough_folder):
    valid_values = {
        "id": ["-9223372036854775808", "007"],
        "share_capital": ["-01.50", "9" * 400],
        "incorporation_date": ["2024-02-29", "0001-01-01"],
        "updated_at": ["2025-01-31 23:59:59"],
    }
    invalid_values = {
        "id": ["9223372036854775808", "+1", " 1", "1\n", ""],
        "share_capital": ["1e3", "NaN", ".5", "5.", "1d"],
        "incorporation_date": ["2023-02-29", "2023-2-1", "2023", "2023-02-01 00:00:00"],
        "updated_at": [
            f"2025-01-31{time}" for time in ("", "T10:00:00", " 24:00:00", " 10:00:60")
        ],
    }
    cases = [
        ({"column_name": column, "wanted": text}, status)
        for status, examples in (("ok", valid_values), ("bad_value", invalid_values))
        for column, texts in examples.items()
        for text in texts
    ] + [(None, "bad_column")]
    criteria, statuses = zip(*cases)
    search_rows = [
        (search_id, None, None, None, None, [criterion])
        for search_id, criterion in enumerate(criteria)
    ]
    validated_df = validate_searches(
        open_graph(spark, rough_folder),
        make_dataframe(spark, search_rows, SEARCHES_SCHEMA),
    )
    assert rows(validated_df, "search_id", "status") == list(enumerate(statuses))


def test_returns_no_pages_when_all_searches_are_invalid(spark, awkward_graph):
    searches_df = make_dataframe(
        spark, [(1, "people", None, None, None, None)], SEARCHES_SCHEMA
    )
    assert rows(answer_searches(awkward_graph, searches_df)) == []
