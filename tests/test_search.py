"""Tests for single searches and multi-term batch searches."""

import random

import pytest
from pyspark.sql import functions as F

from knotwork import Graph, search, search_many, search_page
from knotwork.functions.text import fuzzy_pattern
from knotwork.functions.text import name_key as key_of
from knotwork.jobs import searches
from knotwork.operators.screening import screen_fuzzy, screen_near
from knotwork.operators.search import paginate, count_facets, search_table
from knotwork.plans.text_joins import fuzzy_join
from tests.brute_force import fuzzy_contains, edit_distance, normalize_name
from tests.support import NODES_SCHEMA, make_dataframe, read_records, rows, values

TERMS_SCHEMA = "term_id bigint, term string"
NAMED_NODE_IDS = [-8, 1, 2, 3, 4, 6, 7]


@pytest.mark.parametrize(
    ("criteria", "ids"),
    [
        ({"display_name": "Hub"}, [1]),
        ({"display_name": "hub"}, []),
        ({"display_name": "a_b"}, []),
        ({"display_name": "x' OR '1'='1"}, []),
        ({"id": "-8"}, [-8]),
        ({"id": "01", "score": "01.50"}, [1]),
        ({"node_type": "company", "score": "2"}, [6]),
        ({}, []),
    ],
)
def test_exact_search(awkward_graph, criteria, ids):
    assert values(search(awkward_graph, criteria)) == ids


@pytest.mark.parametrize(
    ("value", "ids"),
    [
        ("a_b", [2, 3, 4]),
        ("a\\b", [4]),
        ("école", [7]),
        ("a.b", []),
        ("%", NAMED_NODE_IDS),
        ("", NAMED_NODE_IDS),
    ],
)
def test_fuzzy_search(awkward_graph, value, ids):
    assert values(search(awkward_graph, {"display_name": value}, fuzzy=True)) == ids


def test_search_supports_edges_and_fuzzy_matches_numbers_as_text(awkward_graph):
    assert values(search(awkward_graph, {"edge_type": "owns"}, "edges")) == [1, 5, 6, 8]
    assert values(search(awkward_graph, {"source_id": "9"}, "edges", fuzzy=True)) == [6]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ({"criteria": {"colour": "red"}, "table": "people"}, "Invalid table"),
        ({"criteria": {}, "table": "Nodes"}, "Invalid table"),
        ({"criteria": {"id": None, "Display_Name": "Hub"}}, "Invalid column"),
        ({"criteria": {"id": "abc"}}, "Invalid value"),
        ({"criteria": {"id": "1.0"}}, "Invalid value"),
        ({"criteria": {"display_name": None}, "fuzzy": True}, "Invalid value"),
        ({"criteria": {"id": "1"}, "limit": 101}, "Invalid page"),
        ({"criteria": {"id": "1"}, "limit": -1}, "Invalid page"),
        ({"criteria": {"id": "1"}, "offset": -1}, "Invalid page"),
    ],
)
def test_rejects_invalid_search_arguments(awkward_graph, arguments, message):
    with pytest.raises(ValueError, match=message):
        search_page(awkward_graph, **arguments)


def test_pages_cover_all_results_and_match_full_export(awkward_graph):
    criteria = {"display_name": ""}
    pages = [
        [
            row.id
            for row in search_page(
                awkward_graph, criteria, "nodes", True, 3, offset
            ).collect()
        ]
        for offset in (0, 3, 6, 9)
    ]
    assert pages == [NAMED_NODE_IDS[:3], NAMED_NODE_IDS[3:6], NAMED_NODE_IDS[6:], []]
    export_df = paginate(search(awkward_graph, criteria, fuzzy=True), page_size=3)
    assert rows(export_df, "page_no", "page_position", "page_count", "id") == [
        (page_no, position, len(page), node_id)
        for page_no, page in enumerate(pages, start=1)
        for position, node_id in enumerate(page, start=1)
    ]


def test_empty_result_has_no_pages_and_zero_facet_counts(awkward_graph):
    empty_df = search(awkward_graph, {"display_name": "Nobody"})
    assert rows(paginate(empty_df)) == []
    assert rows(count_facets(empty_df, ["node_type"])) == [("all", None, 0, 0)]


def test_many_wildcards_do_not_backtrack(spark):
    nodes = make_dataframe(
        spark, [(1, "a" * 20_000, None), (2, "a\n" * 40 + "b", None)], NODES_SCHEMA
    )
    assert values(
        search_table(nodes, {"display_name": "a%" * 40 + "b"}, fuzzy=True)
    ) == [2]


def test_multi_pass_fuzzy_join_matches_brute_force(spark):
    rng = random.Random(2)

    def generate_text(alphabet: str, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    texts = {generate_text("aab\\.(\n𠀋é", 12) for _ in range(150)} | {""}
    texts |= {"x" * length + "needle" + "x" * 300 for length in range(248, 260)}
    terms = {generate_text("aaab%_\\.(\n𠀋É", 7) for _ in range(150)} | {
        "",
        "%",
        "NEEDLE",
        "dle",
    }
    terms_df = make_dataframe(
        spark, [(term,) for term in [*terms, None]], "term string"
    )
    actual = fuzzy_join(
        make_dataframe(spark, [(text,) for text in [*texts, None]], "text string"),
        terms_df.withColumn("pattern", fuzzy_pattern(F.col("term"))),
        max_broadcast_bytes=4000,
    )
    expected = [
        (text, term) for text in texts for term in terms if fuzzy_contains(text, term)
    ]
    assert rows(actual, "text", "term") == sorted(expected)


def test_search_many_casts_terms_to_column_type(spark, awkward_graph):
    terms = make_dataframe(
        spark, [(1, "01.5"), (2, "plenty"), (3, None), (4, "-0")], TERMS_SCHEMA
    )
    actual = search_many(awkward_graph.nodes, terms, "score")
    assert rows(actual, "term_id", "id") == [(1, 1), (4, 4)]


def test_search_many_applies_limit_per_term(spark, awkward_graph):
    terms = make_dataframe(spark, [(1, "OWN"), (2, "pays")], TERMS_SCHEMA)
    actual = search_many(awkward_graph.edges, terms, "edge_type", fuzzy=True, limit=2)
    assert rows(actual, "term_id", "page_position", "id") == [
        (1, 1, 1),
        (1, 2, 5),
        (2, 1, 3),
    ]


def test_name_keys_collapse_ascii_whitespace_only(spark):
    names = [
        "A B",
        "a\tb",
        " A \r\n B\f",
        "a\vb",
        "a\t b",
        "a  b",
        "a\u00a0b",
        "É.",
        " ",
        "",
    ]
    keys = make_dataframe(spark, [(name,) for name in names], "name string").select(
        "name", key_of("name")
    )
    assert dict(keys.collect()) == {name: normalize_name(name) for name in names}


def expected_fuzzy_matches(nodes: list[tuple], terms: list[tuple]) -> list[tuple]:
    min_distances = {}
    normalized_names = [
        (node_id, normalize_name(name)) for node_id, name in nodes if name is not None
    ]
    for term_id, term in terms:
        key = normalize_name(term or "")
        for node_id, name in normalized_names:
            if (
                len(key) >= 6
                and abs(len(name) - len(key)) <= 2
                and len(set(key) - set(name)) <= 2
            ):
                min_distances[term_id, node_id] = min(
                    edit_distance(key, name), min_distances.get((term_id, node_id), 3)
                )
    return sorted(
        (*pair, distance) for pair, distance in min_distances.items() if distance <= 2
    )


def test_screen_near_finds_all_matches_among_similar_short_names(spark):
    rng = random.Random(4)
    random_names = [
        "".join(rng.choices("aaAb 𠀋", k=rng.randint(3, 10))) for _ in range(500)
    ]
    names = [(i % 350, name) for i, name in enumerate([*random_names[:400], None, ""])]
    terms = list(enumerate([*random_names[380:], None]))
    nodes = make_dataframe(spark, names, "id bigint, display_name string")
    assert rows(
        screen_near(nodes, make_dataframe(spark, terms, TERMS_SCHEMA))
    ) == expected_fuzzy_matches(names, terms)


def test_sample_watchlist_near_matches_equal_reference(spark, rough_folder):
    names = [
        (node["id"], node["display_name"])
        for node in read_records(rough_folder, "nodes")
    ]
    terms = [
        (entry["term_id"], entry["term"])
        for entry in read_records(rough_folder, "watchlist")
    ]
    assert rows(
        searches.watchlist_near_matches(spark, rough_folder)
    ) == expected_fuzzy_matches(names, terms)


@pytest.mark.parametrize("offset", [1500, 30_000, 59_950, 2**31 - 1])
def test_deep_pagination_materializes_only_rows_near_page(spark, awkward_graph, offset):
    nodes = spark.range(0, 60_000, 1, 4).selectExpr(
        "if(id < 30, NULL, id * 7919 % 20000) AS id",
        "string(id) display_name",
        "'a' node_type",
    )
    graph = Graph(nodes, awkward_graph.edges)
    page = search_page(graph, {"node_type": "a"}, limit=100, offset=offset)
    assert list(map(tuple, page.collect())) == rows(nodes)[offset : offset + 100]
    assert spark.read.parquet(*page.inputFiles()).count() < 500


def test_screen_fuzzy_handles_large_limit_and_equivalent_patterns(spark):
    nodes = spark.range(2500).selectExpr(
        "id", "concat('n', id) display_name", "'a' node_type"
    )
    terms = make_dataframe(spark, [(1, "N"), (2, "%n%%"), (3, "n%%499")], TERMS_SCHEMA)
    pages = screen_fuzzy(nodes, terms, 2000)
    assert rows(pages, "term_id", "page_position", "id", "total_matches") == [
        *((term_id, n + 1, n, 2500) for term_id in (1, 2) for n in range(2000)),
        *((3, n + 1, 1000 * n + 499, 3) for n in range(3)),
    ]
