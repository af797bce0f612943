"""Tests for building graphs from CSV files, raw lines and relational tables. All data is synthetic."""

import csv
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from knotwork import (
    build_graph,
    lookup_node,
    neighbor_summary,
    neighbors,
    search,
    search_page,
    triplets,
)
from knotwork.functions import csv_fields
from knotwork.functions.values import parse_export_date
from knotwork.sources.csv_files import read_edges_csv, read_nodes_csv
from knotwork.sources.csv_lines import ingest_edges, ingest_nodes, build_load_report
from knotwork.sources.relational import EdgeTable, NodeTable, graph_from_tables
from tests.support import make_dataframe, rows, values

LINES_SCHEMA = "batch_id bigint, file_name string, line_no bigint, line_text string"

# One entity row has an extra field and one is missing a field; there is no intermediaries file.
BATCH_FILES = {
    "nodes-entities.csv": "node_id,name,status\n21,Alder Ltd,live,extra\n22,Birch Ltd\n",
    "nodes-officers.csv": "name,node_id\nDirector Ash,31\nDirector Elm,32\n",
    "nodes-addresses.csv": 'node_id,name,address\n41,Tower,"1 Quay, Port"\n',
    "relationships.csv": "node_id_start,node_id_end,rel_type,link\n"
    "31,21,officer_of,director\n21,41,registered_address,seat\n",
}


@pytest.fixture(scope="module")
def graph(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("delivery")
    for name, text in BATCH_FILES.items():
        (source_dir / name).write_text(text)
    return build_graph(spark, str(source_dir), str(tmp_path_factory.mktemp("graph")))


def test_builds_stored_graph_from_csv_batch(graph):
    assert rows(graph.nodes) == [
        (21, "Alder Ltd", "entity"),
        (22, "Birch Ltd", "entity"),
        (31, "Director Ash", "officer"),
        (32, "Director Elm", "officer"),
        (41, "1 Quay, Port", "address"),
    ]
    assert rows(graph.edges) == [
        (1, 21, 41, "registered_address"),
        (2, 31, 21, "officer_of"),
    ]
    assert rows(graph.schema())[0] == ("edges", 1, "id", "BIGINT", True)


def test_built_graph_supports_all_query_types(graph):
    assert rows(lookup_node(graph.nodes, "31")) == [(31, "officer", "Director Ash", ())]
    assert values(neighbors(graph, "21"), "neighbor_id") == [31, 41]
    assert values(neighbors(graph, "31", "in"), "neighbor_id") == []
    assert rows(neighbor_summary(graph, "21", "in"), "total", "details") == [
        (1, {"officer": 1})
    ]
    assert values(search(graph, {"edge_type": "officer_of"}, "edges")) == [2]
    director_filter = {"display_name": "director"}
    assert values(search_page(graph, director_filter, fuzzy=True)) == [31, 32]
    assert values(
        search_page(graph, director_filter, fuzzy=True, limit=1, offset=1)
    ) == [32]
    source_filter = {"display_name": "Director Ash"}
    target_filter = {"display_name": "Alder Ltd"}
    assert values(
        triplets(graph, source=source_filter, target=target_filter), "edge.edge_type"
    ) == ["officer_of"]


def test_empty_source_dir_builds_empty_graph_and_missing_dir_raises(spark, tmp_path):
    empty_graph = build_graph(spark, str(tmp_path), str(tmp_path / "graph"))
    assert rows(empty_graph.counts()) == [("edges", 0, 4), ("nodes", 0, 3)]
    with pytest.raises(FileNotFoundError):
        build_graph(spark, str(tmp_path / "nowhere"), str(tmp_path / "other"))


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_edge_case_strings_round_trip_through_csv(spark, tmp_path, line_end, encoding):
    names = [
        " padded ",
        " ",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "back\\",
        '\\"',
        "#1",
        "null",
        "\\N",
    ]
    names += [
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "\n",
        "\t",
        "nul\0",
        "Ærø 𠀋",
        "x" * 50_000,
    ]
    path = tmp_path / "officers.csv"
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerows([("node_id", "name"), *enumerate([*names, ""])])
    nodes = read_nodes_csv(spark, str(path), "officer")
    assert rows(nodes, "id", "display_name") == list(enumerate([*names, None]))


def test_single_multiline_csv_is_read_in_parallel(spark, tmp_path):
    rng = random.Random(4)
    path = tmp_path / "officers.csv"
    names = [
        "".join(rng.choices(["a", '"', ",", "\r\n", "\n\n"], k=9)) for _ in range(1500)
    ]
    names += ["plain"] * 2000 + ["longer than a split\n" * 2000, "last"]
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([("node_id", "name"), *enumerate(names)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", 8000)
    try:
        nodes = read_nodes_csv(spark, str(path), "officer")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(nodes.inputFiles()) > 10
    assert rows(nodes, "id", "display_name") == list(enumerate(names))


@pytest.mark.parametrize("line_end", ["\n", "\r"])
def test_unescaped_quotes_do_not_merge_records(spark, tmp_path, line_end):
    path = tmp_path / "officers.csv"
    path.write_text(
        line_end.join(["node_id,name", '1,5" Disks', "2,Elm", '3,6" Pipes'])
    )
    nodes = read_nodes_csv(spark, str(path), "officer")
    assert rows(nodes, "id", "display_name") == [
        (1, '5" Disks'),
        (2, "Elm"),
        (3, '6" Pipes'),
    ]


def test_unescaped_quote_or_bare_cr_does_not_prevent_parallel_reads(spark, tmp_path):
    names = [f"name\r\n{n}" for n in range(3000)]
    for file_index, line_end in enumerate(["\n", "\r", "\r\n"]):
        lines = [f'{n},"{names[n]}"' for n in range(file_index, len(names), 3)]
        text = line_end.join(["node_id,name", *lines])
        (tmp_path / f"part {file_index}.csv").write_text(text, newline="")
    # The unescaped quote is synthetic test data.
    (tmp_path / "part 3.csv").write_text('node_id,name\n3000,5" Disks\n3001,Elm\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        nodes = read_nodes_csv(spark, str(tmp_path), "officer")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(nodes.inputFiles()) > 10
    assert rows(nodes, "id", "display_name") == list(
        enumerate([*names, '5" Disks', "Elm"])
    )


def test_read_edges_csv_maps_columns_and_keeps_extra_fields(spark, tmp_path):
    path = tmp_path / "links.csv"
    path.write_text("kind,to,from,note\nowns,1,2,b\nowns,1,2,a\n,x,,\n")
    column_mapping = {"from": "source_id", "to": "target_id", "kind": "edge_type"}
    assert rows(
        read_edges_csv(spark, str(path), column_mapping, keep=["note"], multiline=False)
    ) == [
        (1, 2, 1, "owns", "a"),
        (2, 2, 1, "owns", "b"),
        (3, None, None, None, None),
    ]


def test_line_parsing_matches_strict_csv_rules(spark):
    rng = random.Random(6)
    lines = {
        "".join(rng.choices('aa ",,"\\\n', k=rng.randint(1, 9))) for _ in range(1500)
    }
    lines |= {'1,"' + 'a""' * 30_000 + '",' + "," * 30_000}
    line_col = F.col("line")
    parsed = make_dataframe(spark, [(text,) for text in lines], "line string").select(
        line_col,
        csv_fields.is_well_formed(line_col),
        csv_fields.field_count(line_col),
        *(csv_fields.field(line_col, position) for position in (1, 2, 3)),
    )
    for text, well_formed, count, *first_three in parsed.collect():
        raw_fields = re.findall(r'("(?:[^"]|"")*"|[^",]*),', text + ",")
        assert well_formed == (",".join(raw_fields) == text)
        if well_formed:
            fields = [
                f[1:-1].replace('""', '"') if f.startswith('"') else f
                for f in raw_fields
            ]
            assert count == len(fields)
            assert first_three == [field or None for field in [*fields, "", ""][:3]]


def test_integer_field_accepts_only_plain_integers_in_bigint_range(spark):
    ids = {"7": 7, '"-007"': -7, "-9223372036854775808": -(2**63), '7,"x"': 7}
    ids |= dict.fromkeys(
        ["", " 7", "+7", "7.0", "７", "7\n", '"7,8"', '"7"",8"', str(2**63)]
    )
    lines = make_dataframe(
        spark, [(text, f'"a,""b",{text}') for text in ids], "text string, line string"
    )
    assert (
        dict(lines.select("text", csv_fields.integer_field(F.col("line"), 2)).collect())
        == ids
    )


def test_rejected_lines_are_quarantined_with_source_location(spark):
    officer_lines = [
        "node_id,name",
        '"7","Ash, ""A"""',
        "",
        '8,"cut off',
        "9.0,Elm",
        "-9",
    ]
    edge_lines = ["node_id_start,node_id_end,rel_type", "1,x,owns", "1,1"]
    files = {"nodes-officers.csv": officer_lines, "relationships.csv": edge_lines}
    files["nodes-entities.csv"] = ["node_id,name"]
    numbered_lines = [
        (1, name, n, text)
        for name in files
        for n, text in enumerate(files[name], start=1)
    ]
    lines = make_dataframe(
        spark, [*numbered_lines, (1, "readme.txt", 2, "1,2,3")], LINES_SCHEMA
    )

    nodes, rejected = ingest_nodes(lines)
    assert rows(nodes, "id", "display_name") == [(-9, None), (7, 'Ash, "A"')]
    assert rows(rejected, "line_no", "reason") == [
        (3, "empty"),
        (4, "malformed"),
        (5, "bad_id"),
    ]
    edges, rejected = ingest_edges(lines)
    assert rows(edges) == [(1, 1, 1, None, 1, 3)]
    assert rows(rejected) == [(1, "relationships.csv", 2, "1,x,owns", "bad_id")]
    assert rows(build_load_report(lines).drop("batch_id")) == [
        ("nodes-entities.csv", 0, 0, 0, 0, 0, 0),
        ("nodes-officers.csv", 5, 1, 1, 1, 2, 0),
        ("relationships.csv", 2, 0, 0, 1, 1, 0),
    ]


def test_parse_export_date_accepts_only_valid_dates_in_export_format(spark):
    dates = {"04-NOV-2013": date(2013, 11, 4), "29-fEb-2024": date(2024, 2, 29)}
    invalid = [
        "29-FEB-2023",
        "4-NOV-2013",
        "04-NOV-13",
        "04-XYZ-2013",
        "00-JAN-2000",
        "01-JAN-0000",
    ]
    dates |= dict.fromkeys([*invalid, "2013-11-04", "04-NOV-2013 ", "", None])
    df = make_dataframe(spark, [(text,) for text in dates], "text string")
    assert dict(df.select("text", parse_export_date(F.col("text"))).collect()) == dates


def test_relational_keys_of_any_size_get_distinct_ids(spark):
    max_bigint = 2**63 - 1
    teams = make_dataframe(
        spark, [(max_bigint, "Blue"), (max_bigint, "Azure")], "key bigint, name string"
    )
    people = make_dataframe(
        spark, [(max_bigint, max_bigint), (-1, None), (0, 5)], "key bigint, team bigint"
    )
    result = graph_from_tables(
        [NodeTable(teams, "team", "key", "name"), NodeTable(people, "person", "key")],
        [EdgeTable(people, "member_of", ("person", "key"), ("team", "team"))],
    )
    assert rows(result.nodes)[2:] == [
        (3, None, "person", max_bigint),
        (4, "Azure", "team", max_bigint),
    ]
    assert rows(result.edges) == [(1, 3, 4, "member_of")]
