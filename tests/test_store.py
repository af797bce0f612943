"""Tests for opening, describing, writing and exporting graph folders."""

import json
import math
from datetime import date, datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from knotwork import Graph, open_graph, to_json_records, write_graph
from knotwork.jobs import tables
from knotwork.sources.json_lines import write_json_lines
from tests.support import (
    EDGES_SCHEMA,
    NODES_SCHEMA,
    assert_same_rows,
    make_dataframe,
    read_records,
    rows,
)


def test_open_graph_reports_missing_nodes_table_before_edges(
    spark, awkward_graph, tmp_path
):
    with pytest.raises(FileNotFoundError, match="nodes.parquet"):
        open_graph(spark, str(tmp_path))
    awkward_graph.nodes.write.parquet(str(tmp_path / "nodes.parquet"))
    with pytest.raises(FileNotFoundError, match="edges.parquet"):
        open_graph(spark, str(tmp_path))


def test_data_dir_resolves_from_argument_then_env_then_default(
    spark, small_folder, monkeypatch
):
    monkeypatch.setenv("DATA_DIR", small_folder)
    assert open_graph(spark).nodes.count() == len(read_records(small_folder, "nodes"))
    with pytest.raises(FileNotFoundError, match="elsewhere/nodes.parquet"):
        open_graph(spark, "elsewhere")
    monkeypatch.delenv("DATA_DIR")
    with pytest.raises(FileNotFoundError, match=" data/nodes.parquet"):
        open_graph(spark)


def test_create_views_replaces_existing_views(spark, awkward_graph, small_folder):
    open_graph(spark, small_folder).create_views()
    awkward_graph.create_views()
    assert (spark.table("nodes").count(), spark.table("edges").count()) == (8, 10)


def test_schema_uses_standard_type_names(spark):
    nodes = make_dataframe(
        spark, [], "id bigint, a int, b boolean, c decimal(9,2), `Odd name` binary"
    )
    schema = (
        Graph(nodes, make_dataframe(spark, [], EDGES_SCHEMA))
        .schema()
        .filter("table_name = 'nodes'")
    )
    assert rows(schema, "column_position", "column_name", "column_type") == [
        (1, "id", "BIGINT"),
        (2, "a", "INTEGER"),
        (3, "b", "BOOLEAN"),
        (4, "c", "DECIMAL(9,2)"),
        (5, "Odd name", "BLOB"),
    ]


def test_write_graph_preserves_data_and_sorts_by_key(spark, rough_folder, tmp_path):
    graph = open_graph(spark, rough_folder)
    stored_graph = write_graph(graph, str(tmp_path))
    for name, sort_key in (("nodes", "id"), ("edges", "source_id")):
        assert stored_graph.table(name).schema == graph.table(name).schema
        assert_same_rows(rows(stored_graph.table(name)), rows(graph.table(name)))
        part_files = sorted((tmp_path / f"{name}.parquet").glob("part-*"))
        keys = pq.read_table(part_files)[sort_key].drop_null().to_pylist()
        assert all(a <= b for a, b in pairwise(keys))


def test_overwrite_requires_flag_and_rejects_source_folder(awkward_graph, tmp_path):
    folder = str(tmp_path / "a graph")
    stored_graph = write_graph(awkward_graph, folder)
    with pytest.raises(FileExistsError):
        write_graph(awkward_graph, folder)
    with pytest.raises(ValueError, match="while it is being read"):
        write_graph(stored_graph, folder, overwrite=True)
    smaller_graph = Graph(
        awkward_graph.nodes.filter("id = 1"), awkward_graph.edges.limit(0)
    )
    counts = write_graph(smaller_graph, folder, overwrite=True).counts()
    assert rows(counts) == [("edges", 0, 4), ("nodes", 1, 4)]


@pytest.mark.parametrize(
    ("overwrite", "complaint"), [(False, "missing"), (True, "partly written")]
)
def test_failed_write_is_unreadable_but_can_be_retried(
    spark, awkward_graph, tmp_path, overwrite, complaint
):
    orphaned_staging_dir = tmp_path / "_draft-0f" / "nodes.parquet"
    orphaned_staging_dir.mkdir(parents=True)
    if overwrite:
        write_graph(awkward_graph, str(tmp_path))
    failing_edges = spark.range(9).withColumn(
        "source_id", F.expr("if(id = 5, raise_error('stop'), id)")
    )
    with pytest.raises(Exception, match="stop"):
        write_graph(Graph(awkward_graph.nodes, failing_edges), str(tmp_path), overwrite)
    with pytest.raises(FileNotFoundError, match=complaint):
        open_graph(spark, str(tmp_path))
    counts = write_graph(awkward_graph, str(tmp_path), overwrite).counts()
    assert rows(counts) == [("edges", 10, 4), ("nodes", 8, 4)]
    assert orphaned_staging_dir.exists()


@pytest.mark.parametrize("renames", [1, 2])
def test_write_interrupted_between_renames_completes_on_retry(
    spark, awkward_graph, tmp_path, stopped_after_renames, renames
):
    with stopped_after_renames(renames):
        write_graph(awkward_graph, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="partly written"):
        open_graph(spark, str(tmp_path))
    for name, table in write_graph(awkward_graph, str(tmp_path)).tables.items():
        assert_same_rows(rows(table), rows(awkward_graph.table(name)))
    with pytest.raises(FileExistsError):
        write_graph(awkward_graph, str(tmp_path))


def test_json_lines_round_trip(spark, tmp_path):
    name = 'Two\r\nlines "quoted" \\ 𠀋'
    timestamp = datetime(2025, 3, 30, 2, 30, 0, 123456)
    node = (2**63 - 1, name, None, -math.inf, date(1999, 12, 31), timestamp)
    graph = Graph(
        make_dataframe(
            spark,
            [node],
            f"{NODES_SCHEMA}, capital double, since date, seen timestamp_ntz",
        ),
        make_dataframe(spark, [(1, None, 2**53 + 1, "owns")], EDGES_SCHEMA),
    )
    lines = rows(write_json_lines(graph, str(tmp_path)))
    properties = {"capital": None, "since": "1999-12-31", "seen": timestamp.isoformat()}
    assert [row[:2] for row in lines] == [("edges", 1), ("nodes", 2**63 - 1)]
    assert [json.loads(row[2]) for row in lines] == [
        {"id": 1, "type": "owns", "source": None, "target": 2**53 + 1},
        {
            "id": 2**63 - 1,
            "node_type": None,
            "display_name": name,
            "properties": properties,
        },
    ]


def test_every_sample_row_is_exported_with_its_properties(spark, rough_folder):
    export_df = tables.json_records(spark, rough_folder)
    json_nodes = [
        json.loads(row.json_text)
        for row in export_df.filter("table_name = 'nodes'").collect()
    ]
    nested_nodes = [
        row.asDict(True)
        for row in tables.node_properties(spark, rough_folder).collect()
    ]
    expected = [
        (n["id"], n["display_name"], n["note"])
        for n in read_records(rough_folder, "nodes")
    ]
    for records in (json_nodes, nested_nodes):
        actual = [
            (n["id"], n["display_name"], n["properties"]["note"]) for n in records
        ]
        assert_same_rows(actual, expected)
    assert export_df.count() == len(expected) + len(read_records(rough_folder, "edges"))


def test_to_json_records_serializes_arbitrary_dataframe(awkward_graph):
    (row,) = to_json_records(
        awkward_graph.nodes.filter("id = 2").select("id", "score")
    ).collect()
    assert row.json_text == '{"id":2,"score":null}'
