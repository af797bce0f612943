"""Tests for the output and idempotency of maintenance jobs."""

import pytest
from pyspark.sql import functions as F

from knotwork import open_graph
from knotwork.jobs import upkeep
from knotwork.jobs.catalog import result_sql
from knotwork.operators import maintenance, quality
from knotwork.sources.delivery import read_delivered_links, read_delivered_nodes
from knotwork.sources.store import read_table
from tests.support import (
    EDGES_SCHEMA,
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    rows,
    values,
)


def test_upsert_nodes_preserves_properties_and_is_idempotent(
    spark, rough_folder, tmp_path
):
    changes = upkeep.upsert_nodes(spark, rough_folder, str(tmp_path))
    existing_nodes = read_table(spark, rough_folder, "nodes")
    merged_nodes = read_table(spark, str(tmp_path), "nodes")
    assert merged_nodes.schema == existing_nodes.schema
    assert rows(merged_nodes, "id", "display_name", "node_type") == [
        row[:3] for row in rows(changes)
    ]
    old_properties, new_properties = (
        df.drop("display_name", "node_type") for df in (existing_nodes, merged_nodes)
    )
    inserted_ids = values(changes.filter("action = 'insert'"))
    assert values(new_properties.subtract(old_properties)) == inserted_ids

    rerun_result = maintenance.upsert_nodes(
        merged_nodes, read_delivered_nodes(spark, rough_folder)
    )
    assert_same_rows(rows(rerun_result.nodes), rows(merged_nodes))
    assert set(values(rerun_result.changes, "action")) == {"keep", "same"}


def test_append_edges_preserves_existing_edges_and_is_idempotent(
    spark, rough_folder, tmp_path
):
    new_edges = rows(upkeep.append_edges(spark, rough_folder, str(tmp_path)))
    assert rows(upkeep.append_edges(spark, rough_folder, str(tmp_path))) == new_edges
    existing_edges, output_edges = (
        read_table(spark, folder, "edges") for folder in (rough_folder, str(tmp_path))
    )
    assert output_edges.count() == existing_edges.count() + len(new_edges)
    assert [
        row[:4] for row in rows(output_edges.exceptAll(existing_edges))
    ] == new_edges
    incomplete_links = [
        row
        for row in rows(read_delivered_links(spark, rough_folder))
        if None in row[:2]
    ]
    assert rows(read_table(spark, str(tmp_path), "quarantine")) == incomplete_links


@pytest.mark.parametrize("renames", [1, 2, 4])
def test_append_edges_recovers_from_interrupted_copy_or_partial_append(
    spark, rough_folder, tmp_path, stopped_after_renames, renames
):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 60)
    try:
        with stopped_after_renames(renames):
            upkeep.append_edges(spark, rough_folder, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    new_edges = upkeep.append_edges(spark, rough_folder, str(tmp_path))
    assert_matches_sql(new_edges, rough_folder, result_sql()["append_edges"])
    incomplete_links = [
        row
        for row in rows(read_delivered_links(spark, rough_folder))
        if None in row[:2]
    ]
    assert rows(read_table(spark, str(tmp_path), "quarantine")) == incomplete_links


def test_edge_ids_start_at_one_for_empty_graph(spark):
    incoming_edges = make_dataframe(
        spark, [(0, 2, 1, None), (0, 2, 1, None), (0, 2, 1, "")], EDGES_SCHEMA
    ).drop("id")
    new_edges, _ = maintenance.find_new_edges(
        make_dataframe(spark, [], EDGES_SCHEMA), incoming_edges
    )
    assert rows(new_edges) == [(1, 2, 1, ""), (2, 2, 1, None)]


def test_retract_dataset_preserves_unrelated_rows(spark, rough_folder, tmp_path):
    removed_df = upkeep.retract_dataset(
        spark, rough_folder, "Heron Folios", str(tmp_path)
    )
    before = open_graph(spark, rough_folder)
    after = open_graph(spark, str(tmp_path))
    removed_edges = removed_df.filter("table_name = 'edges'")
    assert_same_rows(
        rows(after.edges), rows(before.edges.join(removed_edges, "id", "left_anti"))
    )
    expected_nodes = before.nodes.filter(~F.col("dataset").eqNullSafe("Heron Folios"))
    assert_same_rows(rows(after.nodes), rows(expected_nodes))
    assert maintenance.retract_dataset(after, "Heron Folios").listing.isEmpty()


def test_extract_subgraph_copies_listed_rows_unchanged(spark, rough_folder, tmp_path):
    listing = upkeep.extract_subgraph(spark, rough_folder, out_dir=str(tmp_path))
    graph = open_graph(spark, rough_folder)
    subgraph = open_graph(spark, str(tmp_path))
    for name, table in graph.tables.items():
        expected = table.join(
            listing.filter(F.col("table_name") == name), "id", "left_semi"
        )
        assert_same_rows(rows(subgraph.table(name)), rows(expected))


def test_union_of_valid_and_quarantined_rows_equals_input(
    spark, rough_folder, tmp_path
):
    upkeep.clean_graph(spark, rough_folder, str(tmp_path))
    cleaned_graph = open_graph(spark, str(tmp_path))
    for name, table in open_graph(spark, rough_folder).tables.items():
        quarantined_df = read_table(spark, str(tmp_path), f"quarantine_{name}").drop(
            "reason"
        )
        assert_same_rows(
            rows(cleaned_graph.table(name).union(quarantined_df)), rows(table)
        )
    assert values(
        quality.clean_graph(cleaned_graph).set_aside.counts(), "row_count"
    ) == [0, 0]


def test_merge_same_as_nodes_writes_canonical_id_mapping(spark, tmp_path):
    edges = [
        (1, 5, 3, "same_as"),
        (2, 5, 9, "same_as"),
        (3, 9, 1, "SAME_AS"),
        (4, 9, 5, None),
    ]
    make_dataframe(spark, edges, EDGES_SCHEMA).write.parquet(
        str(tmp_path / "edges.parquet")
    )
    remapped_edges = upkeep.merge_same_as_nodes(
        spark, str(tmp_path), str(tmp_path / "merged")
    )
    assert rows(remapped_edges) == [(3, 1, "SAME_AS", 1, 1, 3), (3, 3, None, 1, 1, 4)]
    mapping = read_table(spark, str(tmp_path / "merged"), "id_mapping")
    assert rows(mapping, "id", "canonical_id") == [(3, 3), (5, 3), (9, 3)]
