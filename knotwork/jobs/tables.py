"""Jobs that load, describe and export a stored graph."""

from pyspark.sql import DataFrame, SparkSession

from knotwork.functions import values
from knotwork.operators import patterns, shapes
from knotwork.plans.staging import new_output_path
from knotwork.sources import json_lines, store

ROWS_PER_DATASET_SQL = """
SELECT 'nodes' AS table_name, dataset, count(*) AS row_count FROM nodes GROUP BY dataset
UNION ALL
SELECT 'edges' AS table_name, dataset, count(*) AS row_count FROM edges GROUP BY dataset
"""


def open_graph(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Register a graph directory as the SQL views `nodes` and `edges`, and return their sizes."""
    graph = store.open_graph(spark, data_dir)
    graph.create_views()
    return graph.counts()


def scan_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes table unmodified."""
    return store.read_table(spark, data_dir, "nodes")


def scan_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges table unmodified."""
    return store.read_table(spark, data_dir, "edges")


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count without modifying the session's views."""
    return store.open_graph(spark, data_dir).counts().drop("column_count")


def graph_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name and SQL type of every column, so that users know what they can search."""
    return store.open_graph(spark, data_dir).schema()


def sql_views(
    spark: SparkSession, data_dir: str, query: str = ROWS_PER_DATASET_SQL
) -> DataFrame:
    """Run SQL over the `nodes` and `edges` views; defaults to row counts per dataset."""
    store.open_graph(spark, data_dir).create_views()
    return spark.sql(query)


def sql_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges by edge type and endpoint node types."""
    return patterns.type_matrix(store.open_graph(spark, data_dir))


def node_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all node rows in the response schema, nesting extra columns under `properties`."""
    return shapes.pack_properties(
        values.nan_to_null(store.read_table(spark, data_dir, "nodes"))
    )


def nan_to_null(spark: SparkSession, data_dir: str, table: str = "edges") -> DataFrame:
    """Return a table with NaN replaced by null, for tools that cannot distinguish the two."""
    return values.nan_to_null(store.read_table(spark, data_dir, table))


def json_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export all nodes and edges as JSON Lines using the response schemas."""
    graph = store.open_graph(spark, data_dir)
    return json_lines.write_json_lines(
        graph, out_dir or new_output_path(spark, "json"), overwrite
    )


def write_graph(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the graph in a lookup-optimized layout, verify its counts and return a summary."""
    graph = store.open_graph(spark, data_dir)
    published = store.write_graph(
        graph, out_dir or new_output_path(spark, "graph"), overwrite
    )
    if set(published.counts().collect()) != set(graph.counts().collect()):
        raise RuntimeError(
            "The published graph does not have the rows and columns of its source"
        )
    return store.summarize(published)
