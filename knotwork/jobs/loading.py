"""Jobs that ingest source files and relational tables as nodes and edges."""

from pyspark.sql import DataFrame, SparkSession

from knotwork.graph import LINK_COLUMNS
from knotwork.operators.patterns import triplets
from knotwork.plans.staging import new_output_path
from knotwork.sources import csv_files, csv_lines, delivery, relational
from knotwork.sources.relational import EdgeTable, NodeTable
from knotwork.sources.store import read_table, read_tables, write_graph, write_tables


def build_graph(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Build and write a graph from the five source CSV files, and return its nodes and edges."""
    graph = csv_files.build_graph(
        spark, data_dir, out_dir or new_output_path(spark, "graph"), overwrite
    )
    projections = {
        "nodes": ["id AS node_id", "display_name", "node_type AS row_type"],
        "edges": ["id AS edge_id", "edge_type AS row_type", "source_id", "target_id"],
    }
    return graph.per_table(
        lambda name, table: table.selectExpr(*projections[name])
    ).select(
        "table_name",
        "node_id",
        "edge_id",
        "display_name",
        "row_type",
        "source_id",
        "target_id",
    )


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and invalid lines in each source file before loading it."""
    return csv_lines.build_load_report(read_table(spark, data_dir, "csv_lines"))


def ingest_nodes_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Ingest the raw lines of all node files, writing malformed lines to `quarantine`."""
    nodes, quarantine = csv_lines.ingest_nodes(read_table(spark, data_dir, "csv_lines"))
    tables = {"nodes": nodes, "quarantine": quarantine}
    return write_tables(out_dir or new_output_path(spark, "nodes"), tables, overwrite)[
        "nodes"
    ]


def ingest_edges_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Ingest the raw lines of all relationship files, writing malformed lines to `quarantine`."""
    edges, quarantine = csv_lines.ingest_edges(read_table(spark, data_dir, "csv_lines"))
    tables = {"edges": edges, "quarantine": quarantine}
    return write_tables(out_dir or new_output_path(spark, "edges"), tables, overwrite)[
        "edges"
    ]


def union_node_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the four node exports, whose schemas differ, into one typed nodes table."""
    return delivery.read_delivered_nodes(spark, data_dir)


def assign_edge_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense, deterministic id to every source relationship."""
    links = delivery.read_delivered_links(spark, data_dir)
    return delivery.assign_edge_ids(links.select(*LINK_COLUMNS))


def graph_from_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write an order database as a graph, and return each edge with its source and target nodes."""
    names = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem"]
    region, nation, customer, supplier, part, orders, lineitem = read_tables(
        spark, data_dir, names
    )
    node_tables = [
        NodeTable(region, "region", "r_regionkey", "r_name"),
        NodeTable(nation, "nation", "n_nationkey", "n_name"),
        NodeTable(customer, "customer", "c_custkey", "c_name"),
        NodeTable(supplier, "supplier", "s_suppkey", "s_name"),
        NodeTable(part, "part", "p_partkey", "p_name"),
        NodeTable(orders, "order", "o_orderkey"),
    ]
    edge_tables = [
        EdgeTable(
            nation, "part_of", ("nation", "n_nationkey"), ("region", "n_regionkey")
        ),
        EdgeTable(
            customer, "located_in", ("customer", "c_custkey"), ("nation", "c_nationkey")
        ),
        EdgeTable(
            supplier, "located_in", ("supplier", "s_suppkey"), ("nation", "s_nationkey")
        ),
        EdgeTable(orders, "placed", ("customer", "o_custkey"), ("order", "o_orderkey")),
        EdgeTable(lineitem, "contains", ("order", "l_orderkey"), ("part", "l_partkey")),
    ]
    graph = relational.graph_from_tables(node_tables, edge_tables)
    stored_graph = write_graph(
        graph, out_dir or new_output_path(spark, "graph"), overwrite, lay_out=False
    )
    return triplets(stored_graph).selectExpr(
        "edge.id AS edge_id",
        "edge.edge_type",
        "source.id AS source_id",
        "source.node_type AS source_type",
        "source.row_key AS source_key",
        "target.id AS target_id",
        "target.node_type AS target_type",
        "target.row_key AS target_key",
        "target.display_name AS target_name",
    )
