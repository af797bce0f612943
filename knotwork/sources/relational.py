"""Build a graph from relational tables: rows become nodes and foreign keys become edges."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.columns import ascending, column
from knotwork.graph import LINK_COLUMNS, Graph
from knotwork.plans.joins import skew_join, union_all
from knotwork.plans.ranking import first_per_group, number_rows
from knotwork.sources.delivery import assign_edge_ids


@dataclass(frozen=True)
class NodeTable:
    """A table whose rows are nodes of one type, identified by the integer column `key`."""

    rows: DataFrame
    node_type: str
    key: str
    name: str | None = None


@dataclass(frozen=True)
class EdgeTable:
    """A table with one edge per row. Each endpoint is a (node type, foreign key column) pair."""

    rows: DataFrame
    edge_type: str
    source: tuple[str, str]
    target: tuple[str, str]


def graph_from_tables(
    node_tables: Sequence[NodeTable], edge_tables: Sequence[EdgeTable]
) -> Graph:
    """Build a graph with sequential node and edge IDs, keeping original node keys in `row_key`.

    IDs are surrogate keys, not derived from the original keys, so they cannot collide however
    large those are. Edges with a null or unknown endpoint are dropped, and duplicate rows produce
    parallel edges. Nodes are sorted by ID and edges by source.
    """
    natural_key = ["node_type", "row_key"]
    deduped_nodes = first_per_group(
        union_all(map(_node_rows, node_tables)), natural_key, ascending("display_name")
    )
    nodes = number_rows(deduped_nodes, ascending(*natural_key), "id").select(
        "id", "display_name", *natural_key
    )

    edges = union_all(map(_edge_rows, edge_tables))
    for endpoint in ("source", "target"):
        id_lookup = nodes.select("id", *natural_key).toDF(
            f"{endpoint}_id", f"{endpoint}_type", f"{endpoint}_key"
        )
        edges = skew_join(edges, id_lookup, [f"{endpoint}_key", f"{endpoint}_type"])
    return Graph(nodes, assign_edge_ids(edges.select(*LINK_COLUMNS)))


def _node_rows(table: NodeTable) -> DataFrame:
    display_name = column(table.name) if table.name else F.lit(None)
    return table.rows.select(
        F.lit(table.node_type).alias("node_type"),
        column(table.key).cast("bigint").alias("row_key"),
        display_name.cast("string").alias("display_name"),
    )


def _edge_rows(table: EdgeTable) -> DataFrame:
    endpoint_cols = []
    for endpoint, (node_type, foreign_key) in (
        ("source", table.source),
        ("target", table.target),
    ):
        endpoint_cols.append(F.lit(node_type).alias(f"{endpoint}_type"))
        endpoint_cols.append(
            column(foreign_key).cast("bigint").alias(f"{endpoint}_key")
        )
    return table.rows.select(F.lit(table.edge_type).alias("edge_type"), *endpoint_cols)
