"""Graph maintenance jobs: upserts, appends, cleaning, deduplication and subgraph extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.algorithms import identity
from knotwork.graph import EDGE_COLUMNS
from knotwork.operators import maintenance, quality, topology
from knotwork.operators.search import Criteria
from knotwork.plans.joins import null_safe_anti_join
from knotwork.plans.staging import new_output_path
from knotwork.sources.delivery import read_delivered_links, read_delivered_nodes
from knotwork.sources.store import (
    append_tables,
    recover_pending_write,
    has_table,
    sort_nodes_for_write,
    open_graph,
    read_table,
    write_graph,
    write_tables,
)
from knotwork.vocabulary import ENTITY

_ENTITIES_IN_XOS = {"node_type": ENTITY, "jurisdiction": "XOS"}


def upsert_nodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Upsert a delivery into the existing nodes and return the outcome for each id."""
    existing = read_table(spark, data_dir, "nodes")
    nodes, changes = maintenance.upsert_nodes(
        existing, read_delivered_nodes(spark, data_dir)
    )
    write_tables(
        out_dir or new_output_path(spark, "nodes"),
        {"nodes": sort_nodes_for_write(nodes)},
        overwrite,
    )
    return changes


def append_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a delivery's new links to a copy of the edges, and return all edges added so far.

    The copy is created only if `out_dir` has none. Reruns are idempotent: they recover any
    interrupted write, then append only the links and quarantined rows that are still missing.
    """
    out_dir = out_dir or new_output_path(spark, "edges")
    existing = read_table(spark, data_dir, "edges")
    incoming = read_delivered_links(spark, data_dir)
    recover_pending_write(spark, out_dir)
    if not has_table(spark, out_dir, "edges"):
        write_tables(out_dir, {"edges": existing, "quarantine": incoming.limit(0)})
    new_edges, incomplete = maintenance.find_new_edges(
        read_table(spark, out_dir, "edges"), incoming
    )
    rejected = null_safe_anti_join(
        read_table(spark, out_dir, "quarantine"), incomplete, incomplete.columns
    )
    append_tables(out_dir, {"edges": new_edges, "quarantine": rejected})
    is_appended = F.col("id") > maintenance.last_edge_id(existing)
    return read_table(spark, out_dir, "edges").filter(is_appended).select(*EDGE_COLUMNS)


def retract_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "Heron Folios",
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the graph without the given dataset, and list the removed nodes and edges."""
    remaining, removed = maintenance.retract_dataset(
        open_graph(spark, data_dir), dataset
    )
    write_graph(remaining, out_dir or new_output_path(spark, "graph"), overwrite)
    return removed


def extract_subgraph(
    spark: SparkSession,
    data_dir: str,
    core: Criteria = _ENTITIES_IN_XOS,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the subgraph induced by the `core` nodes and their neighbors, and list its ids."""
    subgraph, manifest = maintenance.extract_subgraph(open_graph(spark, data_dir), core)
    write_graph(subgraph, out_dir or new_output_path(spark, "graph"), overwrite)
    return manifest


def clean_graph(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write a graph of unique typed nodes and complete edges, and list the quarantined rows."""
    out_dir = out_dir or new_output_path(spark, "graph")
    valid, rejected = quality.clean_graph(open_graph(spark, data_dir))
    quarantine = {f"quarantine_{name}": df for name, df in rejected.tables.items()}
    write_graph(valid, out_dir, overwrite, side_tables=quarantine)
    return rejected.per_table(
        lambda name, _: read_table(spark, out_dir, f"quarantine_{name}").select(
            "id", "reason"
        )
    )


def collapse_parallel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse parallel edges into weighted links and flag reciprocal ones."""
    return topology.collapse_parallel_edges(read_table(spark, data_dir, "edges"))


def merge_same_as_nodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Merge `same_as` nodes under a canonical id, and write the id mapping and rewired edges."""
    mapping, edges = identity.merge_same_as(read_table(spark, data_dir, "edges"))
    tables = {"id_mapping": mapping, "rewired_edges": edges}
    return write_tables(out_dir or new_output_path(spark, "merged"), tables, overwrite)[
        "rewired_edges"
    ]
