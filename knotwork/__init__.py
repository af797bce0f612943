"""Knotwork: load, search, traverse and analyze property graphs with Spark DataFrames."""

from knotwork.algorithms.reach import reach
from knotwork.graph import Graph
from knotwork.operators.lookup import lookup_node, lookup_nodes
from knotwork.operators.neighbors import (
    EVERY_NODE,
    neighbor_counts,
    neighbor_edges,
    neighbor_nodes,
    neighbor_summary,
    neighborhood,
    neighbors,
)
from knotwork.operators.patterns import triplets
from knotwork.operators.screening import search_many
from knotwork.operators.search import search, search_page
from knotwork.operators.topology import SimpleGraph
from knotwork.plans.staging import scratch_scope
from knotwork.session import get_session
from knotwork.sources.csv_files import build_graph
from knotwork.sources.json_lines import to_json_records
from knotwork.sources.store import open_graph, write_graph

__all__ = [
    "EVERY_NODE",
    "Graph",
    "SimpleGraph",
    "build_graph",
    "get_session",
    "lookup_node",
    "lookup_nodes",
    "neighbor_counts",
    "neighbor_edges",
    "neighbor_nodes",
    "neighbor_summary",
    "neighborhood",
    "neighbors",
    "open_graph",
    "reach",
    "scratch_scope",
    "search",
    "search_many",
    "search_page",
    "to_json_records",
    "triplets",
    "write_graph",
]
