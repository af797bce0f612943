"""Layout and graph conversion of a delivery: four node sources and one relationship source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.functions.columns import ascending, column
from knotwork.functions.values import empty_to_null, parse_export_date
from knotwork.graph import LINK_COLUMNS
from knotwork.plans.joins import union_all
from knotwork.plans.ranking import number_rows
from knotwork.sources.store import read_table, read_tables
from knotwork.vocabulary import ADDRESS, ENTITY, INTERMEDIARY, OFFICER


@dataclass(frozen=True)
class NodeSource:
    """The CSV file, parsed export table and field layout for one node type."""

    node_type: str
    file_name: str
    table_name: str
    field_count: int
    name_field: str = "name"
    name_position: int = 2


class IngestResult(NamedTuple):
    """The accepted and quarantined rows of an ingestion."""

    accepted: DataFrame
    quarantine: DataFrame


# The files of a delivery and their layouts.
NODE_SOURCES = (
    NodeSource(ENTITY, "nodes-entities.csv", "export_entities", 17),
    NodeSource(OFFICER, "nodes-officers.csv", "export_officers", 7),
    NodeSource(INTERMEDIARY, "nodes-intermediaries.csv", "export_intermediaries", 7),
    NodeSource(ADDRESS, "nodes-addresses.csv", "export_addresses", 8, "address", 3),
)
RELATIONSHIPS_FILE = "relationships.csv"
RELATIONSHIPS_TABLE = "export_relationships"
RELATIONSHIPS_FIELD_COUNT = 10
RELATIONSHIP_FIELDS = {
    "node_id_start": "source_id",
    "node_id_end": "target_id",
    "rel_type": "edge_type",
}


def read_delivered_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the four node export tables in `folder`. See `union_nodes`."""
    exports = read_tables(spark, folder, [source.table_name for source in NODE_SOURCES])
    return union_nodes(dict(zip(NODE_SOURCES, exports)))


def read_delivered_links(spark: SparkSession, folder: str) -> DataFrame:
    """Read the relationships export, renaming its endpoint and type columns to match `edges`."""
    return read_table(spark, folder, RELATIONSHIPS_TABLE).withColumnsRenamed(
        RELATIONSHIP_FIELDS
    )


def union_nodes(exports: Mapping[NodeSource, DataFrame]) -> DataFrame:
    """Union the exports into one nodes table with typed properties.

    All rows are kept, and empty strings become null.
    """
    return union_all(
        _export_to_nodes(source, export_df) for source, export_df in exports.items()
    )


def assign_edge_ids(
    edges: DataFrame, order_by: Sequence[str] = LINK_COLUMNS, start: int = 1
) -> DataFrame:
    """Prepend a sequential `id` ordered by `order_by`, regardless of input order or partitioning."""
    numbered_edges = number_rows(edges, ascending(*order_by), "id", start)
    return numbered_edges.select("id", *map(column, edges.columns))


def _export_to_nodes(source: NodeSource, export_df: DataFrame) -> DataFrame:
    columns = {
        "id": F.col("node_id"),
        "display_name": empty_to_null(F.col(source.name_field)),
        "node_type": F.lit(source.node_type),
        "country_codes": empty_to_null(F.col("country_codes")),
        "dataset": empty_to_null(F.col("sourceid")),
    }
    if source.node_type == ENTITY:
        for name in ("jurisdiction", "status"):
            columns[name] = empty_to_null(F.col(name))
        for name in ("incorporation_date", "struck_off_date"):
            columns[name] = parse_export_date(F.col(name))
    return export_df.select(*(expr.alias(name) for name, expr in columns.items()))
