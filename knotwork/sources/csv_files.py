"""Build a graph from the CSV files of a delivery.

Each source is a single file or a folder of part files with the same header. Files of any size are
read in parallel with their text preserved. Pass `multiline=False` to reduce overhead if no record
spans multiple lines. An unmatched quote in an unquoted field makes record boundaries ambiguous.
Only the affected files fall back to Spark's PERMISSIVE CSV reader, which uses one task per file and
converts quoted CRLF to LF.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from knotwork import files
from knotwork.functions.columns import column
from knotwork.functions.values import empty_to_null, parse_as
from knotwork.graph import Graph
from knotwork.plans.joins import union_all
from knotwork.plans.staging import staged
from knotwork.sources.csv_records import read_records
from knotwork.sources.delivery import (
    NODE_SOURCES,
    RELATIONSHIP_FIELDS,
    RELATIONSHIPS_FILE,
    assign_edge_ids,
)
from knotwork.sources.store import sort_nodes_for_write, write_graph

# RFC 4180 with a header: quotes are doubled; backslashes and surrounding whitespace are preserved.
CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_graph(
    spark: SparkSession,
    source_folder: str,
    graph_folder: str,
    overwrite: bool = False,
    multiline: bool = True,
) -> Graph:
    """Build a graph from the files in `source_folder`, write it to `graph_folder` and return it.

    Missing files are skipped. Rows are never dropped or deduplicated.
    """
    if not files.exists(spark, source_folder):
        raise FileNotFoundError(f"There is no source folder at {source_folder}")
    nodes = union_all(
        read_nodes_csv(
            spark,
            files.join(source_folder, source.file_name),
            source.node_type,
            name_field=source.name_field,
            multiline=multiline,
        )
        for source in NODE_SOURCES
    )
    relationships_path = files.join(source_folder, RELATIONSHIPS_FILE)
    edges = read_edges_csv(spark, relationships_path, multiline=multiline)
    # ID assignment has already sorted the edges by source.
    graph = Graph(sort_nodes_for_write(staged(nodes)), edges)
    return write_graph(graph, graph_folder, overwrite, lay_out=False)


def read_nodes_csv(
    spark: SparkSession,
    path: str,
    node_type: str,
    id_field: str = "node_id",
    name_field: str = "name",
    keep: Sequence[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read nodes of one type, with the `keep` fields as properties. Unparseable IDs become null."""
    return _read_fields(spark, path, [id_field, name_field, *keep], multiline).select(
        _parse_id(id_field).alias("id"),
        column(name_field).alias("display_name"),
        F.lit(node_type).alias("node_type"),
        *map(column, keep),
    )


def read_edges_csv(
    spark: SparkSession,
    path: str,
    field_mapping: Mapping[str, str] = RELATIONSHIP_FIELDS,
    keep: Sequence[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read edges and assign sequential IDs starting at 1.

    `field_mapping` maps header names to `source_id`, `target_id` and `edge_type`.
    """
    edges = staged(
        _read_fields(spark, path, [*field_mapping, *keep], multiline)
        .withColumnsRenamed(dict(field_mapping))
        .withColumns(
            {id_col: _parse_id(id_col) for id_col in ("source_id", "target_id")}
        )
    )
    return assign_edge_ids(edges, order_by=edges.columns)


def _read_fields(
    spark: SparkSession, path: str, names: list[str], multiline: bool
) -> DataFrame:
    """Read the named fields as strings, tolerating records with extra or missing fields."""
    names = list(dict.fromkeys(names))
    if not files.exists(spark, path):
        return spark.range(0).select(
            *(F.lit(None).cast("string").alias(name) for name in names)
        )
    options = {
        **CSV_DIALECT,
        "multiLine": multiline,
        "mode": "PERMISSIVE",
        "enforceSchema": False,
    }
    df = spark.read.options(**options).csv(path)
    if multiline:
        records, ambiguous_files = read_records(spark, path)
        parsed_df = _parse_records(records, df.schema)
        fallback_df = df.filter(
            df.metadataColumn("_metadata")["file_path"].isin(ambiguous_files)
        )
        df = parsed_df.union(fallback_df) if ambiguous_files else parsed_df
    return df.select(*(empty_to_null(column(name)).alias(name) for name in names))


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    fields = F.from_csv(
        "record", schema.toDDL(), {**CSV_DIALECT, "header": False}
    ).alias("fields")
    if records.filter("is_header").select(fields).distinct().count() > 1:
        raise ValueError("The part files of a source must have the same header")
    return records.filter("NOT is_header").select(F.inline(F.array(fields)))


def _parse_id(col_name: str) -> Column:
    return parse_as(F.trim(column(col_name)), LongType())
