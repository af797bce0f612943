"""Folders of Parquet tables. A graph folder holds `nodes.parquet` and `edges.parquet`."""

import os
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork import files
from knotwork.graph import TYPE_COLUMN, Graph
from knotwork.plans.partitions import run_concurrently, small_tasks
from knotwork.plans.ranking import sort_in_ranges

# Name prefix of the staging subfolders that new tables are written to.
_STAGING_PREFIX = "_draft-"

# Identifies a fully written staging folder while its files are being committed.
_PENDING_MARKER = "_PENDING"

# Present in a folder while its tables are being overwritten.
_UNFINISHED_MARKER = "_UNFINISHED"

# Edges are sorted by source. A Bloom filter lets lookups by target skip row groups as well.
_WRITE_OPTIONS = {
    "parquet.bloom.filter.enabled#target_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in `folder`, which may be a single file or a directory."""
    return files.join(folder, f"{name}.parquet")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether table `name` exists in `folder`."""
    return files.exists(spark, table_path(folder, name))


def locate_table(spark: SparkSession, folder: str, name: str) -> str:
    """Return a table's path. Raise FileNotFoundError if it is missing or a write is incomplete."""
    path = table_path(folder, name)
    if _pending_staging_folders(spark, folder) or files.exists(
        spark, files.join(folder, _UNFINISHED_MARKER)
    ):
        raise FileNotFoundError(
            f"The tables in {folder} are only partly written; write them again"
        )
    if not has_table(spark, folder, name):
        raise FileNotFoundError(f"Table {name} is missing: there is nothing at {path}")
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder` with its stored schema."""
    return spark.read.parquet(locate_table(spark, folder, name))


def read_tables(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[DataFrame]:
    """Read several tables, listing files and inferring schemas concurrently.

    Raises FileNotFoundError for the first missing table.
    """
    return run_concurrently(spark, lambda name: read_table(spark, folder, name), names)


def append_tables(folder: str, tables: Mapping[str, DataFrame]) -> None:
    """Append rows to existing tables, filling missing columns with null.

    An interrupted append adds either no rows, or all rows once `recover_pending_write` is called.
    """
    outputs = {
        f"{name}.parquet": df.to(read_table(df.sparkSession, folder, name).schema)
        for name, df in tables.items()
    }
    _write_via_staging(folder, outputs, "parquet")


def recover_pending_write(spark: SparkSession, folder: str) -> bool:
    """Complete a write that was interrupted during commit, and return whether there was one."""
    staging_folders = _pending_staging_folders(spark, folder)
    for staging_folder in staging_folders:
        _commit_staged_files(spark, staging_folder, folder)
        files.rename(
            spark,
            files.join(folder, _PENDING_MARKER),
            files.join(staging_folder, _PENDING_MARKER),
        )
    return bool(staging_folders)


def open_graph(spark: SparkSession, folder: str | None = None) -> Graph:
    """Open the graph in `folder` (default: $DATA_DIR, then 'data'). No rows are read or validated."""
    folder = folder or os.environ.get("DATA_DIR") or "data"
    return Graph(*read_tables(spark, folder, ["nodes", "edges"]))


def write_graph(
    graph: Graph,
    folder: str,
    overwrite: bool = False,
    lay_out: bool = True,
    side_tables: Mapping[str, DataFrame] | None = None,
) -> Graph:
    """Write a graph and any `side_tables` using `publish`, and return the reopened graph.

    Nodes and edges are first sorted for fast lookups. Pass `lay_out=False` if already sorted.
    """
    if lay_out:
        graph = Graph(
            sort_nodes_for_write(graph.nodes), sort_edges_for_write(graph.edges)
        )
    with small_tasks(graph.spark):
        write_tables(folder, {**graph.tables, **(side_tables or {})}, overwrite)
    return open_graph(graph.spark, folder)


def sort_nodes_for_write(nodes: DataFrame) -> DataFrame:
    """Sort nodes by ID so that a lookup reads only one row group."""
    return sort_in_ranges(nodes, [F.asc_nulls_last("id")])


def sort_edges_for_write(edges: DataFrame) -> DataFrame:
    """Sort edges by source. The edges of a high-degree node may span multiple files."""
    return sort_in_ranges(
        edges, [F.asc_nulls_last("source_id"), F.asc_nulls_last("id")]
    )


def write_tables(
    folder: str, tables: Mapping[str, DataFrame], overwrite: bool = False
) -> dict[str, DataFrame]:
    """Write `tables` as Parquet using `publish`, and return them read back from storage."""
    outputs = {f"{name}.parquet": df for name, df in tables.items()}
    publish(folder, outputs, "parquet", overwrite)
    return {
        name: df.sparkSession.read.schema(df.schema).parquet(table_path(folder, name))
        for name, df in tables.items()
    }


def publish(
    folder: str,
    outputs: Mapping[str, DataFrame],
    file_format: str,
    overwrite: bool = False,
) -> None:
    """Write the outputs concurrently, each to a subfolder named after its key.

    A non-empty folder raises FileExistsError unless `overwrite` is set. New outputs are written to
    a staging folder and committed once all are complete. An interrupted write can be retried: it
    restarts, or just finishes the commit if staging had completed. A folder with an interrupted
    commit or overwrite cannot be read until the write is retried.
    """
    spark = next(iter(outputs.values())).sparkSession
    recovered = recover_pending_write(spark, folder)
    existing_names = {
        name
        for name in files.list_child_names(spark, folder)
        if not name.startswith(_STAGING_PREFIX)
    }
    if not existing_names - {_PENDING_MARKER}:
        _write_via_staging(folder, outputs, file_format)
    elif overwrite:
        _check_no_input_overwrite(spark, folder, outputs)
        marker = files.join(folder, _UNFINISHED_MARKER)
        files.touch(spark, marker)
        _write_all(folder, outputs, file_format, "overwrite")
        files.remove_own(spark, marker)
    elif not recovered or existing_names != set(outputs):
        raise FileExistsError(
            f"{folder} is not empty; pass overwrite=True to replace its tables"
        )


def summarize(graph: Graph) -> DataFrame:
    """Return row counts and ID stats per table and type, to reconcile a copy with its source."""
    return graph.per_table(
        lambda name, df: df.groupBy(F.col(TYPE_COLUMN[name]).alias("row_type")).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def _write_all(
    folder: str, outputs: Mapping[str, DataFrame], file_format: str, mode: str
) -> None:
    def write_output(name: str) -> None:
        outputs[name].write.save(
            files.join(folder, name), file_format, mode, **_WRITE_OPTIONS
        )

    run_concurrently(
        next(iter(outputs.values())).sparkSession, write_output, list(outputs)
    )


def _write_via_staging(
    folder: str, outputs: Mapping[str, DataFrame], file_format: str
) -> None:
    spark = next(iter(outputs.values())).sparkSession
    staging_name = f"{_STAGING_PREFIX}{uuid.uuid4().hex}"
    staging_folder = files.join(folder, staging_name)
    pending_marker = files.join(folder, _PENDING_MARKER)
    try:
        _write_all(staging_folder, outputs, file_format, "errorifexists")
    except Exception:
        files.remove_own(spark, staging_folder)
        raise
    files.touch(spark, files.join(pending_marker, staging_name))
    _commit_staged_files(spark, staging_folder, folder)
    files.remove_own(spark, pending_marker)
    files.remove_own(spark, staging_folder)


def _pending_staging_folders(spark: SparkSession, folder: str) -> list[str]:
    names = files.list_child_names(spark, files.join(folder, _PENDING_MARKER))
    return [files.join(folder, name) for name in names]


def _commit_staged_files(spark: SparkSession, staging_folder: str, folder: str) -> None:
    for name in files.list_child_names(spark, staging_folder):
        files.move_contents(
            spark, files.join(staging_folder, name), files.join(folder, name)
        )


def _check_no_input_overwrite(
    spark: SparkSession, folder: str, outputs: Mapping[str, DataFrame]
) -> None:
    """Raise ValueError if an output path contains any of the input files.

    Spark clears the target before reading the input, so overwriting in place would lose data.
    """
    input_uris = {
        _to_uri_prefix(uri) for df in outputs.values() for uri in df.inputFiles()
    }
    for path in (files.join(folder, name) for name in outputs):
        target_prefix = _to_uri_prefix(files.absolute_uri(spark, path))
        if any(input_uri.startswith(target_prefix) for input_uri in input_uris):
            raise ValueError(
                f"{path} cannot be replaced while it is being read; use a new folder"
            )


def _to_uri_prefix(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{parts.path.rstrip('/')}/"
