"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from knotwork import Graph, SimpleGraph

NODES_SCHEMA = "id bigint, display_name string, node_type string"
EDGES_SCHEMA = "id bigint, source_id bigint, target_id bigint, edge_type string"


def sample_folder(name: str) -> str:
    """Return the path to a sample dataset, such as 'sf0.001'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_graph(
    spark: SparkSession, links: Iterable[tuple], edge_type: str = "connected_to"
) -> Graph:
    """Build a graph with one edge per (source, target) pair and one node per distinct endpoint."""
    links = list(links)
    nodes = [
        (node_id, f"Node {node_id}", "entity")
        for node_id in sorted(set().union(*links))
    ]
    edges = [(edge_id, *link, edge_type) for edge_id, link in enumerate(links, start=1)]
    return Graph(
        make_dataframe(spark, nodes, NODES_SCHEMA),
        make_dataframe(spark, edges, EDGES_SCHEMA),
    )


def make_simple_graph(spark: SparkSession, links: Iterable[tuple]) -> SimpleGraph:
    return SimpleGraph.of(make_graph(spark, links))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def values(df: DataFrame, column: str = "id") -> list:
    return [value for (value,) in rows(df, column)]


def read_records(folder: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = str(path / "*.parquet") if path.is_dir() else str(path)
            connection.read_parquet(file_pattern).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    """Assert that `df` has the same columns, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(folder, query)
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert_same_rows(
        _to_tuples(actual), _to_tuples(expected.select(actual.column_names))
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert multiset equality, treating NaNs as equal and comparing floats to nine digits."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> list:
    """Return a sort key that orders regular values first, then NaN, then null."""
    return [
        (2, 0) if value is None else (1, 0) if value != value else (0, value)
        for value in row
    ]
