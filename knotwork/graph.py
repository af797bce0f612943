"""The property graph: a table of nodes and a table of edges."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NODE_COLUMNS = ("id", "node_type", "display_name")
EDGE_COLUMNS = ("id", "source_id", "target_id", "edge_type")
LINK_COLUMNS = ("source_id", "target_id", "edge_type")
TYPE_COLUMN = {"nodes": "node_type", "edges": "edge_type"}

# Maps Spark type names to standard SQL names where they differ.
_SQL_TYPE_NAMES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "binary": "BLOB",
    "timestamp_ntz": "TIMESTAMP",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}


@dataclass(frozen=True)
class Graph:
    """A directed multigraph. Columns beyond `NODE_COLUMNS` and `EDGE_COLUMNS` are properties.

    No constraints are enforced: node ids may be duplicated, and edge endpoints may be null or
    reference missing nodes. Each operator documents how it handles such rows.
    """

    nodes: DataFrame
    edges: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.nodes.sparkSession

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {"nodes": self.nodes, "edges": self.edges}

    def table(self, name: str) -> DataFrame:
        """Return a table by name, which must be exactly 'nodes' or 'edges'."""
        if name not in self.tables:
            raise ValueError(f"Invalid table {name!r}: expected 'nodes' or 'edges'")
        return self.tables[name]

    def per_table(self, transform: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
        """Union `transform(name, table)` for both tables, adding a leading `table_name` column."""
        nodes_result, edges_result = (
            transform(name, table).select(F.lit(name).alias("table_name"), "*")
            for name, table in self.tables.items()
        )
        return nodes_result.unionByName(edges_result, allowMissingColumns=True)

    def create_views(self, prefix: str = "") -> None:
        """Create or replace the temp views `<prefix>nodes` and `<prefix>edges`."""
        for name, table in self.tables.items():
            table.createOrReplaceTempView(prefix + name)

    def counts(self) -> DataFrame:
        """Return the `row_count` and `column_count` of each table."""
        return self.per_table(
            lambda _, table: table.agg(
                F.count("*").alias("row_count"),
                F.lit(len(table.columns)).alias("column_count"),
            )
        )

    def schema(self) -> DataFrame:
        """Return each column's position, name, SQL type and nullability without scanning data."""
        columns = [
            {
                "table_name": table_name,
                "column_position": position,
                "column_name": name,
                "column_type": _SQL_TYPE_NAMES.get(dtype, dtype.upper()),
                "nullable": True,
            }
            for table_name, table in self.tables.items()
            for position, (name, dtype) in enumerate(table.dtypes, start=1)
        ]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(columns),
            "table_name string, column_position int, column_name string, column_type string, "
            "nullable boolean",
        )
