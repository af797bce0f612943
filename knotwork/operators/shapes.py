"""Response schemas for nodes and edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.columns import column
from knotwork.graph import NODE_COLUMNS


def pack_properties(nodes: DataFrame) -> DataFrame:
    """Keep `id`, `node_type` and `display_name`, and nest other columns in a `properties` struct."""
    properties = [column(name) for name in nodes.columns if name not in NODE_COLUMNS]
    return nodes.select(*NODE_COLUMNS, F.struct(*properties).alias("properties"))


def edge_fields(id_column: str = "id") -> list[Column]:
    """Return edge columns aliased to their response names: `id`, `type`, `source` and `target`."""
    aliases = {
        id_column: "id",
        "edge_type": "type",
        "source_id": "source",
        "target_id": "target",
    }
    return [F.col(name).alias(alias) for name, alias in aliases.items()]


def edge_records(edges: DataFrame) -> DataFrame:
    """Project stored edges to the response schema, which omits properties."""
    return edges.select(*edge_fields())
