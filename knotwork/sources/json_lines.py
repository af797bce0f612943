"""Export a graph as JSON Lines, using the same record schemas as responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork import files
from knotwork.functions.values import non_finite_to_null
from knotwork.graph import Graph
from knotwork.operators.shapes import edge_records, pack_properties
from knotwork.sources.store import publish

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object in a `json_text` column, including null fields."""
    record = F.to_json(F.struct("*"), _JSON_OPTIONS)
    return non_finite_to_null(df).select(record.alias("json_text"))


def write_json_lines(graph: Graph, folder: str, overwrite: bool = False) -> DataFrame:
    """Write the `nodes` and `edges` subfolders and return their lines with `table_name` and `id`."""
    records = {
        "nodes": to_json_records(pack_properties(non_finite_to_null(graph.nodes))),
        "edges": to_json_records(edge_records(graph.edges)),
    }
    publish(folder, records, "text", overwrite)
    # `id` is the first field in both schemas, so it can be extracted without parsing the full line.
    id_text = F.substr(F.substring_index("value", ",", 1), F.lit(len('{"id":') + 1))
    return graph.per_table(
        lambda name, _: graph.spark.read.text(files.join(folder, name)).select(
            id_text.try_cast("bigint").alias("id"), F.col("value").alias("json_text")
        )
    )
