"""Node lookup by id.

An id may have several rows. Deduplication keeps the first row ordered by node type, then name,
then the remaining columns in schema order, with nulls last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from knotwork.functions.columns import ascending, column
from knotwork.functions.ids import parse_node_ref, read_node_ref
from knotwork.functions.values import nan_to_null
from knotwork.graph import NODE_COLUMNS
from knotwork.operators.shapes import pack_properties
from knotwork.plans.joins import flag_membership, skew_join
from knotwork.plans.ranking import first_per_group


def lookup_node(nodes: DataFrame, ref: int | str | None) -> DataFrame:
    """Look up a node by id and pack its properties. An invalid or unknown id returns no rows."""
    matches = nan_to_null(nodes.filter(F.col("id") == F.lit(read_node_ref(ref))))
    return pack_properties(matches.orderBy(*record_order(nodes)).limit(1))


def lookup_nodes(
    nodes: DataFrame, refs: DataFrame, ref_column: str = "node_ref"
) -> DataFrame:
    """Replace the node reference in each row of `refs` with `id`, `found` and the node's columns.

    Rows with invalid or unknown ids are kept with `found` set to false. Integer references are
    used without parsing.
    """
    ref = column(ref_column)
    is_integer = isinstance(refs.schema[ref_column].dataType, IntegralType)
    node_id = ref.cast("bigint") if is_integer else parse_node_ref(ref.cast("string"))
    parsed_refs = (
        refs.withColumn("_id", node_id)
        .drop(ref_column, "id")
        .withColumnRenamed("_id", "id")
    )
    records = lookup_node_records(nodes, parsed_refs.select("id"))
    joined = skew_join(
        parsed_refs, records.withColumn("found", F.lit(True)), "id", "left"
    )
    return joined.select(
        *map(column, parsed_refs.columns),
        F.col("found").isNotNull().alias("found"),
        *map(column, records.columns[1:]),
    )


def lookup_node_records(nodes: DataFrame, ids: DataFrame) -> DataFrame:
    """Return `node_records` for the `id` values in `ids`, shuffling the nodes at most once."""
    return node_records(nodes.join(ids.distinct(), "id", "left_semi"))


def node_ids(nodes: DataFrame, node_type: str | None = None) -> DataFrame:
    """Return the distinct node ids, optionally limited to those with a row of `node_type`."""
    matches = (
        nodes if node_type is None else nodes.filter(F.col("node_type") == node_type)
    )
    return matches.select("id").distinct()


def node_records(nodes: DataFrame) -> DataFrame:
    """Deduplicate nodes to one full row per id, with core columns first and NaN set to null."""
    normalized = nan_to_null(
        nodes.select(*map(column, _core_columns_first(nodes.columns)))
    )
    return first_per_group(normalized, ["id"], record_order(nodes))


def node_labels(nodes: DataFrame) -> DataFrame:
    """Return one row per id with only `id`, `node_type` and `display_name`."""
    return node_records(nodes.select(*NODE_COLUMNS))


def node_types(nodes: DataFrame) -> DataFrame:
    """Return one row per id with its `node_type`. Cheaper than `node_labels`."""
    return nodes.groupBy("id").agg(F.min("node_type").alias("node_type"))


def with_names(
    df: DataFrame, labels: DataFrame, how: str = "inner", **names: str
) -> DataFrame:
    """Add a column per `name=id_column` with that id's display name from `node_labels`."""
    for name, id_column in names.items():
        name_lookup = labels.select("id", "display_name").toDF(id_column, name)
        df = skew_join(df, name_lookup, id_column, how)
    return df


def flag_known_endpoints(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Add `_source_known` and `_target_known` flags for endpoints found in the distinct `ids`."""
    return flag_membership(
        edges, ids, _source_known="source_id", _target_known="target_id"
    )


def record_order(df: DataFrame) -> list[Column]:
    """Return a deterministic sort order over the DataFrame's `sortable_columns`."""
    return ascending(*sortable_columns(df))


def sortable_columns(df: DataFrame) -> list[str]:
    """Return the names of all sortable columns, core columns first."""
    sortable = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return _core_columns_first(sortable)


def _core_columns_first(names: list[str]) -> list[str]:
    core = [name for name in NODE_COLUMNS if name in names]
    return core + [name for name in names if name not in core]
