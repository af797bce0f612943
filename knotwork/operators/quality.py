"""Data quality checks, profiling and cleanup for issues that are not validated on load."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.functions.columns import column, first_label
from knotwork.functions.values import nan_to_null
from knotwork.graph import LINK_COLUMNS, NODE_COLUMNS, Graph
from knotwork.operators.degrees import count_endpoints
from knotwork.operators.lookup import flag_known_endpoints, node_ids, record_order
from knotwork.operators.topology import complete_edges
from knotwork.plans.joins import flag_membership, stage_ids, union_all
from knotwork.plans.partitions import repartition_if_small
from knotwork.plans.ranking import first_per_group
from knotwork.plans.staging import staged


class CleaningResult(NamedTuple):
    """The valid rows, and the rejected rows with all their columns and a `reason`."""

    kept: Graph
    set_aside: Graph


def validate_graph(graph: Graph) -> DataFrame:
    """Run ten independent data quality checks and count the `violations` per `check_name`."""
    node_stats = (
        graph.nodes.groupBy(*NODE_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("id")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("count(1) AS variants"),
            F.expr("sum(if(node_type IS NULL, copies, 0)) AS untyped"),
        )
        .join(count_endpoints(graph.edges), "id", "left")
    )
    node_checks = {
        "repeated_node_id": "count_if(row_count > 1)",
        "conflicting_node_id": "count_if(variants > 1)",
        "null_node_type": "sum(untyped)",
        "negative_node_id": "count_if(id < 0)",
        "isolated_node": "count_if(degree IS NULL)",
    }
    links = graph.edges.groupBy(*LINK_COLUMNS).agg(F.count("*").alias("copies"))
    violation_conditions = {
        "null_edge_type": "edge_type IS NULL",
        "null_end": "source_id IS NULL OR target_id IS NULL",
        "dangling_edge": "(source_id IS NOT NULL AND NOT _source_known) "
        "OR (target_id IS NOT NULL AND NOT _target_known)",
        "self_loop": "source_id = target_id",
    }
    edge_checks = {
        name: f"sum(if({condition}, copies, 0))"
        for name, condition in violation_conditions.items()
    }
    edge_checks["repeated_link"] = "sum(copies - 1)"
    link_stats = flag_known_endpoints(links, node_ids(graph.nodes))
    return union_all(
        [
            _count_violations(node_stats, node_checks),
            _count_violations(link_stats, edge_checks),
        ]
    )


def clean_graph(graph: Graph) -> CleaningResult:
    """Deduplicate nodes by id, rejecting untyped rows and edges without two valid endpoints."""
    typed_count = F.count("node_type")
    id_flags = staged(
        graph.nodes.groupBy("id").agg(
            (typed_count > 0).alias("is_kept"), (typed_count > 1).alias("repeats")
        )
    )
    # Violations are rare, so detect them on ids alone to avoid shuffling full rows.
    duplicate_ids = stage_ids(id_flags.filter("repeats").select("id"))
    nodes = flag_membership(graph.nodes, duplicate_ids, _repeats="id")
    is_clean = F.expr("id IS NOT NULL AND node_type IS NOT NULL AND NOT _repeats")
    clean_nodes, flagged_nodes = (
        nodes.filter(condition).drop("_repeats") for condition in (is_clean, ~is_clean)
    )
    # Only a row id can distinguish exact duplicates, and it must be materialized to be stable.
    indexed = staged(flagged_nodes.withColumn("_row", F.monotonically_increasing_id()))
    deduplicated = staged(
        first_per_group(
            indexed.filter("node_type IS NOT NULL"), ["id"], record_order(indexed)
        )
    )
    node_reason = first_label(
        {"null_type": F.isnull("node_type")}, otherwise="repeated_id"
    )
    rejected_nodes = indexed.join(deduplicated, "_row", "left_anti").withColumn(
        "reason", node_reason
    )

    edge_rejection_rules = {
        "null_type": F.isnull("edge_type"),
        "null_end": F.isnull("source_id") | F.isnull("target_id"),
        "missing_source": F.col("_no_source"),
        "missing_target": F.col("_no_target"),
    }
    endpoint_ids = count_endpoints(graph.edges).select("id")
    valid_ids = id_flags.filter("is_kept").select("id")
    missing_ids = stage_ids(endpoint_ids.join(valid_ids, "id", "left_anti"))
    edges = flag_membership(
        graph.edges, missing_ids, _no_source="source_id", _no_target="target_id"
    ).select(
        *map(column, graph.edges.columns),
        first_label(edge_rejection_rules).alias("reason"),
    )
    return CleaningResult(
        Graph(
            clean_nodes.union(deduplicated.drop("_row")),
            edges.filter("reason IS NULL").drop("reason"),
        ),
        Graph(rejected_nodes.drop("_row"), edges.filter("reason IS NOT NULL")),
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Compute exact completeness and cardinality statistics for each column in a single scan.

    Null and NaN count as missing. `top_count` is the frequency of the most common value, and
    `max_length` is reported for string columns only.
    """
    values = F.array(
        *(_to_canonical_string(name, dtype) for name, dtype in table.dtypes)
    )
    is_string = F.lit([dtype == "string" for _, dtype in table.dtypes])[
        F.col("position")
    ]
    return (
        nan_to_null(repartition_if_small(table))
        .select(F.posexplode(values).alias("position", "value"))
        .groupBy("position", "value")
        .agg(F.count("*").alias("cells"))
        .groupBy(F.lit(table.columns)[F.col("position")].alias("column_name"))
        .agg(
            F.expr("sum(cells) AS row_count"),
            F.expr("sum(if(value IS NULL, cells, 0)) AS missing_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(if(value IS NULL, 0, cells)) AS top_count"),
            F.max(F.when(is_string, F.length("value"))).alias("max_length"),
        )
        .join(_column_names(table), "column_name", "right")
        .fillna(0, ["row_count", "missing_count", "distinct_count", "top_count"])
    )


def estimate_edge_cardinality(edges: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct sources, targets and links per dataset and edge type, with subtotals.

    Edges are read once into HyperLogLog sketches of 2 ** `precision` buckets (a standard error
    of 0.8% by default). The subtotals, with `grain` 'dataset' and 'all', merge those sketches.
    """
    sketch_inputs = {
        "source_estimate": F.col("source_id"),
        "target_estimate": F.col("target_id"),
        "link_estimate": F.xxhash64("source_id", "target_id"),
    }
    sketches = (
        complete_edges(edges)
        .groupBy("dataset", "edge_type")
        .agg(
            F.count("*").alias("edges"),
            *(
                F.hll_sketch_agg(value, precision).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    totals = sketches.rollup("dataset", "edge_type").agg(
        F.expr("decode(grouping_id(), 0, 'type', 1, 'dataset', 'all') AS grain"),
        F.sum("edges").alias("edge_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )
    return totals.select("grain", *(name for name in totals.columns if name != "grain"))


def _count_violations(df: DataFrame, checks: dict[str, str]) -> DataFrame:
    totals = df.selectExpr(
        *(f"coalesce({count_sql}, 0) AS {name}" for name, count_sql in checks.items())
    )
    return totals.unpivot([], list(checks), "check_name", "violations")


def _to_canonical_string(name: str, dtype: str) -> Column:
    """Convert a column to strings that are equal if and only if the original values are equal."""
    value = column(name)
    if dtype in ("float", "double"):
        # Adding zero normalizes -0.0 to 0.0.
        return (value + 0.0).cast("string")
    if dtype == "binary":
        return F.hex(value)
    return (
        F.to_json(value)
        if dtype.startswith(("array", "map", "struct"))
        else value.cast("string")
    )


def _column_names(table: DataFrame) -> DataFrame:
    return table.sparkSession.range(1).select(
        F.explode(F.lit(table.columns)).alias("column_name")
    )
