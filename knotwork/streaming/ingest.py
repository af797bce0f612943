"""Streaming ingestion into the node and edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.columns import ascending, column, first_label
from knotwork.operators.lookup import flag_known_endpoints, node_ids, record_order
from knotwork.plans.ranking import first_per_group
from knotwork.plans.staging import staged
from knotwork.sources.delivery import IngestResult
from knotwork.sources.store import table_path
from knotwork.streaming.append_table import AppendTable
from knotwork.streaming.keyed_table import DEFAULT_BUCKETS, KeyedTable, hash_bucket
from knotwork.streaming.runner import run_batches


def ingest_edge_stream(edges: DataFrame, nodes: DataFrame, folder: str) -> IngestResult:
    """Append valid edges to the `edges` table in `folder`, and invalid edges to `quarantine`.

    Quarantined edges have an `outcome` of 'null_end', 'null_type' or 'unknown_end'. Both tables
    are plain Parquet, so `folder` can be an existing graph folder.
    """
    known_ids = staged(node_ids(nodes))
    rejection_conditions = {
        "null_end": F.expr("source_id IS NULL OR target_id IS NULL"),
        "null_type": F.expr("edge_type IS NULL"),
        "unknown_end": F.expr("NOT (_source_known AND _target_known)"),
    }

    def validate_edges(batch_df: DataFrame) -> DataFrame:
        outcome = first_label(rejection_conditions).alias("outcome")
        return flag_known_endpoints(batch_df, known_ids).select(
            *map(column, batch_df.columns), outcome
        )

    accepted, quarantine = (
        AppendTable(nodes.sparkSession, table_path(folder, name), df.schema, key=["id"])
        for name, df in (("edges", edges), ("quarantine", validate_edges(edges)))
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = staged(validate_edges(batch_df))
        accepted.append(validated.filter("outcome IS NULL").drop("outcome"), batch_id)
        quarantine.append(validated.filter("outcome IS NOT NULL"), batch_id)

    run_batches(edges, folder, append_batch)
    return IngestResult(accepted.read(), quarantine.read())


def upsert_node_stream(
    updates: DataFrame, folder: str, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Upsert nodes by ID, keeping the full row with the latest `updated_at`.

    Arrival order does not matter, and a null timestamp is treated as oldest. Ties are broken by
    type, name, status and the remaining columns, in ascending order.
    """
    latest_first = [
        F.desc_nulls_last("updated_at"),
        *ascending("node_type", "display_name", "status"),
        *record_order(updates),
    ]

    def get_latest_records(df: DataFrame) -> DataFrame:
        return first_per_group(df, ["id"], latest_first)

    partition_expr = hash_bucket("id", num_buckets)
    table = KeyedTable(
        updates.sparkSession, folder, updates.schema, get_latest_records, partition_expr
    )
    return table.follow(updates, get_latest_records)
