"""Structured Streaming jobs over file sources. Rerun a job with the same `out_dir` to resume."""

from pyspark.sql import DataFrame, SparkSession

from knotwork.graph import EDGE_COLUMNS, NODE_COLUMNS
from knotwork.operators.screening import watched_ids
from knotwork.plans.joins import union_all
from knotwork.plans.staging import new_output_path
from knotwork.sources.store import read_table
from knotwork.streaming import ingest, monitors, schemas, views
from knotwork.streaming.keyed_table import DEFAULT_BUCKETS
from knotwork.streaming.runner import read_stream


def stream_edge_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each edge exactly once, as accepted or quarantined, and return the outcomes."""
    output_tables = ingest.ingest_edge_stream(
        read_stream(spark, data_dir, "edges", schemas.EDGES),
        read_table(spark, data_dir, "nodes"),
        out_dir or new_output_path(spark, "edges"),
    )
    return (
        union_all(output_tables)
        .select(*EDGE_COLUMNS, "outcome")
        .fillna({"outcome": "accepted"})
    )


def stream_node_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Upsert the latest version of each node, handling out-of-order updates."""
    updates = read_stream(spark, data_dir, "nodes", schemas.NODES)
    latest = ingest.upsert_node_stream(
        updates, out_dir or new_output_path(spark, "nodes"), buckets
    )
    return latest.select(*NODE_COLUMNS, "status", "updated_at")


def stream_neighbor_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Incrementally update each node's neighbor counts by type from the edge stream."""
    return views.track_neighbor_counts(
        read_stream(spark, data_dir, "edges", schemas.EDGES),
        read_table(spark, data_dir, "nodes"),
        out_dir or new_output_path(spark, "counts"),
        buckets,
    )


def stream_identity_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Incrementally update the canonical ids of duplicate records as `same_as` edges arrive."""
    edges = read_stream(spark, data_dir, "edges", schemas.EDGES)
    return views.track_identity_clusters(
        edges, out_dir or new_output_path(spark, "clusters"), buckets
    )


def stream_request_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily request counts for found, unknown and invalid ids."""
    return monitors.audit_requests(
        read_stream(spark, data_dir, "node_requests", schemas.NODE_REQUESTS),
        read_table(spark, data_dir, "nodes"),
        out_dir or new_output_path(spark, "audit"),
    )


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each new link involving a watchlisted node."""
    nodes, watchlist = (
        read_table(spark, data_dir, name) for name in ("nodes", "watchlist")
    )
    return monitors.alert_on_new_links(
        read_stream(spark, data_dir, "edges", schemas.EDGES),
        watched_ids(nodes, watchlist),
        out_dir or new_output_path(spark, "alerts"),
    )


def stream_registration_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect weekly spikes in registrations per address."""
    edges = read_stream(spark, data_dir, "edges", schemas.EDGES)
    return monitors.detect_registration_bursts(
        edges, out_dir or new_output_path(spark, "bursts")
    )
