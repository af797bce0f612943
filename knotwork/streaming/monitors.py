"""Streaming monitors: request auditing, watchlist alerts and registration burst detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from knotwork import files
from knotwork.functions.columns import first_label
from knotwork.functions.ids import parse_node_ref
from knotwork.operators.lookup import node_ids
from knotwork.operators.neighbors import incidences
from knotwork.operators.topology import complete_edges
from knotwork.plans.joins import filter_by_ids, flag_membership, skew_join
from knotwork.plans.staging import staged
from knotwork.sources.store import table_path
from knotwork.streaming.append_table import AppendTable
from knotwork.streaming.keyed_table import KeyedTable, date_bucket
from knotwork.streaming.runner import deduplicate_stream, run_batches
from knotwork.vocabulary import REGISTERED_ADDRESS

# Number of days per partition in date-partitioned tables.
_PERIOD_DAYS = 14


def audit_requests(requests: DataFrame, nodes: DataFrame, folder: str) -> DataFrame:
    """Maintain `request_count` and `last_requested_at` per `request_day`, `endpoint` and `outcome`.

    The outcome is 'bad_id', 'found' or 'not_found'. Requests are deduplicated in the streaming
    state, so each is counted once no matter how late a duplicate arrives.
    """
    known_ids = staged(node_ids(nodes))
    parsed = requests.select(
        "request_id",
        F.to_date("requested_at").alias("request_day"),
        "endpoint",
        parse_node_ref(F.col("node_ref")).alias("id"),
        F.col("requested_at").alias("last_requested_at"),
    )
    deduplicated = deduplicate_stream(parsed).withColumn("request_count", F.lit(1))

    def merge_counts(df: DataFrame, key: str = "outcome") -> DataFrame:
        return df.groupBy("request_day", "endpoint", key).agg(
            F.sum("request_count").alias("request_count"),
            F.max("last_requested_at").alias("last_requested_at"),
        )

    def audit_batch(batch: DataFrame) -> DataFrame:
        # Pre-aggregate by id so that a hot key has one row per day and endpoint in the join.
        resolved = flag_membership(merge_counts(batch, "id"), known_ids, found="id")
        outcome = first_label(
            {"bad_id": F.isnull("id"), "found": F.col("found")}, "not_found"
        )
        return merge_counts(resolved.withColumn("outcome", outcome))

    schema = audit_batch(deduplicated).schema
    day_bucket = date_bucket("request_day", _PERIOD_DAYS)
    return KeyedTable(
        nodes.sparkSession, folder, schema, merge_counts, day_bucket
    ).follow(deduplicated, audit_batch)


def alert_on_new_links(
    edges: DataFrame, watchlist: DataFrame, folder: str, n_salts: int = 32
) -> DataFrame:
    """Append each (`watched_id`, `side`, `other_id`, `edge_type`) to `alerts` when first seen.

    `watchlist` must contain distinct ids. Stateful streams run without adaptive query execution,
    so the join is salted to spread the edges of a high-degree watched node over `n_salts` tasks.
    """
    spark = watchlist.sparkSession
    salted_ids = staged(
        watchlist.selectExpr(
            "id AS watched_id", f"explode(sequence(0, {n_salts - 1:d})) AS salt"
        )
    )
    links = incidences(complete_edges(edges)).selectExpr(
        "seed_id AS watched_id",
        "side",
        "neighbor_id AS other_id",
        "edge_type",
        f"pmod(hash(edge_id), {n_salts:d}) AS salt",
    )
    alerts = deduplicate_stream(
        links.join(salted_ids, ["watched_id", "salt"]).drop("salt")
    )
    table = AppendTable(
        spark, table_path(folder, "alerts"), alerts.schema, key=alerts.columns
    )
    run_batches(alerts, folder, table.append)
    return table.read()


def detect_registration_bursts(
    edges: DataFrame, folder: str, days: int = 7, min_sources: int = 10
) -> DataFrame:
    """Track sliding windows in which at least `min_sources` parties registered at one address.

    Windows span `days` days and start at every midnight. Daily registrations are stored in a table
    rather than in streaming state, so late edges are always counted. Each batch recomputes only the
    affected addresses and days. Returns `address_id`, `window_start`, `source_count`, `edge_count`.
    """

    def merge_daily_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("address_id", "day", "source_id").agg(
            F.sum("edges").alias("edges")
        )

    def merge_window_counts(df: DataFrame) -> DataFrame:
        # A window's counts never decrease, so the maximum is the latest value.
        return df.groupBy("address_id", "window_start").agg(
            F.max("source_count").alias("source_count"),
            F.max("edge_count").alias("edge_count"),
        )

    daily_table = KeyedTable(
        edges.sparkSession,
        files.join(folder, "registrations"),
        StructType.fromDDL(
            "address_id bigint, day date, source_id bigint, edges bigint"
        ),
        merge_daily_counts,
        date_bucket("day", _PERIOD_DAYS),
    )
    bursts_table = KeyedTable(
        edges.sparkSession,
        files.join(folder, "bursts"),
        StructType.fromDDL(
            "address_id bigint, window_start date, source_count bigint, edge_count bigint"
        ),
        merge_window_counts,
        date_bucket("window_start", _PERIOD_DAYS),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_counts = staged(merge_daily_counts(batch))
        daily_table.apply(lambda: batch_counts, batch_id)
        nearby_days = F.explode(
            F.sequence(F.col("day") - (days - 1), F.col("day") + (days - 1))
        )
        daily_counts = daily_table.read_around(
            batch_counts.select("day").distinct().select(nearby_days.alias("day"))
        )
        bursts_table.apply(
            lambda: _recompute_bursts(daily_counts, batch_counts, days, min_sources),
            batch_id,
        )

    registrations = (
        complete_edges(edges, REGISTERED_ADDRESS)
        .filter("recorded_at IS NOT NULL")
        .selectExpr("target_id AS address_id", "date(recorded_at) AS day", "source_id")
        .withColumn("edges", F.lit(1))
    )
    run_batches(registrations, folder, process_batch)
    return bursts_table.read()


def _recompute_bursts(
    daily_counts: DataFrame, batch_counts: DataFrame, days: int, min_sources: int
) -> DataFrame:
    """Recompute the windows affected by `batch_counts` and return those that are bursts."""
    window_starts = F.explode(F.sequence(F.col("day") - (days - 1), "day")).alias(
        "window_start"
    )
    # Nearly all addresses have too few rows for a burst, so drop them before exploding to windows.
    row_counts = daily_counts.groupBy("address_id").count()
    candidate_ids = staged(
        row_counts.filter(F.col("count") >= min_sources).select("address_id")
    )
    affected_windows = (
        filter_by_ids(batch_counts, candidate_ids, "address_id")
        .select("address_id", window_starts)
        .distinct()
    )
    windows = filter_by_ids(daily_counts, candidate_ids, "address_id").select(
        "*", window_starts
    )
    return (
        skew_join(
            windows, affected_windows, ["address_id", "window_start"], "left_semi"
        )
        .groupBy("address_id", "window_start")
        .agg(
            F.count_distinct("source_id").alias("source_count"),
            F.sum("edges").alias("edge_count"),
        )
        .filter(F.col("source_count") >= min_sources)
    )
