"""Temporal queries. Edges span `start_date` to `end_date` inclusive; a null end is open-ended."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.operators.topology import complete_edges
from knotwork.vocabulary import OFFICER_OF

_HAS_VALID_PERIOD = (
    "start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)"
)

# An epoch day later than any valid date, used for open-ended intervals.
_OPEN_END_SENTINEL = 2**31

# Number of years encoded in one bigint bitmask, at one bit per year.
_YEARS_PER_MASK = 62


def officer_tenures(edges: DataFrame) -> DataFrame:
    """Merge an officer's overlapping or adjacent appointments at an entity into tenures.

    Appointments with the same start date are aggregated first, so each window partition holds at
    most one row per calendar day regardless of the number of duplicate edges.
    """
    pair_columns = ["officer_id", "entity_id"]
    window = Window.partitionBy(*pair_columns).orderBy("start_date")
    previous_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        complete_edges(edges, OFFICER_OF)
        .filter(_HAS_VALID_PERIOD)
        .withColumnsRenamed({"source_id": "officer_id", "target_id": "entity_id"})
        .groupBy(*pair_columns, "start_date")
        .agg(
            F.expr(
                f"max(coalesce(unix_date(end_date), {_OPEN_END_SENTINEL})) AS last_day"
            ),
            F.count("*").alias("edges"),
        )
        .withColumn("after_gap", F.unix_date("start_date") > previous_max_end + 1)
        .withColumn("tenure", F.count_if("after_gap").over(window))
        .groupBy(*pair_columns, "tenure")
        .agg(
            F.min("start_date").alias("tenure_start"),
            F.expr(
                f"date_from_unix_date(int(nullif(max(last_day), {_OPEN_END_SENTINEL}))) AS tenure_end"
            ),
            F.sum("edges").alias("edge_count"),
        )
        .drop("tenure")
    )


def links_in_force_by_year(
    edges: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Count active edges and their distinct endpoints per year end (`as_of`) and edge type.

    Each edge's active years are encoded as a bitmask. Masks are combined per node and then counted
    per distinct mask, so rows are exploded by year only after aggregation.
    """
    width = _YEARS_PER_MASK
    last_year_end = (
        "year(end_date) - if(month(end_date) = 12 AND day(end_date) = 31, 0, 1)"
    )
    edge_masks = (
        edges.filter(_HAS_VALID_PERIOD)
        .selectExpr(
            "edge_type",
            "source_id",
            "target_id",
            f"greatest(year(start_date), {first_year:d}) - {first_year:d} AS since",
            f"least({last_year_end}, {last_year:d}) - {first_year:d} AS through",
        )
        .filter("since <= through")
        .selectExpr(
            "*", f"explode(sequence(since - since % {width}, through, {width})) AS base"
        )
        .selectExpr(
            "*",
            f"shiftleft(1L, least(through - base + 1, {width})) "
            "- shiftleft(1L, greatest(since - base, 0)) AS years",
        )
    )
    endpoint_masks = (
        edge_masks.selectExpr(
            "*",
            "stack(2, 'source', source_id, 'target', target_id) AS (counted, node_id)",
        )
        .filter("node_id IS NOT NULL")
        .groupBy("edge_type", "base", "counted", "node_id")
        .agg(F.bit_or("years").alias("years"))
        .drop("node_id")
    )
    totals = [
        F.expr(f"sum(if(counted = '{name}', items, 0)) AS {name}_count")
        for name in ("edge", "source", "target")
    ]
    return (
        endpoint_masks.union(
            edge_masks.selectExpr("edge_type", "base", "'edge'", "years")
        )
        .groupBy(*endpoint_masks.columns)
        .agg(F.count("*").alias("items"))
        .selectExpr("*", f"explode(sequence(0, {width - 1})) AS bit")
        .filter("getbit(years, bit) = 1")
        .groupBy(
            F.expr(f"make_date({first_year:d} + base + bit, 12, 31) AS as_of"),
            "edge_type",
        )
        .agg(*totals)
    )
