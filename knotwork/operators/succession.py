"""Detect struck-off entities that are succeeded by a new entity with the same officers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import Graph
from knotwork.operators.officers import appointments
from knotwork.plans.joins import filter_by_ids, skew_join
from knotwork.plans.pairs import tiled_join
from knotwork.plans.staging import discard, staged
from knotwork.vocabulary import ENTITY


def find_successor_entities(
    graph: Graph, max_gap_days: int = 365, tile_side: int = 500
) -> DataFrame:
    """Find pairs of different entities (`entity_id`, `successor_id`) with 2+ `shared_officers`.

    The successor is incorporated `gap_days` (0 to `max_gap_days`) after the entity's `closed_on`
    date. Entities with multiple rows use the earliest incorporation date and the latest struck-off
    date. Appointment dates are ignored, and parallel edges count once.

    Candidates are joined on officer and time bucket, excluding each entity's highest-degree
    officer. No pair is lost: of any two shared officers, one is excluded by neither entity. A
    nominee with a million appointments therefore generates no candidates and is only looked up
    for pairs generated by other officers.
    """
    if max_gap_days < 0:
        raise ValueError("The gap cannot be negative")
    lifespans = staged(_entity_lifespans(graph.nodes))
    officer_links = staged(
        filter_by_ids(
            appointments(graph.edges), lifespans.select("entity_id"), "entity_id"
        )
    )
    pruned_links = staged(
        skew_join(
            _exclude_busiest_officer(officer_links), lifespans, "entity_id", "left"
        )
    )
    discard(lifespans)

    def bucket_sql(date_column: str) -> str:
        return f"floor(unix_date({date_column}) / {max_gap_days + 1:d})"

    closures = pruned_links.filter("closed_on IS NOT NULL").selectExpr(
        "officer_id",
        f"explode(array({bucket_sql('closed_on')}, {bucket_sql('closed_on')} + 1)) AS period",
        "entity_id",
        "closed_on",
        "busiest",
    )
    incorporations = pruned_links.filter("opened_on IS NOT NULL").selectExpr(
        "officer_id",
        f"{bucket_sql('opened_on')} AS period",
        "entity_id AS successor_id",
        "opened_on",
        "busiest AS successor_busiest",
    )
    pair_columns = ["entity_id", "successor_id", "closed_on", "gap_days"]
    # Of the two excluded officers, only the lower-degree one can be shared by both entities.
    candidates = (
        tiled_join(closures, incorporations, ["officer_id", "period"], tile_side)
        .withColumn("gap_days", F.datediff("opened_on", "closed_on"))
        .filter(
            f"entity_id != successor_id AND gap_days BETWEEN 0 AND {max_gap_days:d}"
        )
        .groupBy(
            *pair_columns,
            F.expr("least(busiest, successor_busiest).officer_id AS officer_id"),
            F.expr(
                "if(busiest <= successor_busiest, successor_id, entity_id) AS board"
            ),
        )
        .count()
    )
    memberships = officer_links.selectExpr(
        "officer_id", "entity_id AS board", "1 AS seated"
    )
    return (
        skew_join(candidates, memberships, ["board", "officer_id"], "left")
        .selectExpr(*pair_columns, "count + nvl(seated, 0) AS shared_officers")
        .filter("shared_officers >= 2")
    )


def _entity_lifespans(nodes: DataFrame) -> DataFrame:
    opened_on = F.min("incorporation_date")
    closed_on = F.max("struck_off_date")
    return (
        nodes.filter(F.col("node_type") == ENTITY)
        .groupBy(F.col("id").alias("entity_id"))
        .agg(opened_on.alias("opened_on"), closed_on.alias("closed_on"))
        .filter("opened_on IS NOT NULL OR closed_on IS NOT NULL")
    )


def _exclude_busiest_officer(officer_links: DataFrame) -> DataFrame:
    """Drop each entity's highest-degree officer, recorded as `busiest` (`count`, `officer_id`)."""
    with_degrees = skew_join(
        officer_links, officer_links.groupBy("officer_id").count(), "officer_id", "left"
    )
    busiest = with_degrees.groupBy("entity_id").agg(
        F.max(F.struct("count", "officer_id")).alias("busiest")
    )
    return skew_join(officer_links, busiest, "entity_id").filter(
        "officer_id != busiest.officer_id"
    )
