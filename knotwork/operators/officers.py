"""Officer appointment reports. Dates and roles are ignored, and parallel edges are deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.text import country_list
from knotwork.graph import Graph
from knotwork.operators.companies import jurisdictions
from knotwork.operators.topology import links_of_type
from knotwork.plans.joins import attach, skew_join
from knotwork.plans.pairs import tiled_pairs
from knotwork.plans.staging import staged
from knotwork.vocabulary import OFFICER_OF


def appointments(edges: DataFrame) -> DataFrame:
    """Return distinct (`officer_id`, `entity_id`) pairs, including ids with no node row."""
    return links_of_type(edges, OFFICER_OF, "officer_id", "entity_id")


def countries(nodes: DataFrame) -> DataFrame:
    """Explode the country lists of all rows into distinct (`id`, `country`) pairs."""
    return nodes.select(
        "id", F.explode(country_list("country_codes")).alias("country")
    ).distinct()


def co_officers(edges: DataFrame) -> DataFrame:
    """Return officer pairs that share an entity, with `shared_entities` and the `jaccard` index."""
    officer_links = staged(appointments(edges))
    pairs = (
        tiled_pairs(officer_links, "entity_id", "officer_id")
        .groupBy("first", "second")
        .count()
    )
    entity_counts = officer_links.groupBy(F.col("officer_id").alias("id")).agg(
        F.count("*").alias("size")
    )
    return attach(pairs, entity_counts, "first", "second").selectExpr(
        "first AS officer_a",
        "second AS officer_b",
        "count AS shared_entities",
        "count / (first_size + second_size - count) AS jaccard",
    )


def identical_boards(edges: DataFrame, min_board_size: int = 2) -> DataFrame:
    """Group entities with identical officer sets, using the minimum entity id as `group_id`.

    Boards are compared by size and a 192-bit order-independent fingerprint. The fingerprint
    uses partial aggregation, so no officer list is ever collected in one task. An accidental
    hash collision is far less likely than a hardware fault.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(salt), "officer_id")) for salt in range(3)]
    boards = (
        appointments(edges)
        .groupBy("entity_id")
        .agg(F.count("*").alias("board_size"), F.array(*hashes).alias("fingerprint"))
        .filter(F.col("board_size") >= min_board_size)
    )
    board_keys = ["board_size", "fingerprint"]
    duplicate_groups = (
        boards.groupBy(*board_keys)
        .agg(F.min("entity_id").alias("group_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    matched_boards = skew_join(boards, duplicate_groups, board_keys)
    return matched_boards.select("entity_id", "group_id", "group_size", "board_size")


def cross_border_officers(graph: Graph) -> DataFrame:
    """Count appointments, officers and entities by officer `country` and entity `jurisdiction`."""
    officer_countries = countries(graph.nodes).withColumnRenamed("id", "officer_id")
    entity_jurisdictions = jurisdictions(graph.nodes).withColumnRenamed(
        "id", "entity_id"
    )
    return (
        skew_join(
            skew_join(appointments(graph.edges), officer_countries, "officer_id"),
            entity_jurisdictions,
            "entity_id",
        )
        .groupBy("country", "jurisdiction")
        .agg(
            F.count("*").alias("link_count"),
            F.count_distinct("officer_id").alias("officer_count"),
            F.count_distinct("entity_id").alias("entity_count"),
        )
    )
