"""Reports on entities, their officers, addresses, intermediaries and owners."""

from pyspark.sql import DataFrame, SparkSession

from knotwork.algorithms import ownership
from knotwork.operators import companies, officers, patterns, succession, timeline
from knotwork.sources.store import open_graph, read_table


def entity_dossiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile row per entity: officers, shareholders, latest intermediary and address."""
    return companies.build_entity_profiles(open_graph(spark, data_dir))


def shared_addresses(
    spark: SparkSession, data_dir: str, min_entities: int = 10
) -> DataFrame:
    """Find addresses where many entities are registered, and count those entities' officers."""
    return companies.shared_addresses(open_graph(spark, data_dir), min_entities)


def intermediary_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each intermediary's clients: count, locations, earliest date and number struck off."""
    return companies.intermediary_portfolios(open_graph(spark, data_dir))


def officer_entity_address_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List officer-entity-address paths, flagging officers registered at the same address."""
    return patterns.officer_address_paths(open_graph(spark, data_dir))


def co_officers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find officers who serve together and score the similarity of their portfolios."""
    return officers.co_officers(read_table(spark, data_dir, "edges"))


def identical_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with exactly the same officers, a sign of mass-produced shell companies."""
    return officers.identical_boards(read_table(spark, data_dir, "edges"))


def successor_entities(
    spark: SparkSession, data_dir: str, max_gap_days: int = 365
) -> DataFrame:
    """Match struck-off entities to those incorporated soon after with two or more shared officers."""
    return succession.find_successor_entities(open_graph(spark, data_dir), max_gap_days)


def cross_border_officers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize officer-entity relationships by officer country and entity jurisdiction."""
    return officers.cross_border_officers(open_graph(spark, data_dir))


def officer_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping appointments into continuous terms of office."""
    return timeline.officer_tenures(read_table(spark, data_dir, "edges"))


def links_in_force_by_year(
    spark: SparkSession, data_dir: str, first_year: int = 1980, last_year: int = 2024
) -> DataFrame:
    """Count the edges active at each year end and the nodes they connect, by edge type."""
    edges = read_table(spark, data_dir, "edges")
    return timeline.links_in_force_by_year(edges, first_year, last_year)


def ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's ultimate owners through any number of ownership layers."""
    return ownership.ultimate_owners(read_table(spark, data_dir, "edges"))


def effective_ownership(
    spark: SparkSession, data_dir: str, max_layers: int = 10
) -> DataFrame:
    """Compute each ultimate owner's direct and indirect stake in each entity."""
    return ownership.effective_ownership(
        read_table(spark, data_dir, "edges"), max_layers
    )


def majority_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find who holds a majority of each entity's shares, directly or via controlled entities."""
    return ownership.majority_control(read_table(spark, data_dir, "edges"))


def ownership_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of entities that all own each other, directly or indirectly."""
    return ownership.ownership_cycles(read_table(spark, data_dir, "edges"))
