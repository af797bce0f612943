"""Jobs that train models on the graph and return predictions or scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.learning import (
    duplicates,
    embeddings,
    links,
    node_types,
    outliers,
    resolution,
    roles,
    strike_off,
)
from knotwork.operators.topology import SimpleGraph
from knotwork.sources.store import open_graph, read_table


def predict_node_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing node types, plus the types of a 20% holdout set for evaluation."""
    return node_types.predict_node_types(open_graph(spark, data_dir))


def match_duplicate_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the probability that each record pair is a duplicate, training on labeled pairs."""
    pairs = read_table(spark, data_dir, "node_pairs")
    return duplicates.score_duplicate_pairs(open_graph(spark, data_dir), pairs)


def resolve_officers(
    spark: SparkSession, data_dir: str, min_odds: float = 1.0
) -> DataFrame:
    """Resolve officer records to one id per party, handling misspellings and name collisions."""
    labeled_pairs = read_table(spark, data_dir, "node_pairs")
    return resolution.resolve_officers(
        open_graph(spark, data_dir), labeled_pairs, min_odds
    )


def predict_officer_links(
    spark: SparkSession, data_dir: str, as_of: str = "2025-11-01", k: int = 10
) -> DataFrame:
    """Predict new entity links for each officer from the edges recorded before `as_of`."""
    recorded_at = F.col("recorded_at")
    is_past = recorded_at.isNull() | (recorded_at < F.lit(as_of).cast("timestamp_ntz"))
    return links.suggest_appointments(
        read_table(spark, data_dir, "edges").filter(is_past), k
    )


def strike_off_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each entity's probability of being struck off."""
    return strike_off.strike_off_risk(open_graph(spark, data_dir))


def node_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nodes into structural roles by their edge type distribution."""
    return roles.role_clusters(open_graph(spark, data_dir))


def node_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = 32
) -> DataFrame:
    """Return a unit-length embedding per node, as a JSON array, for similarity search."""
    vectors = embeddings.node_embeddings(
        SimpleGraph.of(open_graph(spark, data_dir)), dimensions
    )
    return vectors.withColumn("embedding", F.to_json("embedding"))


def unusual_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities for review by how anomalous their structure is within their jurisdiction."""
    return outliers.unusual_structures(open_graph(spark, data_dir))
