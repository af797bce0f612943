"""Data quality jobs: graph validation, profiling and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.algorithms.similarity import near_duplicate_texts
from knotwork.functions.text import name_key
from knotwork.operators import degrees, names, quality
from knotwork.sources.delivery import read_delivered_nodes
from knotwork.sources.store import open_graph, read_table
from knotwork.vocabulary import ADDRESS, ENTITY, OFFICER


def validate_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ids, missing values, dangling edges and other integrity violations."""
    return quality.validate_graph(open_graph(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and selectivity of every node and edge column."""
    return open_graph(spark, data_dir).per_table(
        lambda _, df: quality.profile_columns(df)
    )


def approx_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct source, target and link counts per dataset and edge type."""
    return quality.estimate_edge_cardinality(read_table(spark, data_dir, "edges"))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nodes by type and degree."""
    return degrees.degree_distribution(open_graph(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate degree quantiles per node type, for sizing responses and hub thresholds."""
    return degrees.degree_quantiles(open_graph(spark, data_dir))


def same_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes that have the same type and name but different ids."""
    return names.same_name_groups(read_table(spark, data_dir, "nodes"))


def delivery_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered officers and entities that have new ids but match existing nodes by name."""
    parties = read_delivered_nodes(spark, data_dir).filter(
        F.col("node_type").isin(OFFICER, ENTITY)
    )
    return names.match_new_names(read_table(spark, data_dir, "nodes"), parties)


def near_duplicate_addresses(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicate addresses by text similarity."""
    addresses = read_table(spark, data_dir, "nodes").filter(
        F.col("node_type") == ADDRESS
    )
    return near_duplicate_texts(
        addresses.select(name_key("display_name").alias("text")), threshold
    )
