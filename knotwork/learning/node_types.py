"""Predict node types from names, non-null properties and edge types."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.functions.columns import column
from knotwork.functions.text import name_key
from knotwork.graph import NODE_COLUMNS, Graph
from knotwork.learning.classifier import is_held_out
from knotwork.operators.lookup import node_types
from knotwork.operators.neighbors import incidences
from knotwork.plans.staging import staged

# Number of feature hashing buckets, which also caps the number of features per id.
_NUM_HASH_FEATURES = 2**14


def predict_node_types(graph: Graph) -> DataFrame:
    """Return `known_type`, `predicted_type` and `confidence` for each untyped or held-out id.

    Trains a naive Bayes model on all other ids. Raises ValueError if there are ids to predict
    but no training data.
    """
    labels = node_types(graph.nodes).withColumnRenamed("node_type", "known_type")
    is_training = F.col("known_type").isNotNull() & ~is_held_out("id")
    examples = staged(labels.join(_build_features(graph), "id"))
    if examples.filter(is_training).isEmpty():
        if examples.isEmpty():
            return labels.selectExpr(
                "*", "known_type AS predicted_type", "0D AS confidence"
            )
        raise ValueError("There is no typed node to learn node types from")

    hasher = HashingTF(
        inputCol="clues",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    encoded = hasher.transform(examples)
    training = encoded.filter(is_training)
    indexer = StringIndexer(
        inputCol="known_type", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(training)
    model = NaiveBayes(smoothing=0.01).fit(indexer_model.transform(training))
    return model.transform(encoded.filter(~is_training)).select(
        "id",
        "known_type",
        F.lit(list(indexer_model.labels))[F.col("prediction").cast("int")].alias(
            "predicted_type"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def _build_features(graph: Graph) -> DataFrame:
    """Build hashed features per id from name tokens, property presence and edge types."""
    name_tokens = F.split(
        F.regexp_replace(name_key("display_name"), "[0-9]+", "0"), " "
    )
    presence_tokens = [
        F.when(column(name).isNotNull(), f"has {name}").otherwise(f"lacks {name}")
        for name in graph.nodes.columns
        if name not in NODE_COLUMNS
    ]
    row_tokens = F.concat(
        F.coalesce(name_tokens, F.lit(["no name"])), F.array(*presence_tokens)
    )
    node_features = graph.nodes.select("id", F.explode(row_tokens).alias("clue"))
    edge_features = incidences(graph.edges).selectExpr(
        "seed_id", "concat_ws(' edge ', side, lower(trim(edge_type)))"
    )
    bucket = F.pmod(F.hash("clue"), _NUM_HASH_FEATURES)
    return (
        node_features.union(edge_features)
        .groupBy("id")
        .agg(F.collect_set(bucket).alias("clues"))
    )
