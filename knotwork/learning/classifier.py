"""Holdout splitting and binary classification."""

import json
from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.plans.staging import staged

# Every Nth key is scored but excluded from training, so that accuracy can be measured.
HOLD_OUT_EVERY = 5


def is_held_out(key_col: str) -> Column:
    """Return a predicate that selects the holdout set based on an integer key column."""
    return F.col(key_col) % HOLD_OUT_EVERY == 0


def score_examples(
    examples: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression and add `score`, the probability that `label_col` is true.

    Trains on labeled rows that are not `held_out`. String features are treated as categorical
    and null features as absent. If the training set does not contain both classes, every score
    is its Laplace-smoothed positive rate.
    """
    staged_examples = staged(examples)
    return train_scorer(staged_examples, label_col, feature_cols)(staged_examples)


def train_scorer(
    examples: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Fit the `score_examples` model on staged `examples`; return a function that adds `score`."""
    with_target = examples.withColumn(
        "_target", F.when(~F.col("held_out"), F.col(label_col).cast("double"))
    )
    num_labeled, num_positive = with_target.selectExpr(
        "count(_target)", "count_if(_target = 1)"
    ).first()
    if num_positive in (0, num_labeled):
        return lambda df: df.withColumn(
            "score", F.lit((num_positive + 1) / (num_labeled + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=2**12
    )
    estimator = LogisticRegression(
        labelCol="_target", family="binomial", regParam=0.01, tol=1e-4
    )
    score = _build_probability_expr(
        estimator.fit(hasher.transform(with_target).filter("_target IS NOT NULL"))
    )
    return lambda df: hasher.transform(df).select(*df.columns, score.alias("score"))


def _build_probability_expr(model: LogisticRegressionModel) -> Column:
    """Build the model's probability as a column expression over the sparse vector `features`.

    `model.transform` sends the model's session to the executors, which fails in Spark 4.1 once
    anything in that session has used an Observation.
    """
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    vector = F.unwrap_udt("features")
    terms = F.zip_with(
        vector["indices"], vector["values"], lambda index, x: weights[index] * x
    )
    margin = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + F.exp(-margin))
