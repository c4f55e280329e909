"""Helpers for fitting and evaluating classifiers."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
)

from fanpulse.scratch import materialize_with_metrics

log = logging.getLogger(__name__)


class ModelResult(NamedTuple):
    """A model's predictions and held-out evaluation metric. `quality` is None if there is too little test data."""

    predictions: DataFrame
    quality: float | None


def report(
    predictions: DataFrame, metric_name: str, metric_value: float | None
) -> ModelResult:
    """Log the evaluation metric and return it with the predictions."""
    log.info(
        "%s: %s",
        metric_name,
        "not measurable" if metric_value is None else f"{metric_value:.3f}",
    )
    return ModelResult(predictions, metric_value)


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column, penalty: float = 0.001
) -> Column:
    """Fit a logistic regression and return a column expression for the probability that `label` is true.

    Null features are imputed as 0, and rows with a null label are skipped. If either class is missing, the
    expression is a constant probability.
    """
    values = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    labelled = (
        df.filter(label.isNotNull())
        .select(array(*values), label.cast("int"))
        .toDF("values", "label")
    )
    train_df, metrics = materialize_with_metrics(
        labelled, rows=F.count("*"), positives=count_if(col("label") == 1)
    )
    if metrics["positives"] in (0, metrics["rows"]):
        return lit((metrics["positives"] + 1) / (metrics["rows"] + 2))

    estimator = LogisticRegression(regParam=penalty, tol=1e-4, maxIter=50)
    model = estimator.fit(train_df.withColumn("features", array_to_vector("values")))
    log_odds = sum(
        (value * float(weight) for value, weight in zip(values, model.coefficients)),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-log_odds))


def area_under_roc(df: DataFrame, score: Column, label: Column) -> float | None:
    """Compute the exact ROC AUC, counting ties as half. Return None if either class is missing."""
    labelled = df.filter(label.isNotNull()).select(
        score.alias("score"), label.cast("double").alias("label")
    )
    labelled, metrics = materialize_with_metrics(
        labelled, lowest=F.min("label"), highest=F.max("label")
    )
    if metrics["lowest"] == metrics["highest"]:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled
    )


def log_size(count: Column | str) -> Column:
    """Return log(1 + count), treating null and negative counts as 0."""
    return log1p(greatest(count, lit(0)))


def share(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows where `condition` is true, ignoring nulls."""
    return avg(condition.cast("int"))
