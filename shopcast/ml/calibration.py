"""Turning a classifier's scores into probabilities that can be taken at face value."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(scored: DataFrame, score: str = "raw_prob", label: str = "bought") -> IsotonicRegressionModel:
    """The never-decreasing function of the score that comes closest to the labels.

    Rows with one score count together as their mean label, weighted by their number. So the fit
    sees one row for each distinct score.
    """
    known = scored.where(F.col(label).isNotNull())
    means = known.groupBy(score).agg(F.avg(F.col(label).cast("double")).alias("_mean"), F.count("*").cast("double").alias("_rows"))
    return IsotonicRegression(featuresCol=score, labelCol="_mean", weightCol="_rows", predictionCol="prob").fit(means)


def with_calibrated(model: IsotonicRegressionModel, scored: DataFrame) -> DataFrame:
    """`scored` with the column `prob`. Scores between two known ones get a value between theirs."""
    return model.transform(scored)


def squared_errors(calibrated: DataFrame, by: str, label: str = "bought") -> DataFrame:
    """Per value of `by`: the mean squared error of raw_prob and of prob against the label."""
    errors = [F.avg(F.pow(F.col(c) - F.col(label), 2)).alias(f"{c}_error") for c in ("raw_prob", "prob")]
    return calibrated.groupBy(by).agg(*errors)
