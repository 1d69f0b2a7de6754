"""Buyer classifiers and days-to-purchase regressors.

The boosted classifier grows trees from distributed histograms (`shopcast.ml.boosting`); the
logistic one (`shopcast.ml.logistic`) and the regressors (`shopcast.ml.linear`) are exact penalised
fits from distributed sums. Training rows stay distributed and only trees or coefficients reach
the driver. Features are read by name; NULL features count as 0.
"""

from __future__ import annotations

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shopcast.functions.dates import DateRange, day_offset
from shopcast.ml import linear
from shopcast.ml.boosting import BoostedTrees, boosted_trees
from shopcast.ml.linear import LinearFit
from shopcast.ml.logistic import LogisticFit, logistic

# Boosted-tree buyer classifier: 100 trees of depth 3, learning rate 0.1, logistic loss,
# every row and feature for each tree, seed 123.
BOOSTED_TREES = dict(n_trees=100, depth=3, rate=0.1, seed=123)
# Predicted buyer when the probability reaches this value.
BUYER_THRESHOLD = 0.5
RIDGE_PENALTY = 1.0
LASSO_PENALTY = 0.1
LOGISTIC_PENALTY = 1.0


def numeric_features(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """`keep` columns plus each feature as a DOUBLE with NULL read as 0."""
    return df.select(*keep, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features])


def fit_boosted_classifier(train: DataFrame, features: list[str], label: str = "bought", **params) -> BoostedTrees:
    """Fit the boosted-tree buyer classifier on rows with a label."""
    rows = numeric_features(train.where(F.col(label).isNotNull()), features, [F.col(label).cast("double").alias(label)])
    return boosted_trees(rows, features, label, **{**BOOSTED_TREES, **params})


def buy_probability(
    model: BoostedTrees, df: DataFrame, features: list[str], keep: list[str], flag: str | None = "bought"
) -> DataFrame:
    """`keep` columns of `df` (as given, NULLs kept) plus `prob`, the classifier's
    probability of class 1, and the predicted buyer flag (prob >= 0.5) named `flag`, if any.

    The classifier reads zero-filled copies of the features, so the kept columns may include
    the features themselves unchanged.
    """
    prob = model.probability(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features])
    scored = df.select(*keep, prob.alias("prob"))
    if not flag:
        return scored
    return scored.select(*keep, "prob", (F.col("prob") >= BUYER_THRESHOLD).cast("int").alias(flag))


def feature_importances(spark: SparkSession, model: BoostedTrees, features: list[str]) -> DataFrame:
    """(feature, importance): each feature's share of the trees' split gain, summing to 1."""
    schema = StructType([StructField("feature", StringType(), False), StructField("importance", DoubleType(), False)])
    return spark.createDataFrame(list(zip(features, model.importances())), schema)


def save_model(model: BoostedTrees | MLWritable, path: str) -> None:
    """Store a fitted model, replacing any model at `path`."""
    if isinstance(model, BoostedTrees):
        model.save(path)
    else:
        model.write().overwrite().save(path)


def load_model(path: str) -> BoostedTrees:
    """The boosted-tree classifier stored at `path`."""
    return BoostedTrees.load(path)


def fit_logistic(train: DataFrame, features: list[str], label: str = "bought") -> LogisticFit:
    """L2-penalised logistic regression: minimise the summed log-loss plus half the squared
    norm of the coefficients (intercept unpenalised), on unscaled features (exact to rounding)."""
    rows = numeric_features(train.where(F.col(label).isNotNull()), features, [F.col(label).cast("double").alias(label)])
    return logistic(rows, features, label, LOGISTIC_PENALTY)


def days_to_purchase(df: DataFrame, label_range: DateRange, label: str = "day_offset") -> DataFrame:
    """Add the regression target: days from the label range's start to earliest_date, 30 if none."""
    return df.withColumn(label, day_offset("earliest_date", label_range.start).cast("double"))


def fit_ridge(train: DataFrame, features: list[str], label: str, penalty: float = RIDGE_PENALTY) -> LinearFit:
    """Ridge regression: minimise the sum of squared residuals plus `penalty` times the sum of
    squared coefficients, intercept unpenalised, on unscaled features (exact solution)."""
    return linear.ridge(train, features, label, penalty)


def fit_lasso(train: DataFrame, features: list[str], label: str, penalty: float = LASSO_PENALTY) -> LinearFit:
    """Lasso: minimise the sum of squared residuals over 2n plus `penalty` times the sum of
    absolute coefficients, intercept unpenalised, on unscaled features (exact solution)."""
    return linear.lasso(train, features, label, penalty)

