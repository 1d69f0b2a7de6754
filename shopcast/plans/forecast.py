"""The purchase forecast: train on one snapshot, score a later one, list the earliest buyers.

A boosted-tree classifier gives each scored user a probability of buying; a ridge regressor
on all features plus the predicted flag gives the days until the first purchase. The list
keeps the k users with the earliest predicted day (ties by probability, then user_id),
selected by a per-partition top-k rather than a full sort.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import DateRange, add_months, offset_to_date, truncated_offset
from shopcast.ml.boosting import BoostedTrees
from shopcast.ml.linear import LinearFit
from shopcast.ml.models import buy_probability, days_to_purchase, fit_boosted_classifier, fit_ridge
from shopcast.operators.joins import drop_unlabelled
from shopcast.operators.labels import purchase_truth
from shopcast.operators.metrics import forecast_evaluation
from shopcast.operators.ranking import top_k
from shopcast.periods import FORECAST_LENGTH
from shopcast.plans.snapshot import CLASSIFIER_FEATURES, cutoff_ranges, feature_columns
from shopcast.runtime import materialize
from shopcast.sources.tables import ShopData

DAY_TARGET = "day_offset"


@dataclass(frozen=True)
class ForecastModels:
    classifier: BoostedTrees
    regressor: LinearFit


def training_rows(snapshot: DataFrame) -> DataFrame:
    """A labelled snapshot without its orphan-order row."""
    return snapshot.where(F.col("user_id").isNotNull())


def training_set(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Join a stored feature table to its label table and keep the labelled rows, for
    snapshots that were written as two tables."""
    return drop_unlabelled(features.join(labels, "user_id", "left"), "bought").where(F.col("user_id").isNotNull())


def regressor_features() -> list[str]:
    return [*feature_columns(), "bought"]


def fit_forecast_models(snapshot: DataFrame, label_range: DateRange, **classifier_params) -> ForecastModels:
    """Fit the buyer classifier and the days-to-purchase regressor on a labelled snapshot."""
    rows = training_rows(snapshot)
    classifier = fit_boosted_classifier(rows, CLASSIFIER_FEATURES, "bought", **classifier_params)
    regressor = fit_ridge(days_to_purchase(rows, label_range, DAY_TARGET), regressor_features(), DAY_TARGET)
    return ForecastModels(classifier, regressor)


def score_buyers(classifier: BoostedTrees, snapshot: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """user_id (plus `keep` columns), prob and the predicted bought flag."""
    return buy_probability(classifier, snapshot, CLASSIFIER_FEATURES, keep or ["user_id"])


def predict_days(models: ForecastModels, snapshot: DataFrame, forecast_start: dt.date) -> DataFrame:
    """Per scored user: prob, predicted bought, raw day prediction, whole day and date.

    The regressor reads the features and the predicted buyer flag; its raw prediction is
    made a whole day by truncating toward zero and taking the absolute value (30 if missing).
    """
    scored = score_buyers(models.classifier, snapshot, ["user_id", *feature_columns()])
    day = truncated_offset("day_raw")
    return scored.select(
        "user_id",
        "prob",
        "bought",
        models.regressor.prediction().alias("day_raw"),
    ).select("*", day.alias("day"), offset_to_date(day, forecast_start).alias("pred_date"))


def earliest_buyers(predictions: DataFrame, k: int = FORECAST_LENGTH) -> DataFrame:
    """(rank, user_id, pred_date): the k earliest predicted buyers, ties by probability
    descending and then user_id."""
    order = [F.col("day").asc(), F.col("prob").desc(), F.col("user_id").asc()]
    return top_k(predictions.select("user_id", "day", "prob", "pred_date"), order, k).select(
        "rank", "user_id", "pred_date"
    )


def purchase_forecast(
    train_snapshot: DataFrame,
    score_snapshot: DataFrame,
    label_range: DateRange,
    forecast_start: dt.date,
    k: int = FORECAST_LENGTH,
) -> tuple[DataFrame, ForecastModels]:
    """The forecast list and the fitted models."""
    models = fit_forecast_models(train_snapshot, label_range)
    return earliest_buyers(predict_days(models, training_rows(score_snapshot), forecast_start), k), models


def _one_backtest(series: DataFrame, data: ShopData, cutoff: dt.date, k: int) -> DataFrame:
    _, label_range = cutoff_ranges(cutoff)
    next_cutoff = add_months(cutoff, 1)
    train = series.where(F.col("cutoff") == F.lit(cutoff)).drop("cutoff")
    score = series.where(F.col("cutoff") == F.lit(next_cutoff)).drop("cutoff")
    forecast, _ = purchase_forecast(train, score, label_range, next_cutoff, k)
    forecast = materialize(forecast)
    truth = purchase_truth(data.users, data.orders, DateRange(next_cutoff, add_months(next_cutoff, 1)))
    listed = forecast.select(F.lit(cutoff).alias("cutoff"), "rank", "user_id", "pred_date")
    scores = forecast_evaluation(listed, truth, list_key="cutoff")
    rows = forecast.agg(F.count(F.lit(1)).alias("list_rows")).select(F.lit(cutoff).alias("cutoff"), "list_rows")
    return rows.join(scores, "cutoff", "left").select("cutoff", "list_rows", "user_score", "date_score", "score")


def backtest(series: DataFrame, data: ShopData, cutoffs: list[dt.date], k: int = FORECAST_LENGTH) -> DataFrame:
    """One row per cutoff c: train at c, forecast the month after c + 1 month from the
    snapshot at c + 1 month, and score the list against that month's buyers.

    The cutoffs are independent, so their model fits run as concurrent Spark jobs; each
    one-row result is checkpointed as soon as it is computed.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(cutoffs))) as pool:
        parts = list(pool.map(lambda c: materialize(_one_backtest(series, data, c, k)), cutoffs))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
