"""Model jobs: buyer classifiers, days-to-purchase regressors and the purchase forecast.

Snapshots are written as Parquet tables in the shared folder before fitting, so the many
passes a model makes read stored rows instead of recomputing the joins, and a lost executor
does not replay the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.functions.dates import add_months, as_date
from shopcast.ml.calibration import fit_calibration, squared_errors, with_calibrated
from shopcast.ml.models import (
    buy_probability,
    days_to_purchase,
    feature_importances,
    fit_boosted_classifier,
    fit_lasso,
    fit_logistic,
    fit_ridge,
    load_model,
    save_model,
)
from shopcast.operators.labels import purchase_truth
from shopcast.operators.metrics import buyers_by_tenth
from shopcast.operators.ranking import numbered
from shopcast.periods import FORECAST_MONTH, SCORE_FEATURES, TRAIN_FEATURES, TRAIN_LABELS
from shopcast.plans.forecast import (
    DAY_TARGET,
    backtest,
    fit_forecast_models,
    predict_days,
    purchase_forecast,
    regressor_features,
    score_buyers,
    training_rows,
)
from shopcast.plans.series import Cutoff, snapshot_series_one_pass
from shopcast.plans.snapshot import CLASSIFIER_FEATURES, feature_columns, month_starts, training_snapshot
from shopcast.runtime import fresh_path, materialize, shared_path, stored_copy
from shopcast.sources.sinks import write_csv, write_parquet
from shopcast.sources.tables import ShopData


# The training snapshot (cutoff 2017-04-01) and the scoring snapshot a month later.
TRAIN_CUTOFF = Cutoff(TRAIN_FEATURES.end, TRAIN_FEATURES.start, TRAIN_LABELS.end)
SCORE_CUTOFF = Cutoff(SCORE_FEATURES.end, SCORE_FEATURES.start, FORECAST_MONTH.end)
# The month before the training snapshot's labels, on which probabilities are calibrated.
CALIBRATION_CUTOFF = Cutoff.monthly(add_months(TRAIN_FEATURES.end, -1))


def _snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training rows (profile users, labelled) and scoring rows, computed in one pass over
    each feed and stored together."""
    data = ShopData.from_folder(spark, data_dir)
    both = stored_copy(snapshot_series_one_pass(data, [TRAIN_CUTOFF, SCORE_CUTOFF]), "paired_snapshots")
    train = both.where(F.col("cutoff") == F.lit(TRAIN_CUTOFF.cutoff)).drop("cutoff")
    score = both.where(F.col("cutoff") == F.lit(SCORE_CUTOFF.cutoff)).select("user_id", *feature_columns())
    return train, score


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    data = ShopData.from_folder(spark, data_dir)
    return stored_copy(training_rows(training_snapshot(data, TRAIN_FEATURES, TRAIN_LABELS)), "training_rows")


def boosted_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted-tree buyer classifier, store it, and return each training user's
    fitted probability."""
    train = _training(spark, data_dir)
    model = fit_boosted_classifier(train, CLASSIFIER_FEATURES)
    save_model(model, shared_path(spark, "models", "boosted_classifier"))
    return buy_probability(model, train, CLASSIFIER_FEATURES, ["user_id", "bought"], flag=None)


def boosted_feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each of the eight classifier features contributes to the boosted trees'
    splits when fitted on the training snapshot."""
    model = fit_boosted_classifier(_training(spark, data_dir), CLASSIFIER_FEATURES)
    return feature_importances(spark, model, CLASSIFIER_FEATURES)


def logistic_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2-penalised logistic regression of bought on the classifier
    features."""
    return fit_logistic(_training(spark, data_dir), CLASSIFIER_FEATURES).coefficient_table(spark)


def ridge_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the ridge regression of days to first purchase (penalty 1.0)."""
    train = days_to_purchase(_training(spark, data_dir), TRAIN_LABELS, DAY_TARGET)
    return fit_ridge(train, regressor_features(), DAY_TARGET).coefficient_table(spark)


def lasso_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the lasso regression of days to first purchase (penalty 0.1)."""
    train = days_to_purchase(_training(spark, data_dir), TRAIN_LABELS, DAY_TARGET)
    return fit_lasso(train, regressor_features(), DAY_TARGET).coefficient_table(spark)


def score_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring-snapshot user's probability of buying in the forecast month."""
    train, score = _snapshots(spark, data_dir)
    model = fit_boosted_classifier(train, CLASSIFIER_FEATURES)
    return score_buyers(model, score)


def predict_day_offset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted day of first purchase in the forecast month for each scoring-snapshot user."""
    train, score = _snapshots(spark, data_dir)
    models = fit_forecast_models(train, TRAIN_LABELS)
    return predict_days(models, score, FORECAST_MONTH.start).select("user_id", "bought", "day_raw", "day", "pred_date")


def rank_by_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring-snapshot user ranked by probability of buying, most likely first."""
    train, score = _snapshots(spark, data_dir)
    model = fit_boosted_classifier(train, CLASSIFIER_FEATURES)
    probs = score_buyers(model, score).select("user_id", "prob")
    return numbered(probs, [F.col("prob").desc(), F.col("user_id").asc()]).select("rank", "user_id", "prob")


def classifier_gain_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the forecast month's buyers the boosted and the logistic classifier find in
    every tenth of their rankings."""
    train, score = _snapshots(spark, data_dir)
    data = ShopData.from_folder(spark, data_dir)
    truth = stored_copy(purchase_truth(data.users, data.orders, FORECAST_MONTH), "purchase_truth")
    boosted = score_buyers(fit_boosted_classifier(train, CLASSIFIER_FEATURES), score)
    logistic = score.select("user_id", fit_logistic(train, CLASSIFIER_FEATURES).probability().alias("prob"))
    tables = [
        buyers_by_tenth(scored, truth).select(F.lit(name).alias("model"), "*")
        for name, scored in (("boosted", boosted), ("logistic", logistic))
    ]
    return tables[0].union(tables[1])


def calibrated_buy_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted classifier's probabilities for two months, calibrated on the earlier one.

    Stores the classifier, the calibration and the squared errors of both probabilities.
    """
    data = ShopData.from_folder(spark, data_dir)
    series = stored_copy(snapshot_series_one_pass(data, [CALIBRATION_CUTOFF, TRAIN_CUTOFF, SCORE_CUTOFF]), "calibration_snapshots")
    train = series.where(F.col("cutoff") == F.lit(TRAIN_CUTOFF.cutoff))
    classifier = fit_boosted_classifier(train, CLASSIFIER_FEATURES)
    others = series.where(F.col("cutoff") != F.lit(TRAIN_CUTOFF.cutoff))
    scored = buy_probability(classifier, others, CLASSIFIER_FEATURES, ["cutoff", "user_id", "bought"], flag=None)
    scored = stored_copy(scored.withColumnRenamed("prob", "raw_prob"), "raw_probabilities")
    calibration = fit_calibration(scored.where(F.col("cutoff") == F.lit(CALIBRATION_CUTOFF.cutoff)))
    calibrated = with_calibrated(calibration, scored)
    path = shared_path(spark, "models", "calibrated_classifier")
    save_model(classifier, f"{path}/classifier")
    save_model(calibration, f"{path}/calibration")
    write_parquet(squared_errors(calibrated, by="cutoff"), f"{path}/squared_errors")
    return calibrated


def classifier_save_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier, store it, reload it and score the later snapshot with the copy."""
    train, score = _snapshots(spark, data_dir)
    path = shared_path(spark, "models", "buyer_classifier")
    save_model(fit_boosted_classifier(train, CLASSIFIER_FEATURES), path)
    return score_buyers(load_model(path), score).select("user_id", "prob")


def purchase_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50,000 users predicted to buy earliest in the forecast month.

    Stores the classifier and writes the list as one header CSV (user_id, pred_date) in rank
    order under the shared folder.
    """
    train, score = _snapshots(spark, data_dir)
    forecast, models = purchase_forecast(train, score, TRAIN_LABELS, FORECAST_MONTH.start)
    forecast = materialize(forecast)
    out_dir = shared_path(spark, "purchase_forecast")
    save_model(models.classifier, f"{out_dir}/classifier")
    write_csv(forecast, f"{out_dir}/submission", single_file=True, sort_by=["rank"], columns=["user_id", "pred_date"])
    return forecast


def forecast_file_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase forecast as read back from its one-file CSV; fails if it differs from the list."""
    forecast = purchase_forecast_job(spark, data_dir).select("rank", "user_id", "pred_date")
    lines = spark.read.schema("user_id long, pred_date date").csv(
        f"{shared_path(spark, 'purchase_forecast')}/submission", header=True, enforceSchema=False
    )
    # The list is short and its file is read by one task, so the row ids are the line numbers.
    rank = (F.monotonically_increasing_id() + 1).cast("int").alias("rank")
    read = materialize(lines.coalesce(1).select(rank, "user_id", "pred_date"))
    if read.exceptAll(forecast).count() or forecast.exceptAll(read).count():
        raise RuntimeError("the forecast file differs from the forecast list")
    return read


def monthly_snapshot_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training snapshots at each month start from 2016-10-01 to 2017-05-01, stacked and
    written as Parquet partitioned by cutoff."""
    data = ShopData.from_folder(spark, data_dir)
    cutoffs = month_starts(as_date("2016-10-01"), as_date("2017-05-01"))
    path = fresh_path(spark, "monthly_snapshot_series")
    series = snapshot_series_one_pass(data, [Cutoff.monthly(c) for c in cutoffs])
    write_parquet(series, path, partition_by=["cutoff"])
    return spark.read.parquet(path).select(*series.columns)


def backtest_forecast_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each month from 2016-11-01 to 2017-05-01 with models trained a month
    earlier, and score each list against that month's buyers."""
    data = ShopData.from_folder(spark, data_dir)
    cutoffs = month_starts(as_date("2016-10-01"), as_date("2017-05-01"))
    series = snapshot_series_one_pass(data, [Cutoff.monthly(c) for c in cutoffs])
    series = stored_copy(series, "monthly_series", partition_by=("cutoff",))
    return backtest(series, data, [c for c in cutoffs if add_months(c, 1) <= cutoffs[-1]])
