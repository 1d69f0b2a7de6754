"""Scoring submitted forecast lists against the forecast month's real buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.operators import metrics
from shopcast.operators.labels import purchase_truth
from shopcast.periods import FORECAST_MONTH
from shopcast.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    truth = purchase_truth(
        read_table(spark, data_dir, "user_basic_info"), read_table(spark, data_dir, "user_order"), FORECAST_MONTH
    )
    return read_table(spark, data_dir, "forecast_submission"), truth


def forecast_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-weighted hit score, date-accuracy score and their blend per submitted list."""
    return metrics.forecast_evaluation(*_inputs(spark, data_dir))


def user_rank_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-weighted share of real buyers per submitted list."""
    return metrics.user_rank_score(*_inputs(spark, data_dir))


def date_accuracy_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closeness of predicted to real first purchase days per submitted list."""
    return metrics.date_accuracy_score(*_inputs(spark, data_dir))


def forecast_date_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction naming a real buyer, with its day error and day score."""
    return metrics.forecast_date_errors(*_inputs(spark, data_dir))


def user_rank_score_by_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-weighted share of buyers that each submitted list puts at their true rank."""
    return metrics.user_rank_score_by_position(*_inputs(spark, data_dir))
