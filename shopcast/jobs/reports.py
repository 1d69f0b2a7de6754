"""Descriptive reports on the feeds and snapshots, and approximate counts from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.functions.dates import as_date
from shopcast.operators import journeys, reports, sketches
from shopcast.plans.series import Cutoff, monthly_buy_rate, snapshot_series_one_pass
from shopcast.periods import SCORE_FEATURES, SHOP_HISTORY, TRAIN_FEATURES, TRAIN_LABELS
from shopcast.plans.snapshot import feature_columns, month_starts, training_snapshot
from shopcast.sources.tables import ShopData, read_table


def buy_rate_by_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-month buy rate by age bucket, sex and membership level."""
    return reports.buy_rate_by_profile(
        read_table(spark, data_dir, "user_basic_info"), read_table(spark, data_dir, "user_order"), TRAIN_LABELS
    )


def buyer_feature_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature coverage and means of label-month buyers against non-buyers."""
    data = ShopData.from_folder(spark, data_dir)
    snapshot = training_snapshot(data, TRAIN_FEATURES, TRAIN_LABELS, orphans="drop")
    return reports.buyer_feature_summary(snapshot, feature_columns())


def snapshot_feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature coverage and means of the training snapshot against the scoring snapshot."""
    data = ShopData.from_folder(spark, data_dir)
    train = Cutoff(TRAIN_FEATURES.end, TRAIN_FEATURES.start, TRAIN_LABELS.end)
    score = Cutoff(SCORE_FEATURES.end, SCORE_FEATURES.start, SCORE_FEATURES.end)
    stacked = snapshot_series_one_pass(data, [train, score])
    return reports.stacked_feature_drift(stacked, "cutoff", train.cutoff, score.cutoff, feature_columns())


def area_monthly_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly order volume per delivery area."""
    return reports.area_monthly_units(read_table(spark, data_dir, "user_order"))


def daily_action_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily action volume per action type."""
    return reports.daily_action_totals(read_table(spark, data_dir, "user_action"))


def user_activity_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day: browse and follow units, order lines and units."""
    return reports.user_activity_daily(read_table(spark, data_dir, "user_action"), read_table(spark, data_dir, "user_order"))


def hot_user_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts making at least one percent of all action rows."""
    return reports.hot_user_report(read_table(spark, data_dir, "user_action"), read_table(spark, data_dir, "user_basic_info"))


def approx_heavy_hitter_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts estimated to make at least one percent of all action rows."""
    return sketches.approx_heavy_hitter_users(read_table(spark, data_dir, "user_action"))


def approx_active_users_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct acting users per day."""
    return sketches.approx_active_users_per_day(read_table(spark, data_dir, "user_action"))


def approx_order_quantity_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-user units in the feature range."""
    return sketches.approx_order_quantity_quantiles(read_table(spark, data_dir, "user_order"), TRAIN_FEATURES)


def approx_distinct_skus_per_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products ordered into each delivery area."""
    return sketches.approx_distinct_skus_per_area(read_table(spark, data_dir, "user_order"))


def monthly_buy_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of profile users ordering in the month after each month start from 2016-05-01
    to 2017-05-01 (both ends of each month included): how the label rate drifts."""
    cutoffs = [Cutoff.monthly(c) for c in month_starts(as_date("2016-05-01"), as_date("2017-05-01"))]
    return monthly_buy_rate(ShopData.from_folder(spark, data_dir), cutoffs)


def buyer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new buyers that order again in each later month."""
    return reports.buyer_retention(read_table(spark, data_dir, "user_order"), SHOP_HISTORY)


def order_volume_subtotals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order volume by month, delivery area and membership level, with every subtotal."""
    return reports.order_volume_subtotals(
        read_table(spark, data_dir, "user_order"), read_table(spark, data_dir, "user_basic_info")
    )


def shopping_spells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's spells of activity without a gap of two weeks, and the orders in them."""
    return journeys.shopping_spells(read_table(spark, data_dir, "user_action"), read_table(spark, data_dir, "user_order"))
