"""Single-operator jobs: extracts, per-user features and purchase labels on the standard dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.functions.dates import DateRange
from shopcast.operators import features as feat
from shopcast.operators import filters, labels
from shopcast.periods import FEBRUARY, FORECAST_MONTH, TRAIN_FEATURES, TRAIN_LABELS
from shopcast.sources.tables import read_table

# The 30-day window ending on the training cutoff, both ends included (31 dates).
LAST_30_DAYS = DateRange("2017-03-02", "2017-04-01")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_order")


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_action")


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_comment_score")


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_basic_info")


def date_range_closed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of the training feature range, both end days included."""
    return filters.rows_in_range(_orders(spark, data_dir), "o_date", TRAIN_FEATURES)


def date_range_half_open_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions of February 2017, end day excluded."""
    return filters.rows_in_range(_actions(spark, data_dir), "a_date", FEBRUARY)


def positive_score_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment rows with a real score."""
    return filters.positive_scores(_comments(spark, data_dir))


def comment_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per February 2017 comment with a 0/1 column per score level."""
    return filters.comment_indicators(_comments(spark, data_dir), FEBRUARY)


def user_profile_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age bucket, sex and level indicators per profile."""
    return feat.user_profile_features(_users(spark, data_dir))


def order_quantity_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per user over the training feature range."""
    return feat.order_quantity_sum(_orders(spark, data_dir), TRAIN_FEATURES)


def action_window_sums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browse and follow totals of the 30-day window ending on the training cutoff."""
    return feat.action_window_sums(_actions(spark, data_dir), LAST_30_DAYS, 30)


def action_multi_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browse and follow totals over the eight trailing windows of the training cutoff."""
    return feat.action_multi_window(_actions(spark, data_dir), TRAIN_FEATURES)


def action_type_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled per-type action table for February 2017."""
    return feat.action_type_pivot(_actions(spark, data_dir), FEBRUARY)


def comment_score_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good, medium and bad comment counts per user over the training feature range."""
    return feat.comment_score_counts(_comments(spark, data_dir), TRAIN_FEATURES)


def top_area_with_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent delivery area per user in the training feature range, with its count."""
    return feat.top_area_with_count(_orders(spark, data_dir), TRAIN_FEATURES)


def top_area_row_number_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent delivery area per user in the training feature range, picked by a
    ranking window over per-area counts."""
    return feat.top_area_row_number(_orders(spark, data_dir), TRAIN_FEATURES)


def top_area_all_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent delivery area per user over all orders."""
    return feat.top_area_all_time(_orders(spark, data_dir))


def max_count_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, area) pairs at the user's highest order count, ties kept."""
    return feat.max_count_per_user(_orders(spark, data_dir), TRAIN_FEATURES)


def first_seen_quantity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """February 2017 quantities credited to their first date, totalled per user and date."""
    return feat.first_seen_quantity(_orders(spark, data_dir), FEBRUARY)


def purchase_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-month purchase flag and first day per profile user, plus the orphan-order row."""
    return labels.purchase_label(_users(spark, data_dir), _orders(spark, data_dir), TRAIN_LABELS, "keep")


def purchase_label_drop_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-month purchase labels for profile users only."""
    return labels.purchase_label(_users(spark, data_dir), _orders(spark, data_dir), TRAIN_LABELS, "drop")


def purchase_truth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile users who bought in the forecast month, with their first purchase day."""
    return labels.purchase_truth(_users(spark, data_dir), _orders(spark, data_dir), FORECAST_MONTH)


def purchase_day_offset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from the label month's start to each profile user's first purchase, 30 if none."""
    return labels.purchase_day_offset(_users(spark, data_dir), _orders(spark, data_dir), TRAIN_LABELS)


def order_day_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """February 2017 label days per profile user with their day offsets."""
    return labels.order_day_labels(_users(spark, data_dir), _orders(spark, data_dir), FEBRUARY)
