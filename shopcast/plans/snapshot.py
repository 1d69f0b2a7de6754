"""Per-user snapshots: 22 behaviour features over a feature range, plus purchase labels.

A snapshot is the labels (or the profile ids) left-joined to three per-user aggregates:
comment counts, order units with the top area, and the trailing-window action totals.
Each aggregate scans its feed once with the range pushed into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import TRAILING_DAYS, DateRange, add_months
from shopcast.operators.features import (
    action_multi_window,
    action_window_columns,
    comment_score_counts,
    order_features,
)
from shopcast.operators.joins import left_join_features
from shopcast.operators.labels import profile_ids, purchase_label
from shopcast.periods import SCORE_FEATURES, TRAIN_FEATURES, TRAIN_LABELS
from shopcast.sources.tables import ShopData

LABEL_COLUMNS = ["user_id", "earliest_date", "bought"]
# The eight features the buyer classifier reads.
CLASSIFIER_FEATURES = [
    "score_level_1",
    "score_level_2",
    "score_level_3",
    "o_sku_sum",
    "action_1_0",
    "action_2_0",
    "o_area",
    "max_count",
]


def feature_columns(days: tuple[int, ...] = TRAILING_DAYS) -> list[str]:
    """The snapshot's features in name order: the action window totals, the top area and
    its count, units ordered and the three comment counts."""
    return sorted([*action_window_columns(days), "max_count", "o_area", "o_sku_sum", *[f"score_level_{k}" for k in (1, 2, 3)]])


def attach_features(
    base: DataFrame, data: ShopData, feature_range: DateRange, days: tuple[int, ...] = TRAILING_DAYS
) -> DataFrame:
    """Left-join the snapshot's per-user aggregates onto `base` (which holds user_id)."""
    aggregates = [
        comment_score_counts(data.comments, feature_range),
        order_features(data.orders, feature_range),
        action_multi_window(data.actions, feature_range, days),
    ]
    return left_join_features(base, aggregates)


def training_snapshot(
    data: ShopData,
    feature_range: DateRange = TRAIN_FEATURES,
    label_range: DateRange = TRAIN_LABELS,
    days: tuple[int, ...] = TRAILING_DAYS,
    orphans: str = "keep",
) -> DataFrame:
    """One row per profile user with labels and features.

    With orphans='keep' one more row, keyed NULL with NULL features, labels the orders of
    ids missing from the profiles. Columns: user_id, earliest_date, bought, then the
    features in name order.
    """
    base = purchase_label(data.users, data.orders, label_range, orphans)
    return attach_features(base, data, feature_range, days).select(*LABEL_COLUMNS, *feature_columns(days))


def scoring_snapshot(
    data: ShopData, feature_range: DateRange = SCORE_FEATURES, days: tuple[int, ...] = TRAILING_DAYS
) -> DataFrame:
    """Features only, one row per profile user: user_id then the features in name order."""
    base = profile_ids(data.users)
    return attach_features(base, data, feature_range, days).select("user_id", *feature_columns(days))


def cutoff_ranges(cutoff: dt.date, feature_months: int = 9, closed: str = "both") -> tuple[DateRange, DateRange]:
    """Feature range of `feature_months` months ending at the cutoff, and the following month."""
    return (
        DateRange(add_months(cutoff, -feature_months), cutoff, closed),
        DateRange(cutoff, add_months(cutoff, 1), closed),
    )


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    days, day = [], dt.date(first.year, first.month, 1)
    while day <= last:
        days.append(day)
        day = add_months(day, 1)
    return days


def snapshot_series(data: ShopData, cutoffs: list[dt.date], feature_months: int = 9) -> DataFrame:
    """Training snapshots for several cutoffs, stacked with a `cutoff` column and without
    the orphan row; each cutoff gives one row per profile user.

    This builds one snapshot plan per cutoff; `plans.series.snapshot_series_one_pass` gives
    the same rows from one pass over each feed and is what the jobs use.
    """
    parts = []
    for cutoff in cutoffs:
        feature_range, label_range = cutoff_ranges(cutoff, feature_months)
        snap = training_snapshot(data, feature_range, label_range, orphans="drop")
        parts.append(snap.select(F.lit(cutoff).alias("cutoff"), *snap.columns))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def split_snapshot(snapshot: DataFrame, days: tuple[int, ...] = TRAILING_DAYS) -> tuple[DataFrame, DataFrame]:
    """The feature table (user_id, features by name) and the label table of a snapshot."""
    return (
        snapshot.select("user_id", *feature_columns(days)),
        snapshot.select(*LABEL_COLUMNS),
    )


def snapshot_table_names(feature_range: DateRange, label_range: DateRange) -> tuple[str, str]:
    return f"feat_{feature_range.label}", f"label_{label_range.label}"


def zero_filled(df: DataFrame, columns: list[str]) -> DataFrame:
    """Read NULL features as 0, as the models need."""
    return df.fillna(0, subset=columns)
