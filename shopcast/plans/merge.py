"""Wide per-user training tables that combine profile indicators with behaviour features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import DateRange
from shopcast.operators.features import (
    action_type_pivot,
    first_seen_quantity,
    top_area_all_time,
    user_profile_features,
)
from shopcast.operators.filters import COMMENT_LEVELS, comment_indicators
from shopcast.operators.joins import left_join_features
from shopcast.functions.encoding import value_suffix
from shopcast.plans.snapshot import training_snapshot, zero_filled
from shopcast.sources.tables import ShopData


def profile_snapshot_features(data: ShopData, feature_range: DateRange, label_range: DateRange) -> DataFrame:
    """One row per profile user: the snapshot's labels and features, then the profile
    indicators. Ids missing from the profiles get no row."""
    snapshot = training_snapshot(data, feature_range, label_range, orphans="drop")
    return snapshot.join(user_profile_features(data.users), "user_id", "inner")


def profile_feature_merge(data: ShopData, period: DateRange) -> DataFrame:
    """One zero-filled row per profile user from five sources.

    Profile indicators; per-type action totals in `period`; the all-time top delivery area;
    the comments of `period` as counts per score level; and the quantities first seen in
    `period`, as their total, the number of days they fell on and the first such day. The
    per-comment and per-day sources are reduced to one row per user before joining, so a
    user's rows never multiply. Missing numbers become 0; a missing day stays NULL.
    """
    comment_counts = (
        comment_indicators(data.comments, period)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("comments"),
            *[
                F.sum(f"score_level_{value_suffix(k)}").cast("bigint").alias(f"score_level_{value_suffix(k)}")
                for k in COMMENT_LEVELS
            ],
        )
    )
    first_seen = (
        first_seen_quantity(data.orders, period)
        .groupBy("user_id")
        .agg(
            F.sum("o_sku_num").cast("bigint").alias("first_seen_units"),
            F.count(F.lit(1)).alias("first_seen_days"),
            F.min("o_date").alias("first_order_date"),
        )
    )
    merged = left_join_features(
        user_profile_features(data.users),
        [action_type_pivot(data.actions, period), top_area_all_time(data.orders), comment_counts, first_seen],
    )
    numeric = [c for c, t in merged.dtypes if c != "user_id" and t in ("int", "bigint", "double")]
    return zero_filled(merged, numeric)
