"""Snapshots for many cutoffs in one pass over each feed.

Each input row is tagged with every cutoff whose ranges contain its day (a generator over
a short literal array, evaluated inside the scan's stage), and every aggregate groups by
(cutoff, user_id) with window bounds taken relative to the row's cutoff. So each feed is
read once and shuffled once however many cutoffs there are, instead of once per cutoff.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import TRAILING_DAYS, DateRange, add_months, span
from shopcast.operators.features import SCORE_LEVELS, WINDOW_ACTION_TYPES, action_window_columns
from shopcast.operators.labels import profile_ids
from shopcast.plans.snapshot import LABEL_COLUMNS, feature_columns
from shopcast.runtime import dealt_by
from shopcast.sources.tables import ShopData


@dataclass(frozen=True)
class Cutoff:
    """One snapshot: features over [feature_start, cutoff] and labels over [cutoff, label_end]."""

    cutoff: dt.date
    feature_start: dt.date
    label_end: dt.date

    @classmethod
    def monthly(cls, cutoff: dt.date, feature_months: int = 9) -> Cutoff:
        return cls(cutoff, add_months(cutoff, -feature_months), add_months(cutoff, 1))

    def features(self, closed: str) -> DateRange:
        return DateRange(self.feature_start, self.cutoff, closed)

    def labels(self, closed: str) -> DateRange:
        return DateRange(self.cutoff, self.label_end, closed)


def _tag(df: DataFrame, day: Column, cutoffs: list[Cutoff], ranges: list[DateRange]) -> DataFrame:
    """Rows once per cutoff whose range contains `day`, with columns cutoff and feature_start.

    Each row yields one candidate per cutoff (NULL where the range misses the day) and the
    NULLs are dropped right away; plain conditionals keep this inside generated code.
    """
    entries = F.array(
        *[
            F.when(r.contains(day), F.struct(F.lit(c.cutoff).alias("cutoff"), F.lit(c.feature_start).alias("feature_start")))
            for c, r in zip(cutoffs, ranges)
        ]
    )
    tagged = df.where(span(ranges).contains(day)).select("*", F.explode(entries).alias("_tag")).where(F.col("_tag").isNotNull())
    return tagged.select("*", F.col("_tag.cutoff").alias("cutoff"), F.col("_tag.feature_start").alias("feature_start")).drop("_tag")


def series_actions(actions: DataFrame, cutoffs: list[Cutoff], closed: str, days: tuple[int, ...] = TRAILING_DAYS) -> DataFrame:
    """(cutoff, user_id, action_<t>_<w>...): window totals for every cutoff."""
    reach = [
        DateRange(min(c.feature_start, c.cutoff - dt.timedelta(days=max(days, default=0))), c.cutoff, closed) for c in cutoffs
    ]
    rows = actions.where(F.col("a_type").isin(*WINDOW_ACTION_TYPES) & F.col("a_num").isNotNull())
    rows = dealt_by(rows.where(span(reach).contains("a_date")).select("user_id", "a_date", "a_type", "a_num"), "user_id")
    tagged = _tag(rows, F.col("a_date"), cutoffs, reach)
    # Days from each action to its cutoff, computed once; windows become integer bounds.
    tagged = tagged.select(
        "cutoff",
        "user_id",
        "a_type",
        "a_num",
        F.datediff(F.col("cutoff"), F.col("a_date")).alias("_before"),
        F.datediff(F.col("cutoff"), F.col("feature_start")).alias("_reach"),
    )
    before = F.col("_before")
    lowest = 0 if closed == "both" else 1

    def window(w: int) -> Column:
        upper = F.col("_reach") if w == 0 else F.lit(w)
        return (before >= lowest) & (before <= upper)

    sums = {
        f"action_{t}_{w}": F.sum(F.when(window(w) & (F.col("a_type") == t), F.col("a_num"))).cast("bigint")
        for t in WINDOW_ACTION_TYPES
        for w in (*days, 0)
    }
    names = action_window_columns(days)
    grouped = tagged.groupBy("cutoff", "user_id").agg(*[sums[n].alias(n) for n in names])
    return grouped.where(F.coalesce(*[F.col(n) for n in names]).isNotNull())


def series_comments(comments: DataFrame, cutoffs: list[Cutoff], closed: str) -> DataFrame:
    """(cutoff, user_id, score_level_1..3) for every cutoff, counted by calendar date."""
    day = F.to_date("comment_create_tm")
    rows = comments.where(F.col("score_level") > 0).select("user_id", day.alias("day"), "score_level")
    tagged = _tag(rows, F.col("day"), cutoffs, [c.features(closed) for c in cutoffs])
    return tagged.groupBy("cutoff", "user_id").agg(
        *[F.sum(F.when(F.col("score_level") == k, F.lit(1))).cast("bigint").alias(f"score_level_{k}") for k in SCORE_LEVELS]
    )


def series_orders(orders: DataFrame, cutoffs: list[Cutoff], closed: str) -> DataFrame:
    """(cutoff, user_id, o_sku_sum, o_area, max_count) for every cutoff."""
    tagged = _tag(orders.select("user_id", "o_date", "o_area", "o_sku_num"), F.col("o_date"), cutoffs, [c.features(closed) for c in cutoffs])
    counts = tagged.groupBy("cutoff", "user_id", "o_area").agg(
        F.count("o_area").alias("n"), F.sum("o_sku_num").alias("units")
    )
    shifted_area = F.coalesce(F.col("o_area").cast("long") - F.lit(-(2**31)), F.lit(0))
    key = (-F.col("n")) * F.lit(2**32) + shifted_area
    return counts.groupBy("cutoff", "user_id").agg(
        F.sum("units").cast("bigint").alias("o_sku_sum"),
        F.min_by("o_area", key).alias("o_area"),
        F.max("n").cast("bigint").alias("max_count"),
    )


def series_labels(users: DataFrame, orders: DataFrame, cutoffs: list[Cutoff], closed: str) -> DataFrame:
    """(cutoff, user_id, earliest_date, bought) for every profile user and cutoff."""
    tagged = _tag(orders.select("user_id", "o_date"), F.col("o_date"), cutoffs, [c.labels(closed) for c in cutoffs])
    firsts = tagged.groupBy("cutoff", "user_id").agg(F.min("o_date").alias("earliest_date"))
    every = profile_ids(users).select("user_id", F.explode(F.array(*[F.lit(c.cutoff) for c in cutoffs])).alias("cutoff"))
    # The joins that follow keep these partitions, so their memory doesn't grow with the profiles.
    labelled = dealt_by(every, "cutoff", "user_id").join(firsts, ["cutoff", "user_id"], "left")
    return labelled.select("cutoff", "user_id", "earliest_date", F.col("earliest_date").isNotNull().cast("int").alias("bought"))


def snapshot_series_one_pass(
    data: ShopData, cutoffs: list[Cutoff], closed: str = "both", days: tuple[int, ...] = TRAILING_DAYS
) -> DataFrame:
    """Labelled snapshots for every cutoff, without orphan rows: cutoff, user_id, labels,
    then the features in name order."""
    base = series_labels(data.users, data.orders, cutoffs, closed)
    keys = ["cutoff", "user_id"]
    joined = (
        base.join(series_comments(data.comments, cutoffs, closed), keys, "left")
        .join(series_orders(data.orders, cutoffs, closed), keys, "left")
        .join(series_actions(data.actions, cutoffs, closed, days), keys, "left")
    )
    return joined.select("cutoff", *LABEL_COLUMNS, *feature_columns(days))


def paired_snapshots(data: ShopData, train: Cutoff, score: Cutoff, closed: str = "both") -> tuple[DataFrame, DataFrame]:
    """A labelled training snapshot and a later scoring snapshot (features only) from one
    pass over each feed; both hold one row per profile user."""
    both = snapshot_series_one_pass(data, [train, score], closed)
    training = both.where(F.col("cutoff") == F.lit(train.cutoff)).drop("cutoff")
    scoring = both.where(F.col("cutoff") == F.lit(score.cutoff)).select("user_id", *feature_columns())
    return training, scoring


def monthly_buy_rate(data: ShopData, cutoffs: list[Cutoff], closed: str = "both") -> DataFrame:
    """Per cutoff: profile users, how many ordered in the following label range, and the rate."""
    labels = series_labels(data.users, data.orders, cutoffs, closed)
    return labels.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("bought").cast("bigint").alias("buyers"),
        (F.sum("bought") / F.count(F.lit(1))).alias("buy_rate"),
    )
