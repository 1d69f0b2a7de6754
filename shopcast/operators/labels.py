"""Purchase labels: who bought in a period, and when first.

Orders are reduced to one earliest date per user before any join, so every join below sees
at most one row per user on each side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import DateRange, day_offset


def first_order_dates(orders: DataFrame, period: DateRange, name: str = "earliest_date") -> DataFrame:
    """(user_id, <name>): each ordering user's earliest o_date in `period`."""
    return orders.where(period.contains("o_date")).groupBy("user_id").agg(F.min("o_date").alias(name))


def profile_ids(users: DataFrame) -> DataFrame:
    return users.select("user_id").where(F.col("user_id").isNotNull())


def purchase_label(users: DataFrame, orders: DataFrame, period: DateRange, orphans: str = "keep") -> DataFrame:
    """(user_id, earliest_date, bought) for every profile user.

    orphans='keep' adds one row with a NULL user_id for orders by ids missing from the
    profiles, dated at their earliest order and marked bought; orphans='drop' ignores them.
    """
    if orphans not in ("keep", "drop"):
        raise ValueError(f"orphans must be 'keep' or 'drop', not {orphans!r}")
    firsts = first_order_dates(orders, period)
    profiles = profile_ids(users)
    if orphans == "drop":
        labelled = profiles.join(firsts, "user_id", "left")
    else:
        # Each profile row is a group of its own. The orphan ids, however many, fold into the
        # one group without a profile, most of them before the shuffle.
        numbered = profiles.withColumn("_profile", F.monotonically_increasing_id())
        known_id = F.when(F.col("_profile").isNotNull(), F.col("user_id")).alias("user_id")
        labelled = (
            numbered.join(firsts, "user_id", "full")
            .groupBy(known_id, "_profile")
            .agg(F.min("earliest_date").alias("earliest_date"))
        )
    return labelled.select(
        "user_id", "earliest_date", F.col("earliest_date").isNotNull().cast("int").alias("bought")
    )


def purchase_truth(users: DataFrame, orders: DataFrame, period: DateRange) -> DataFrame:
    """(user_id, true_date): profile users who ordered in `period`, with their first day."""
    return first_order_dates(orders, period, "true_date").join(profile_ids(users), "user_id", "left_semi")


def purchase_day_offset(users: DataFrame, orders: DataFrame, period: DateRange) -> DataFrame:
    """(user_id, day_offset): days from the period's start to the first purchase, 30 if none."""
    labels = purchase_label(users, orders, period, orphans="drop")
    return labels.select("user_id", day_offset("earliest_date", period.start).alias("day_offset"))


def order_day_labels(users: DataFrame, orders: DataFrame, period: DateRange) -> DataFrame:
    """Label days per profile user: the days in `period` on which a quantity the user had not
    ordered before in the period first appeared.

    (user_id, o_date, label, day_offset); a user with no label day keeps one row of NULLs.
    """
    days = (
        orders.where(period.contains("o_date") & F.col("o_sku_num").isNotNull())
        .groupBy("user_id", "o_sku_num")
        .agg(F.min("o_date").alias("o_date"))
        .select("user_id", "o_date")
        .distinct()
    )
    start: dt.date = period.start
    return profile_ids(users).join(days, "user_id", "left").select(
        "user_id",
        "o_date",
        F.when(F.col("o_date").isNotNull(), F.lit(1)).cast("int").alias("label"),
        day_offset("o_date", start, missing=None).alias("day_offset"),
    )
