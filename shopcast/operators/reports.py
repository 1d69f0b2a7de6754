"""Descriptive reports over the feeds and over snapshots."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.dates import DateRange
from shopcast.functions.encoding import age_bucket


def buy_rate_by_profile(users: DataFrame, orders: DataFrame, period: DateRange) -> DataFrame:
    """Share of profile users who ordered in `period`, by (age_bucket, sex, user_lv_cd).

    NULL sex or level forms its own group; orders by unknown ids are ignored.
    """
    buyers = orders.where(period.contains("o_date")).groupBy("user_id").agg(F.lit(1).alias("_bought"))
    profiles = users.select("user_id", age_bucket("age").alias("age_bucket"), "sex", "user_lv_cd")
    return (
        profiles.join(buyers, "user_id", "left")
        .groupBy("age_bucket", "sex", "user_lv_cd")
        .agg(F.count(F.lit(1)).alias("users"), F.count("_bought").alias("buyers"))
        .select("*", (F.col("buyers") / F.col("users")).alias("buy_rate"))
    )


def feature_coverage(snapshot: DataFrame, features: list[str], by: list[str]) -> DataFrame:
    """Per group and feature: rows, non-null values and the mean of the non-null values.

    All features are aggregated in one pass; only the row of each group is turned into one per feature.
    """
    measures = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(F.col(name).cast("bigint")).alias("non_null"),
            F.avg(F.col(name).cast("bigint")).alias("mean"),
        )
        for name in features
    ]
    groups = snapshot.groupBy(*by).agg(F.count(F.lit(1)).alias("users"), F.array(*measures).alias("measures"))
    return groups.select(*by, "users", F.inline("measures"))


def buyer_feature_summary(snapshot: DataFrame, features: list[str]) -> DataFrame:
    """Coverage and mean of each feature for buyers and non-buyers of a labelled snapshot."""
    rows = snapshot.where(F.col("user_id").isNotNull())
    return feature_coverage(rows, features, ["bought"]).select("bought", "feature", "users", "non_null", "mean")


def stacked_feature_drift(stacked: DataFrame, key: str, train_key, score_key, features: list[str]) -> DataFrame:
    """Feature drift between two snapshots stacked in one table and told apart by `key`.

    One coverage aggregate over both snapshots, then the two rows per feature are laid side
    by side.
    """
    stats = feature_coverage(stacked, features, [key])

    def pick(column: str, value) -> Column:
        return F.max(F.when(F.col(key) == F.lit(value), F.col(column)))

    return (
        stats.groupBy("feature")
        .agg(
            pick("non_null", train_key).alias("train_non_null"),
            pick("mean", train_key).alias("train_mean"),
            pick("non_null", score_key).alias("score_non_null"),
            pick("mean", score_key).alias("score_mean"),
        )
        .select("*", (F.col("score_mean") - F.col("train_mean")).alias("mean_shift"))
    )


def snapshot_feature_drift(train: DataFrame, score: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: coverage and mean in a labelled training snapshot (orphan row excluded)
    and in a scoring snapshot, and the shift of the mean."""
    stacked = (
        train.where(F.col("user_id").isNotNull())
        .select(F.lit(0).alias("_snapshot"), *features)
        .unionByName(score.select(F.lit(1).alias("_snapshot"), *features))
    )
    return stacked_feature_drift(stacked, "_snapshot", 0, 1, features)


def area_monthly_units(orders: DataFrame) -> DataFrame:
    """Per (o_area, month): order lines, units, distinct orders and distinct buyers."""
    return (
        orders.where(F.col("o_date").isNotNull())
        .groupBy("o_area", F.trunc("o_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.sum("o_sku_num").cast("bigint").alias("units"),
            F.count_distinct("o_id").alias("orders"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )


def order_volume_subtotals(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Order lines, units, distinct orders and buyers by month, area and level, with all subtotals.

    all_months, all_areas and all_levels tell a subtotal from a value that is NULL: undated
    orders are left out, but orders without an area or by unknown users form groups of their own.
    Lines are first added up per order and buyer, so that only these are counted in each subtotal.
    """
    keys = {"month": "all_months", "o_area": "all_areas", "user_lv_cd": "all_levels"}
    per_order = (
        orders.where(F.col("o_date").isNotNull())
        .groupBy("user_id", "o_id", "o_area", F.trunc("o_date", "month").alias("month"))
        .agg(F.count("*").alias("order_lines"), F.sum("o_sku_num").alias("units"))
        .join(users.select("user_id", "user_lv_cd"), "user_id", "left")
    )
    return (
        per_order.cube(*keys)
        .agg(
            *[(F.grouping(key) == 1).alias(flag) for key, flag in keys.items()],
            F.sum("order_lines").alias("order_lines"),
            F.sum("units").alias("units"),
            F.count_distinct("o_id").alias("orders"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )


def daily_action_totals(actions: DataFrame) -> DataFrame:
    """Per (a_date, a_type): action rows, units and distinct users."""
    return (
        actions.where(F.col("a_date").isNotNull())
        .groupBy("a_date", "a_type")
        .agg(
            F.count(F.lit(1)).alias("action_rows"),
            F.sum("a_num").cast("bigint").alias("units"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def daily_activity_rows(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Actions and orders in one shape: (user_id, day, a1, a2, line, qty), NULL days dropped."""
    null_int = F.lit(None).cast("int")
    acts = actions.where(F.col("a_date").isNotNull()).select(
        "user_id",
        F.col("a_date").alias("day"),
        F.when(F.col("a_type") == 1, F.col("a_num")).alias("a1"),
        F.when(F.col("a_type") == 2, F.col("a_num")).alias("a2"),
        F.lit(0).alias("line"),
        null_int.alias("qty"),
    )
    ords = orders.where(F.col("o_date").isNotNull()).select(
        "user_id",
        F.col("o_date").alias("day"),
        null_int.alias("a1"),
        null_int.alias("a2"),
        F.lit(1).alias("line"),
        F.col("o_sku_num").alias("qty"),
    )
    return acts.unionByName(ords)


def user_activity_daily(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (user_id, day): browse and follow units, order lines and ordered units.

    Both feeds are unioned and aggregated once, so there is a single shuffle and no join.
    """
    return (
        daily_activity_rows(actions, orders)
        .groupBy("user_id", "day")
        .agg(
            F.sum("a1").cast("bigint").alias("action_1"),
            F.sum("a2").cast("bigint").alias("action_2"),
            F.sum("line").cast("bigint").alias("order_lines"),
            F.sum("qty").cast("bigint").alias("o_sku_sum"),
        )
    )


def hot_user_report(actions: DataFrame, users: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts making at least `min_share` of all action rows, with their exact volume.

    The total row count enters as a scalar subquery; per-user counts are a partial
    aggregate, so the hot accounts themselves never gather in one task.
    """
    total = actions.select(F.count(F.lit(1))).scalar()
    share = Fraction(str(min_share)).limit_denominator(1_000_000)
    per_user = actions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("action_rows"),
        F.sum("a_num").cast("bigint").alias("units"),
        F.min("a_date").alias("first_date"),
        F.max("a_date").alias("last_date"),
    )
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("has_profile", F.lit(True))
    return (
        # rows / total >= numerator / denominator, compared exactly in integers
        per_user.where(F.col("action_rows") * share.denominator >= total * share.numerator)
        .join(known, "user_id", "left")
        .select(
            "user_id",
            "action_rows",
            (F.col("action_rows") / total).alias("share"),
            "units",
            "first_date",
            "last_date",
            F.coalesce(F.col("has_profile"), F.lit(False)).alias("has_profile"),
        )
    )


def buyer_retention(orders: DataFrame, dates: DateRange) -> DataFrame:
    """Of the users who first ordered in a month, the share that ordered in each later month.

    Orders are first reduced to one row per user and month, so repeats and very active accounts
    count once, and the first month comes from a window over those few rows.
    """
    months = (
        orders.where(dates.contains("o_date"))
        .select("user_id", F.trunc("o_date", "month").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .withColumn("month_no", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "month_no")
        .agg(F.count("*").alias("buyers"))
    )
    # At most one row per pair of months is left.
    users = F.max(F.when(F.col("month_no") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return months.withColumn("cohort_users", users).select(
        "cohort_month", "month_no", "cohort_users", "buyers", (F.col("buyers") / F.col("cohort_users")).alias("retention")
    )
