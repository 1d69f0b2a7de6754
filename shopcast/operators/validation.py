"""Data-quality checks on the raw feeds and on submitted forecast lists.

Each table's checks are one aggregate pass plus, where needed, one anti-join or one
duplicate count, and are returned as long rows (table_name, check, bad_rows).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import DateRange


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _long(table: str, wide: DataFrame) -> DataFrame:
    checks = wide.columns
    return wide.select(
        F.lit(table).alias("table_name"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("bad_rows")) for c in checks])
        ).alias("c"),
    ).select("table_name", "c.check", "c.bad_rows")


def _feed_checks(
    table: str, df: DataFrame, checks: dict[str, Column], key: str, known: DataFrame, absent_name: str
) -> DataFrame:
    """All checks of one feed from a single scan.

    The feed is grouped by all its columns (repeats collapse map-side into counts), so row
    counts, repeats and per-row checks are sums over the distinct rows, and the key lookup
    joins one row per key, however many rows a key has.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    totals = distinct_rows.agg(
        F.sum(copies).alias("rows"),
        (F.sum(copies) - F.count(F.lit(1))).alias("repeated_rows"),
        *[F.sum(F.when(cond, copies).otherwise(F.lit(0))).alias(name) for name, cond in checks.items()],
    )
    known_keys = known.where(F.col(key).isNotNull()).select(key).distinct()
    keys = distinct_rows.groupBy(key).agg(F.sum(copies).alias("_copies"))
    absent = keys.join(known_keys, key, "left_anti").agg(F.sum(copies).alias(absent_name))
    both = _long(table, totals).unionByName(_long(table, absent))
    return both.select("table_name", "check", F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"))


def raw_input_validation(
    users: DataFrame, orders: DataFrame, actions: DataFrame, comments: DataFrame
) -> DataFrame:
    """Rows failing basic checks in each feed: (table_name, check, bad_rows), 25 rows."""
    user_checks = users.agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct("user_id")).alias("repeated_user_id"),
        _count_if(F.col("age").isNull()).alias("null_age"),
        _count_if(F.col("sex").isNull()).alias("null_sex"),
        _count_if(F.col("user_lv_cd").isNull()).alias("null_user_lv_cd"),
    )
    order_checks = _feed_checks(
        "user_order",
        orders,
        {
            "null_o_date": F.col("o_date").isNull(),
            "null_o_area": F.col("o_area").isNull(),
            "negative_o_area": F.col("o_area") < 0,
            "null_o_sku_num": F.col("o_sku_num").isNull(),
        },
        "user_id",
        users,
        "unknown_user",
    )
    action_checks = _feed_checks(
        "user_action",
        actions,
        {
            "null_a_date": F.col("a_date").isNull(),
            "null_a_type": F.col("a_type").isNull(),
            "other_a_type": F.col("a_type").isNotNull() & ~F.col("a_type").isin(1, 2),
            "null_a_num": F.col("a_num").isNull(),
        },
        "user_id",
        users,
        "unknown_user",
    )
    comment_checks = _feed_checks(
        "user_comment_score",
        comments,
        {
            "null_comment_create_tm": F.col("comment_create_tm").isNull(),
            "null_score_level": F.col("score_level").isNull(),
            "nonpositive_score_level": F.col("score_level") <= 0,
        },
        "o_id",
        orders,
        "unknown_order",
    )
    return reduce(DataFrame.unionByName, [_long("user_basic_info", user_checks), order_checks, action_checks, comment_checks])


def submission_validation(submissions: DataFrame, users: DataFrame, month: DateRange) -> DataFrame:
    """Per forecast list: size, repeated users, missing or out-of-month dates, unknown users,
    whether ranks run exactly 1..n, and the first and last predicted dates."""
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    rows = submissions.join(known, "user_id", "left")
    n = F.count(F.lit(1))
    return rows.groupBy("submission_id").agg(
        n.alias("n_rows"),
        (n - F.count_distinct("user_id")).alias("repeated_user_rows"),
        _count_if(F.col("pred_date").isNull()).alias("null_pred_date"),
        _count_if(F.col("pred_date").isNotNull() & ~month.contains("pred_date")).alias("outside_may"),
        _count_if(F.col("_known").isNull()).alias("unknown_user"),
        (
            (F.count_distinct("rank") == n) & (F.min("rank") == 1) & (F.max("rank") == n)
        ).alias("ranks_contiguous"),
        F.min("pred_date").alias("first_pred_date"),
        F.max("pred_date").alias("last_pred_date"),
    )
