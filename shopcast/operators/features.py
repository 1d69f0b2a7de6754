"""Per-user behaviour features aggregated from the raw feeds.

All aggregates group by `user_id` with built-in expressions only, so Spark combines rows
map-side before the shuffle: a crawler account with a tenth of all rows costs one partial
row per input partition, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.functions.dates import TRAILING_DAYS, DateRange, span, trailing_windows
from shopcast.functions.encoding import (
    AGE_BUCKETS,
    LEVEL_CODES,
    SEX_CODES,
    age_bucket,
    indicators,
)

# Action types summed into window features: 1 browse, 2 follow.
WINDOW_ACTION_TYPES = (1, 2)
# Action types of the per-type table; 1 and 2 sum units, the others count rows.
PIVOT_ACTION_TYPES = (0, 1, 2, 3, 4)
PIVOT_SUMMED_TYPES = (1, 2)
# Comment levels counted as features: 1 good, 2 medium, 3 bad.
SCORE_LEVELS = (1, 2, 3)


def order_quantity_sum(orders: DataFrame, period: DateRange) -> DataFrame:
    """Units ordered per user in `period`: (user_id, o_sku_sum); NULL if all quantities are."""
    return (
        orders.where(period.contains("o_date"))
        .groupBy("user_id")
        .agg(F.sum("o_sku_num").cast("bigint").alias("o_sku_sum"))
    )


def _area_counts(orders: DataFrame) -> DataFrame:
    """Rows per (user, area); the NULL-area group counts 0 because count skips NULLs."""
    return orders.groupBy("user_id", "o_area").agg(
        F.count("o_area").alias("n"), F.sum("o_sku_num").alias("units")
    )


def _top_area_key() -> Column:
    """A LONG that orders (user, area) groups by count descending, then area ascending.

    -n fills the high 32 bits and the area, shifted to be non-negative, the low 32 bits; the
    NULL-area group (count 0) only wins when the user has no other group.
    """
    shifted_area = F.coalesce(F.col("o_area").cast("long") - F.lit(-(2**31)), F.lit(0))
    return (-F.col("n")) * F.lit(2**32) + shifted_area


def _top_area_columns() -> list[Column]:
    """Hash-aggregatable arg-max of the area count: the area and its count."""
    return [F.min_by("o_area", _top_area_key()).alias("o_area"), F.max("n").cast("bigint").alias("max_count")]


def top_area_with_count(orders: DataFrame, period: DateRange | None) -> DataFrame:
    """Each user's most frequent non-null area and its row count: (user_id, o_area, max_count).

    `period=None` uses all rows. Users whose rows all lack an area get (NULL, 0).
    """
    rows = orders if period is None else orders.where(period.contains("o_date"))
    counts = rows.groupBy("user_id", "o_area").agg(F.count("o_area").alias("n"))
    return counts.groupBy("user_id").agg(*_top_area_columns())


def top_area_all_time(orders: DataFrame) -> DataFrame:
    """Each user's most frequent area over all orders, no date filter: (user_id, o_area)."""
    return top_area_with_count(orders, None).select("user_id", "o_area")


def order_features(orders: DataFrame, period: DateRange) -> DataFrame:
    """Units and top area from one scan: (user_id, o_sku_sum, o_area, max_count).

    Equals `order_quantity_sum` joined to `top_area_with_count`, but aggregates the order
    rows once by (user, area) and then by user, with no join.
    """
    return (
        _area_counts(orders.where(period.contains("o_date")).select("user_id", "o_area", "o_sku_num"))
        .groupBy("user_id")
        .agg(F.sum("units").cast("bigint").alias("o_sku_sum"), *_top_area_columns())
    )


def max_count_per_user(orders: DataFrame, period: DateRange) -> DataFrame:
    """Every (user, area) whose row count in `period` equals the user's largest, ties kept.

    The NULL-area group counts 0, so it shows only for users with no area at all.
    """
    counts = (
        orders.where(period.contains("o_date"))
        .groupBy("user_id", "o_area")
        .agg(F.count("o_area").alias("n"))
    )
    best = F.max("n").over(Window.partitionBy("user_id"))
    return counts.withColumn("best", best).where(F.col("n") == F.col("best")).select("user_id", "o_area", "n")


def top_area_row_number(orders: DataFrame, period: DateRange) -> DataFrame:
    """Top area through a ranking window instead of an arg-max aggregate; same rows as
    `top_area_with_count`.

    Rows are first counted per (user, area) with map-side combining, so the window only
    orders each user's handful of area counts, never a hot group's raw rows.
    """
    counts = (
        orders.where(period.contains("o_date"))
        .groupBy("user_id", "o_area")
        .agg(F.count("o_area").alias("n"))
    )
    order = Window.partitionBy("user_id").orderBy(F.col("n").desc(), F.col("o_area").asc_nulls_last())
    return (
        counts.withColumn("rn", F.row_number().over(order))
        .where(F.col("rn") == 1)
        .select("user_id", "o_area", F.col("n").cast("bigint").alias("max_count"))
    )


def action_window_sums(actions: DataFrame, window: DateRange, suffix: str | int) -> DataFrame:
    """Browse and follow unit totals of one window: (user_id, action_1_<s>, action_2_<s>).

    One row per user with any action in the window; a total with no non-null input is NULL.
    """
    return (
        actions.where(window.contains("a_date"))
        .groupBy("user_id")
        .agg(
            *[
                F.sum(F.when(F.col("a_type") == t, F.col("a_num"))).cast("bigint").alias(f"action_{t}_{suffix}")
                for t in WINDOW_ACTION_TYPES
            ]
        )
    )


def action_window_columns(days: tuple[int, ...] = TRAILING_DAYS) -> list[str]:
    """Names of the multi-window columns in text order, as the snapshot lays them out."""
    suffixes = sorted(str(w) for w in (*days, 0))
    return [f"action_{t}_{s}" for t in WINDOW_ACTION_TYPES for s in suffixes]


def action_multi_window(
    actions: DataFrame, feature_range: DateRange, days: tuple[int, ...] = TRAILING_DAYS
) -> DataFrame:
    """All trailing-window totals in one scan and one aggregate.

    Rows outside every window, of other types or with NULL units cannot change any total,
    so they are filtered at the scan. Each remaining row feeds the windows it lies in.
    Result: user_id plus `action_<t>_<w>` for every type and window, one row per user with
    at least one non-null total.
    """
    windows = trailing_windows(feature_range, days)
    relevant = actions.where(
        span([w for _, w in windows]).contains("a_date")
        & F.col("a_type").isin(*WINDOW_ACTION_TYPES)
        & F.col("a_num").isNotNull()
    ).select("user_id", "a_date", "a_type", "a_num")
    sums = {
        f"action_{t}_{w}": F.sum(
            F.when(window.contains("a_date") & (F.col("a_type") == t), F.col("a_num"))
        ).cast("bigint")
        for t in WINDOW_ACTION_TYPES
        for w, window in windows
    }
    names = action_window_columns(days)
    result = relevant.groupBy("user_id").agg(*[sums[n].alias(n) for n in names])
    return result.where(F.coalesce(*[F.col(n) for n in names]).isNotNull())


def action_type_pivot(
    actions: DataFrame,
    period: DateRange,
    types: tuple[int, ...] = PIVOT_ACTION_TYPES,
    summed_types: tuple[int, ...] = PIVOT_SUMMED_TYPES,
    prefix: str = "action",
) -> DataFrame:
    """One zero-filled column per listed action type, `<prefix>_<k>`.

    Summed types total their units (NULL adds 0); other types count rows. Every user with
    an action in `period` gets a row, even if only of an unlisted or NULL type.
    """
    def cell(k: int) -> Column:
        hit = F.col("a_type") == k
        if k in summed_types:
            value = F.sum(F.when(hit, F.coalesce(F.col("a_num"), F.lit(0))))
        else:
            value = F.count(F.when(hit, F.lit(1)))
        return F.coalesce(value.cast("bigint"), F.lit(0).cast("bigint")).alias(f"{prefix}_{k}")

    return (
        actions.where(period.contains("a_date"))
        .select("user_id", "a_type", "a_num")
        .groupBy("user_id")
        .agg(*[cell(k) for k in types])
    )


def comment_score_counts(
    comments: DataFrame, period: DateRange, levels: tuple[int, ...] = SCORE_LEVELS
) -> DataFrame:
    """Comments per user and level in `period` (by calendar date), real scores only.

    `score_level_<k>` is NULL, not 0, when the user has none at that level.
    """
    return (
        comments.where(period.contains_timestamp("comment_create_tm") & (F.col("score_level") > 0))
        .groupBy("user_id")
        .agg(
            *[
                F.sum(F.when(F.col("score_level") == k, F.lit(1))).cast("bigint").alias(f"score_level_{k}")
                for k in levels
            ]
        )
    )


def first_seen_quantity(orders: DataFrame, period: DateRange) -> DataFrame:
    """Credit each distinct quantity a user ordered to its first date in `period`, then total
    those quantities per (user_id, o_date)."""
    firsts = (
        orders.where(period.contains("o_date") & F.col("o_sku_num").isNotNull())
        .groupBy("user_id", "o_sku_num")
        .agg(F.min("o_date").alias("o_date"))
    )
    return firsts.groupBy("user_id", "o_date").agg(F.sum("o_sku_num").cast("bigint").alias("o_sku_num"))


def user_profile_features(users: DataFrame) -> DataFrame:
    """0/1 indicators for age bucket, sex and membership level, one row per profile row."""
    return users.select(
        "user_id",
        *indicators(age_bucket("age"), AGE_BUCKETS, "age"),
        *indicators("sex", SEX_CODES, "sex"),
        *indicators("user_lv_cd", LEVEL_CODES, "user_lv_cd"),
    )
