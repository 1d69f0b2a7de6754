"""Approximate answers in bounded memory, from Spark's built-in mergeable sketches.

Each sketch is built per partition and merged, so a hot key or a huge group costs a fixed
amount of memory rather than one row per distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import DateRange
from shopcast.operators.features import order_quantity_sum

# Theta sketches are exact up to 2^LG_NOMINAL_ENTRIES distinct values and have a relative
# standard error near 1 / sqrt(2^LG_NOMINAL_ENTRIES) beyond that (0.8% at 14).
LG_NOMINAL_ENTRIES = 14
# Frequent-items sketch size for heavy hitters: its count error stays well under 1/2000 of
# the rows at this size.
HEAVY_HITTER_ITEMS_TRACKED = 10_000
# Rank error of the quantile summary is about 1 / QUANTILE_ACCURACY of the values.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(column: str, lg_nominal_entries: int = LG_NOMINAL_ENTRIES):
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, lg_nominal_entries))


def approx_active_users_per_day(actions: DataFrame) -> DataFrame:
    """(a_date, est_users): estimated distinct acting users per day."""
    return (
        actions.where(F.col("a_date").isNotNull())
        .groupBy("a_date")
        .agg(distinct_estimate("user_id").cast("bigint").alias("est_users"))
    )


def approx_distinct_skus_per_area(orders: DataFrame) -> DataFrame:
    """(o_area, est_skus): estimated distinct products per delivery area, NULL area included."""
    return orders.groupBy("o_area").agg(distinct_estimate("sku_id").cast("bigint").alias("est_skus"))


def approx_heavy_hitter_users(
    actions: DataFrame,
    min_share: float = 0.01,
    items_tracked: int = HEAVY_HITTER_ITEMS_TRACKED,
    slack: float = 0.05,
) -> DataFrame:
    """(user_id, est_rows) for accounts estimated to make at least `min_share` of all rows.

    A frequent-items sketch keeps the top candidates with count estimates. Accounts are
    reported when the estimate reaches (1 - slack) * min_share of the rows, so every true
    heavy hitter is reported while accounts well below the share are not.
    """
    candidates = int(2 / (min_share * (1 - slack))) + 1
    top = actions.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(user_id, {candidates}, {items_tracked})").alias("top"),
    )
    return (
        top.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.col("n") * F.lit(min_share * (1 - slack)))
        .select(F.col("t.item").alias("user_id"), F.col("t.count").cast("bigint").alias("est_rows"))
    )


def approx_quantiles(df: DataFrame, column: str, probabilities: tuple[float, ...]) -> DataFrame:
    """(p, value) rows: approximate quantiles of a numeric column, each value a member of it."""
    summary = df.agg(
        F.percentile_approx(column, list(probabilities), QUANTILE_ACCURACY).alias("values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("values").alias("value"))
    return summary.select(F.explode(pairs).alias("q")).select(
        F.col("q.p").alias("p"), F.col("q.value").cast("bigint").alias("value")
    )


def approx_order_quantity_quantiles(
    orders: DataFrame, period: DateRange, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate quantiles of the per-user units ordered in `period`."""
    return approx_quantiles(order_quantity_sum(orders, period), "o_sku_sum", probabilities)
