"""What shoppers did before they bought, and when they were active."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.runtime import dealt_by

#: Days before a purchase in which actions count as leading to it.
BROWSE_DAYS = 90

#: A longer gap than this, in days, ends a shopper's spell of activity.
SPELL_GAP_DAYS = 14


def purchase_browse_history(orders: DataFrame, actions: DataFrame, days: int = BROWSE_DAYS) -> DataFrame:
    """Per purchase, a distinct (user_id, sku_id, o_date): what the shopper did with the product before.

    Counts the actions from `days` days before the purchase to its day. A purchase without any
    keeps its row, with NULLs. Orders without a date are left out.

    Actions are first added up by day. Then days are dealt into periods as long as the window, so
    that each purchase looks into two of them at most. Shoppers with very many actions, such as
    crawlers, are spread by product and period.
    """
    period = days + 1
    purchases = (
        orders.where(F.col("o_date").isNotNull())
        .groupBy("user_id", "sku_id", "o_date")
        .agg(F.sum("o_sku_num").alias("o_sku_sum"))
        .withColumn("_last", F.unix_date("o_date"))
    )
    periods = F.array_distinct(F.transform(F.array(F.col("_last") - days, "_last"), lambda day: F.floor(day / period)))
    per_day = (
        actions.where(F.col("a_date").isNotNull())
        .groupBy("user_id", "sku_id", "a_date")
        .agg(*[F.sum(F.when(F.col("a_type") == t, F.col("a_num"))).alias(f"action_{t}") for t in (1, 2)])
        .withColumn("_period", F.floor(F.unix_date("a_date") / period))
    )
    in_reach = F.datediff("o_date", "a_date").between(0, days)
    keys = ["user_id", "sku_id", "_period"]
    found = purchases.withColumn("_period", F.explode(periods)).alias("p").join(per_day.alias("a"), keys).where(in_reach)
    prior = found.groupBy("user_id", "sku_id", "o_date").agg(
        F.max("a_date").alias("last_action_date"), *[F.sum(f"action_{t}").alias(f"action_{t}") for t in (1, 2)]
    )
    return purchases.join(prior, ["user_id", "sku_id", "o_date"], "left").select(
        "user_id",
        "sku_id",
        "o_date",
        "o_sku_sum",
        "last_action_date",
        F.datediff("o_date", "last_action_date").alias("days_before"),
        "action_1",
        "action_2",
    )


def shopping_spells(actions: DataFrame, orders: DataFrame, gap_days: int = SPELL_GAP_DAYS) -> DataFrame:
    """Each shopper's active days, divided where more than `gap_days` lie between two of them.

    A day is active if it has an action or an order. Per spell: its first and last day, its active
    days, the distinct orders in it and the day of the first. Rows without a date are left out.
    Rows are dealt out by shopper once, and reduced to distinct days and orders before they are sorted.
    """
    no_order = F.lit(None).cast("long").alias("o_id")
    days = actions.select("user_id", F.col("a_date").alias("day"), no_order).union(orders.select("user_id", "o_date", "o_id"))
    history = Window.partitionBy("user_id").orderBy("day")
    since = F.datediff("day", F.lag("day").over(history))
    return (
        dealt_by(days, "user_id")
        .where(F.col("day").isNotNull())
        .distinct()
        .withColumn("_since", since)
        .withColumn("_begins", F.coalesce(F.col("_since") > gap_days, F.lit(False)).cast("int"))
        .withColumn("_spell", F.sum("_begins").over(history))
        .groupBy("user_id", "_spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.when(F.coalesce("_since", F.lit(1)) > 0, F.lit(1))).alias("active_days"),
            F.count_distinct("o_id").alias("orders"),
            F.min(F.when(F.col("o_id").isNotNull(), F.col("day"))).alias("first_order_date"),
        )
        .drop("_spell")
    )
