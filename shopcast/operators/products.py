"""Features of products, and which of them are bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.dates import DateRange
from shopcast.runtime import stored_copy

#: A set of products is frequent when at least two orders and one in so many hold all of it.
ORDERS_PER_FREQUENT_SET = 10_000
SCORE_LEVELS = (1, 2, 3)


def product_features(actions: DataFrame, orders: DataFrame, comments: DataFrame, period: DateRange) -> DataFrame:
    """Browsing, sales and comment scores of every product with an action or an order in `period`.

    A comment scores an order, so it counts once for each distinct product of that order, whatever
    the order's date. Comments are counted per order and level before they meet the products, so
    that no row is multiplied. Counts are 0 and sums NULL where nothing qualifies.
    """
    browsing = actions.where(period.contains("a_date")).groupBy("sku_id").agg(
        *[F.sum(F.when(F.col("a_type") == t, F.col("a_num"))).alias(f"action_{t}") for t in (1, 2)],
        F.count_distinct("user_id").alias("action_users"),
    )
    sales = orders.where(period.contains("o_date")).groupBy("sku_id").agg(
        F.count("*").alias("order_lines"), F.sum("o_sku_num").alias("o_sku_sum"), F.count_distinct("user_id").alias("buyers")
    )
    levels = [f"score_level_{k}" for k in SCORE_LEVELS]
    scores = (
        comments.where(period.contains_timestamp("comment_create_tm") & F.col("score_level").isin(*SCORE_LEVELS))
        .groupBy("o_id")
        .agg(*[F.count_if(F.col("score_level") == k).alias(name) for k, name in zip(SCORE_LEVELS, levels)])
        .join(orders.select("o_id", "sku_id").distinct(), "o_id")
        .groupBy("sku_id")
        .agg(*[F.sum(name).alias(name) for name in levels])
    )
    counts = ["action_users", "order_lines", "buyers", *levels]
    return (
        browsing.join(sales, "sku_id", "full")
        .join(scores, "sku_id", "left")
        .fillna(0, counts)
        .select("sku_id", "action_1", "action_2", "action_users", "order_lines", "o_sku_sum", "buyers", *levels)
    )


def frequent_product_sets(orders: DataFrame, orders_per_set: int = ORDERS_PER_FREQUENT_SET) -> DataFrame:
    """(products, orders, all_orders): the sets of products, in ascending order, that many orders hold.

    Products of an order are counted once. Sets are frequent if two orders hold them and one in
    `orders_per_set`. Without orders there are none.
    """
    baskets = stored_copy(orders.groupBy("o_id").agg(F.collect_set("sku_id").alias("items")).select("items"), "baskets")
    n = baskets.count()
    least = max(2, -(-n // orders_per_set))
    # Half an order less than needed, so that rounding can't ask for one more.
    sets = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(n, 1)).fit(baskets).freqItemsets if n >= least else None
    if sets is None:
        sets = baskets.sparkSession.createDataFrame([], "items array<long>, freq long")
    return sets.select(F.array_sort("items").alias("products"), F.col("freq").alias("orders"), F.lit(n).cast("long").alias("all_orders"))


def product_rules(sets: DataFrame) -> DataFrame:
    """Which product goes with which others, from the result of `frequent_product_sets`.

    Each set gives one rule for each of its products, the consequent, with the others as antecedent.
    confidence is the share of orders with the antecedent that hold the consequent, too; lift is how
    many times that exceeds the consequent's share of all orders. All parts of a frequent set are
    frequent, so their numbers of orders are at hand.
    """
    rules = sets.where(F.size("products") > 1).select(
        "orders", "all_orders", F.explode("products").alias("consequent"), F.col("products")
    )
    rules = rules.withColumn("antecedent", F.array_remove("products", F.col("consequent")))
    antecedents = sets.select(F.col("products").alias("antecedent"), F.col("orders").alias("with_antecedent"))
    single = sets.where(F.size("products") == 1).select(
        F.col("products")[0].alias("consequent"), F.col("orders").alias("with_consequent")
    )
    lift = F.col("orders") * F.col("all_orders") / (F.col("with_antecedent") * F.col("with_consequent"))
    return (
        rules.join(antecedents, "antecedent")
        .join(single, "consequent")
        .select("antecedent", "consequent", "orders", (F.col("orders") / F.col("with_antecedent")).alias("confidence"), lift.alias("lift"))
    )
