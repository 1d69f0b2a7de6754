"""Sketch-based estimates stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shopcast.functions.dates import DateRange
from shopcast.operators import sketches
from shopcast.operators.features import order_quantity_sum
from shopcast.sources.tables import read_table

FEATURES = DateRange("2016-07-01", "2017-04-01")


def test_heavy_hitters(spark, mid_dir):
    actions = read_table(spark, mid_dir, "user_action")
    n = actions.count()
    exact = {r["user_id"]: r["c"] for r in actions.groupBy("user_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["user_id"]: r["est_rows"] for r in sketches.approx_heavy_hitter_users(actions).collect()}
    assert {u for u, c in exact.items() if c * 100 >= n} <= set(got)
    assert all(exact[u] >= 0.9 * n / 100 for u in got)
    assert all(abs(est - exact[u]) <= n / 1000 for u, est in got.items())


def test_active_users_per_day(spark, mid_dir):
    actions = read_table(spark, mid_dir, "user_action")
    exact = actions.where(F.col("a_date").isNotNull()).groupBy("a_date").agg(F.count_distinct("user_id").alias("x"))
    est = sketches.approx_active_users_per_day(actions)
    rows = exact.join(est, "a_date", "full").collect()
    errors = [(r["est_users"] - r["x"]) / r["x"] for r in rows]
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) <= 0.03
    assert max(abs(e) for e in errors) <= 0.1


def test_distinct_skus_per_area(spark, odd_dir):
    orders = read_table(spark, odd_dir, "user_order")
    exact = orders.groupBy("o_area").agg(F.count_distinct("sku_id").alias("x"))
    est = sketches.approx_distinct_skus_per_area(orders)
    rows = exact.join(est, exact["o_area"].eqNullSafe(est["o_area"]), "full").collect()
    assert len(rows) == exact.count()
    for r in rows:
        if r["x"] <= 100:
            assert r["est_skus"] == r["x"]
        assert abs(r["est_skus"] - r["x"]) <= 0.05 * r["x"]


def test_quantiles_bracket_the_rank(spark, mid_dir):
    orders = read_table(spark, mid_dir, "user_order")
    values = sorted(r["o_sku_sum"] for r in order_quantity_sum(orders, FEATURES).collect() if r["o_sku_sum"] is not None)
    n = len(values)
    for row in sketches.approx_order_quantity_quantiles(orders, FEATURES).collect():
        v, p = row["value"], row["p"]
        assert v in values
        at_or_below = sum(1 for x in values if x <= v)
        below = sum(1 for x in values if x < v)
        assert below - 0.01 * n <= p * n <= at_or_below + 0.01 * n
