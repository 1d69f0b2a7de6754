"""Edge cases on tiny hand-made feeds: boundary days, ties, NULLs and orphan orders.

All rows below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopcast.functions.dates import DateRange
from shopcast.operators import features as feat
from shopcast.operators import labels
from shopcast.operators.metrics import date_accuracy_score, forecast_evaluation, user_rank_score
from shopcast.plans.merge import profile_feature_merge
from shopcast.sources.tables import ShopData

D = dt.date
FEATURES = DateRange("2016-07-01", "2017-04-01")
LABELS = DateRange("2017-04-01", "2017-05-01")


@pytest.fixture(scope="module")
def shop(spark):
    users = spark.createDataFrame(
        [(1, 1, 0, 1), (2, 25, 1, 2), (3, -1, 2, 2), (4, None, 0, 5), (5, 56, 1, 3)],
        "user_id bigint, age int, sex int, user_lv_cd int",
    )
    orders = spark.createDataFrame(
        [
            (1, D(2016, 6, 30), 7, 9),
            (1, D(2016, 7, 1), 7, 2),
            (1, D(2017, 1, 10), 3, 2),
            (1, D(2017, 4, 11), 3, 1),
            (1, D(2017, 4, 20), 3, 1),
            (2, D(2017, 3, 5), 4, 1),
            (2, D(2017, 3, 5), 4, 3),
            (2, D(2017, 4, 1), 5, 5),
            (3, D(2017, 2, 1), None, 1),
            (3, D(2017, 5, 1), 6, 1),
            (99, D(2017, 4, 5), 1, 1),
        ],
        "user_id bigint, o_date date, o_area int, o_sku_num int",
    )
    actions = spark.createDataFrame(
        [
            (1, D(2016, 12, 31), 1, 10),
            (1, D(2017, 3, 25), 2, 1),
            (1, D(2017, 3, 31), 1, 3),
            (1, D(2017, 4, 1), 1, 2),
            (2, D(2017, 1, 1), 2, 4),
            (3, D(2017, 3, 30), 3, 6),
        ],
        "user_id bigint, a_date date, a_type int, a_num int",
    )
    comments = spark.createDataFrame(
        [
            (1, dt.datetime(2017, 1, 12, 9), 11, 1),
            (1, dt.datetime(2017, 4, 1, 23, 59, 59), 12, 1),
            (2, dt.datetime(2017, 3, 7, 12), 21, 3),
            (2, dt.datetime(2017, 3, 8, 12), 22, -1),
            (4, dt.datetime(2017, 2, 2, 8), 41, 4),
        ],
        "user_id bigint, comment_create_tm timestamp_ntz, o_id bigint, score_level int",
    )
    return ShopData(users, orders, actions, comments)


def by_user(df, *cols):
    return {r["user_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_age_buckets(shop):
    from shopcast.functions.encoding import age_bucket

    got = by_user(shop.users.select("user_id", age_bucket("age").alias("b")), "b")
    assert got == {1: (0,), 2: (2,), 3: (1,), 4: (-1,), 5: (6,)}


def test_order_units_both_ends_and_half_open(shop):
    assert by_user(feat.order_quantity_sum(shop.orders, FEATURES), "o_sku_sum") == {1: (4,), 2: (9,), 3: (1,)}
    half = feat.order_quantity_sum(shop.orders, FEATURES.with_closed("left"))
    assert by_user(half, "o_sku_sum")[2] == (4,)


def test_multi_window_edges(shop):
    got = feat.action_multi_window(shop.actions, FEATURES)
    rows = {r["user_id"]: r.asDict() for r in got.collect()}
    assert set(rows) == {1, 2}
    one = rows[1]
    assert one["action_1_0"] == 15
    assert all(one[f"action_1_{w}"] == 5 for w in (1, 3, 7, 15, 30, 60, 90))
    assert one["action_2_1"] is None and one["action_2_3"] is None
    assert all(one[f"action_2_{w}"] == 1 for w in (7, 15, 30, 60, 90, 0))
    two = rows[2]
    assert two["action_2_90"] == 4 and two["action_2_0"] == 4
    assert all(v is None for k, v in two.items() if k not in ("user_id", "action_2_90", "action_2_0"))


def test_type_pivot_counts_other_types(shop):
    period = DateRange("2016-07-01", "2017-04-01", "left")
    got = by_user(feat.action_type_pivot(shop.actions, period, types=(1, 2, 3)), "action_1", "action_2", "action_3")
    assert got == {1: (13, 1, 0), 2: (0, 4, 0), 3: (0, 0, 1)}


def test_comment_counts_cast_before_compare(shop):
    got = by_user(feat.comment_score_counts(shop.comments, FEATURES), "score_level_1", "score_level_2", "score_level_3")
    assert got == {1: (2, None, None), 2: (None, None, 1), 4: (None, None, None)}


def test_top_area_ties_and_null_areas(shop):
    got = by_user(feat.top_area_with_count(shop.orders, FEATURES), "o_area", "max_count")
    assert got == {1: (3, 1), 2: (4, 2), 3: (None, 0)}
    same = by_user(feat.top_area_row_number(shop.orders, FEATURES), "o_area", "max_count")
    assert same == got


def test_top_area_all_time(shop):
    got = by_user(feat.top_area_all_time(shop.orders), "o_area")
    assert got == {1: (3,), 2: (4,), 3: (6,), 99: (1,)}


def test_first_seen_quantity(shop):
    got = by_user(feat.first_seen_quantity(shop.orders, FEATURES.with_closed("left")), "o_date", "o_sku_num")
    assert got[1] == (D(2016, 7, 1), 2) and got[2] == (D(2017, 3, 5), 4) and got[3] == (D(2017, 2, 1), 1)


def test_purchase_label_keeps_orphans(shop):
    rows = labels.purchase_label(shop.users, shop.orders, LABELS, "keep").collect()
    got = {r["user_id"]: (r["earliest_date"], r["bought"]) for r in rows}
    assert got == {
        1: (D(2017, 4, 11), 1),
        2: (D(2017, 4, 1), 1),
        3: (D(2017, 5, 1), 1),
        4: (None, 0),
        5: (None, 0),
        None: (D(2017, 4, 5), 1),
    }
    dropped = labels.purchase_label(shop.users, shop.orders, LABELS, "drop")
    assert dropped.where(F.col("user_id").isNull()).count() == 0 and dropped.count() == 5


def test_day_offsets(shop):
    got = by_user(labels.purchase_day_offset(shop.users, shop.orders, LABELS), "day_offset")
    assert got == {1: (10,), 2: (0,), 3: (30,), 4: (30,), 5: (30,)}


def test_order_day_labels_label_range(shop):
    rows = labels.order_day_labels(shop.users, shop.orders, LABELS.with_closed("left")).collect()
    got = {r["user_id"]: r["o_date"] for r in rows}
    assert got == {1: D(2017, 4, 11), 2: D(2017, 4, 1), 3: None, 4: None, 5: None}


def test_profile_feature_merge_one_row_per_profile(shop):
    merged = profile_feature_merge(shop, DateRange("2016-07-01", "2017-05-01", "left"))
    assert merged.count() == 5
    numeric = [c for c, t in merged.dtypes if t in ("int", "bigint")]
    assert merged.where(" OR ".join(f"`{c}` IS NULL" for c in numeric)).count() == 0


@pytest.fixture(scope="module")
def lists(spark):
    forecast = spark.createDataFrame(
        [(1, 1, 1, D(2017, 4, 11)), (1, 2, 4, D(2017, 4, 15)), (1, 3, 2, D(2017, 4, 4))],
        "submission_id bigint, rank int, user_id bigint, pred_date date",
    )
    truth = spark.createDataFrame(
        [(1, D(2017, 4, 11)), (2, D(2017, 4, 1)), (3, D(2017, 5, 1))], "user_id bigint, true_date date"
    )
    return forecast, truth


def test_rank_weighted_hit_score(lists):
    row = user_rank_score(*lists).first()
    assert row["user_score"] == pytest.approx(0.714281, abs=1e-6) and row["hits"] == 2


def test_rank_weighted_hit_score_by_position(spark, lists):
    forecast, _ = lists
    ranked_truth = spark.createDataFrame(
        [(1, 1, D(2017, 4, 11)), (2, 2, D(2017, 4, 1)), (3, 3, D(2017, 5, 1))], "rank int, user_id bigint, true_date date"
    )
    row = user_rank_score(forecast, ranked_truth, match="position").first()
    assert row["user_score"] == pytest.approx(0.48376, abs=1e-5) and row["hits"] == 1


def test_date_accuracy(lists):
    row = date_accuracy_score(*lists).first()
    assert row["date_score"] == pytest.approx((1 + 10 / 19) / 2) and row["matched"] == 2


def test_blended_score(lists):
    row = forecast_evaluation(*lists).first()
    assert row["score"] == pytest.approx(0.743607, abs=1e-6)
