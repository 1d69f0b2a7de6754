"""Operators against brute-force Python on random small feeds with NULLs and repeats.

The rows are generated for these tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopcast.functions.dates import DateRange, trailing_windows
from shopcast.operators.features import action_multi_window, top_area_with_count
from shopcast.operators.labels import purchase_label

FEATURES = DateRange("2017-02-01", "2017-04-01")
LABELS = DateRange("2017-04-01", "2017-05-01")
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

maybe_day = st.one_of(st.none(), st.dates(min_value=dt.date(2016, 12, 1), max_value=dt.date(2017, 5, 3)))
action_rows = st.lists(
    st.tuples(
        st.integers(1, 4),
        maybe_day,
        st.sampled_from([0, 1, 2, 3, None]),
        st.one_of(st.none(), st.integers(-1, 10**6)),
    ),
    max_size=30,
)
order_rows = st.lists(
    st.tuples(st.integers(1, 5), maybe_day, st.one_of(st.none(), st.integers(-2, 3))),
    max_size=30,
)


@SETTINGS
@given(rows=action_rows)
def test_multi_window_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "user_id bigint, a_date date, a_type int, a_num int")
    got = {r["user_id"]: r.asDict() for r in action_multi_window(df, FEATURES).collect()}
    expected = {}
    for user in {r[0] for r in rows}:
        values = {}
        for t in (1, 2):
            for w, window in trailing_windows(FEATURES):
                picked = [
                    n for u, d, typ, n in rows
                    if u == user and typ == t and n is not None and d is not None and window.start <= d <= window.end
                ]
                values[f"action_{t}_{w}"] = sum(picked) if picked else None
        if any(v is not None for v in values.values()):
            expected[user] = {"user_id": user, **values}
    assert got == expected


@SETTINGS
@given(rows=order_rows)
def test_top_area_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "user_id bigint, o_date date, o_area int")
    got = {r["user_id"]: (r["o_area"], r["max_count"]) for r in top_area_with_count(df, FEATURES).collect()}
    expected = {}
    for user in {u for u, d, _ in rows if d is not None and FEATURES.start <= d <= FEATURES.end}:
        areas = [a for u, d, a in rows if u == user and d is not None and FEATURES.start <= d <= FEATURES.end]
        counts = {a: areas.count(a) for a in areas if a is not None}
        if counts:
            best = max(counts.values())
            expected[user] = (min(a for a, c in counts.items() if c == best), best)
        else:
            expected[user] = (None, 0)
    assert got == expected


@SETTINGS
@given(rows=order_rows, profiles=st.sets(st.integers(1, 6), max_size=6))
def test_purchase_label_brute_force(spark, rows, profiles):
    orders = spark.createDataFrame(rows, "user_id bigint, o_date date, o_area int")
    users = spark.createDataFrame([(u,) for u in sorted(profiles)], "user_id bigint")
    got = {(r["user_id"], r["earliest_date"], r["bought"]) for r in purchase_label(users, orders, LABELS, "keep").collect()}
    in_range = [(u, d) for u, d, _ in rows if d is not None and LABELS.start <= d <= LABELS.end]
    expected = set()
    for user in profiles:
        days = [d for u, d in in_range if u == user]
        expected.add((user, min(days) if days else None, 1 if days else 0))
    orphan_days = [d for u, d in in_range if u not in profiles]
    if orphan_days:
        expected.add((None, min(orphan_days), 1))
    assert got == expected


quantity_rows = st.lists(
    st.tuples(st.integers(1, 4), maybe_day, st.one_of(st.none(), st.integers(0, 5))),
    max_size=30,
)


@SETTINGS
@given(rows=quantity_rows)
def test_first_seen_quantity_brute_force(spark, rows):
    from shopcast.operators.features import first_seen_quantity

    period = DateRange("2017-02-01", "2017-03-01", "left")
    df = spark.createDataFrame(rows, "user_id bigint, o_date date, o_sku_num int")
    got = {(r["user_id"], r["o_date"], r["o_sku_num"]) for r in first_seen_quantity(df, period).collect()}
    firsts = {}
    for u, d, q in rows:
        if d is not None and q is not None and period.start <= d < period.end:
            firsts[(u, q)] = min(d, firsts.get((u, q), d))
    totals = {}
    for (u, q), d in firsts.items():
        totals[(u, d)] = totals.get((u, d), 0) + q
    assert got == {(u, d, t) for (u, d), t in totals.items()}


comment_rows = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2017, 1, 25), max_value=dt.datetime(2017, 4, 3))),
        st.one_of(st.none(), st.integers(-1, 4)),
    ),
    max_size=30,
)


@SETTINGS
@given(rows=comment_rows)
def test_comment_counts_brute_force(spark, rows):
    from shopcast.operators.features import comment_score_counts

    df = spark.createDataFrame(rows, "user_id bigint, comment_create_tm timestamp_ntz, score_level int")
    got = {r["user_id"]: (r["score_level_1"], r["score_level_2"], r["score_level_3"]) for r in comment_score_counts(df, FEATURES).collect()}
    expected = {}
    for user in {u for u, _, _ in rows}:
        kept = [lv for u, t, lv in rows if u == user and t is not None and lv is not None and lv > 0 and FEATURES.start <= t.date() <= FEATURES.end]
        if kept:
            expected[user] = tuple((kept.count(k) or None) for k in (1, 2, 3))
    assert got == expected


@SETTINGS
@given(rows=action_rows)
def test_type_pivot_brute_force(spark, rows):
    from shopcast.operators.features import action_type_pivot

    period = DateRange("2017-02-01", "2017-03-01", "left")
    df = spark.createDataFrame(rows, "user_id bigint, a_date date, a_type int, a_num int")
    got = {r["user_id"]: tuple(r[f"action_{k}"] for k in (0, 1, 2, 3, 4)) for r in action_type_pivot(df, period).collect()}
    expected = {}
    for user in {u for u, d, _, _ in rows if d is not None and period.start <= d < period.end}:
        mine = [(t, n) for u, d, t, n in rows if u == user and d is not None and period.start <= d < period.end]
        cells = []
        for k in (0, 1, 2, 3, 4):
            if k in (1, 2):
                cells.append(sum((n or 0) for t, n in mine if t == k))
            else:
                cells.append(sum(1 for t, _ in mine if t == k))
        expected[user] = tuple(cells)
    assert got == expected


@SETTINGS
@given(
    scores=st.lists(st.one_of(st.none(), st.integers(0, 3).map(float)), min_size=1, max_size=60),
    parts=st.integers(1, 7),
)
def test_numbering_brute_force(spark, scores, parts):
    from pyspark.sql import functions as F

    from shopcast.operators.ranking import numbered

    df = spark.createDataFrame(list(enumerate(scores)), "id long, score double").repartition(parts)
    got = {r["id"]: r["rank"] for r in numbered(df, [F.col("score").desc_nulls_last(), F.col("id").asc()]).collect()}
    order = sorted(range(len(scores)), key=lambda i: (scores[i] is None, -(scores[i] or 0.0), i))
    assert got == {i: pos + 1 for pos, i in enumerate(order)}
