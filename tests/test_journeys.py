"""Spells of activity, on made-up rows."""

from __future__ import annotations

import datetime as dt

from shopcast.operators.journeys import shopping_spells
from shopcast.runtime import dealt_by


def test_spells_shuffle_each_row_once(spark):
    day = [dt.date(2017, 1, 1) + dt.timedelta(days=n) for n in range(60)]
    actions = spark.createDataFrame([(1, day[0]), (1, day[0]), (1, day[14]), (1, day[29]), (2, None)], "user_id long, a_date date")
    lines = [(1, 7, day[0]), (1, 7, day[3]), (1, 8, day[3]), (1, 7, day[40]), (3, 9, day[5])]
    orders = spark.createDataFrame(lines, "user_id long, o_id long, o_date date")
    spells = shopping_spells(actions, orders)
    assert spells._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {tuple(r) for r in spells.collect()} == {
        (1, day[0], day[14], 3, 2, day[0]),
        (1, day[29], day[40], 2, 1, day[40]),
        (3, day[5], day[5], 1, 1, day[5]),
    }


def test_partitions_grow_with_the_rows(spark):
    dealt = dealt_by(spark.range(1000), "id", rows=10)
    assert dealt.rdd.getNumPartitions() == 100
