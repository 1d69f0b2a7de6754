"""Reports of lapsed shoppers equal a look at every shopper on every day, however the feed is split."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shopcast.sources.schemas import ACTION_ARRIVALS
from shopcast.streaming.lapsed import close_day, report_lapsed_shoppers

FIRST = dt.date(2017, 1, 1)


def day(n):
    return FIRST + dt.timedelta(days=n)


def brute_force(rows, n_days, lapse):
    reports = set()
    for user in {r[0] for r in rows}:
        was_lapsed = False
        for d in range(n_days):
            dates = [r[2] for r in rows if r[0] == user and r[1] <= day(d) and r[2]]
            lapsed = bool(dates) and max(dates) <= day(d - lapse)
            if lapsed and not was_lapsed:
                reports.add((user, day(d), max(dates)))
            was_lapsed = lapsed
    return reports


@pytest.mark.parametrize("deliveries_per_run, files_per_batch", [(7, None), (30, 1)])
def test_equals_looking_every_day(spark, tmp_path, deliveries_per_run, files_per_batch):
    """The rows are made up: late ones, undated ones, repeats, and far-off dates."""
    rng = random.Random(8)
    rows = [(1, day(0), None, 1, 1), (2, day(5), dt.date(1999, 1, 1), 1, 1), (3, day(29), day(29), 1, 1), (4, day(19), day(19), 1, 1)]
    for user in range(10, 40):
        for _ in range(rng.randrange(1, 6)):
            arrived = rng.randrange(30)
            rows += [(user, day(arrived), rng.choice((day(arrived - rng.choice((0, 0, 3, 15))), None)), 1, 1)] * rng.choice((1, 2))
    source, state = f"{tmp_path}/feed", f"{tmp_path}/state"
    for first in range(0, 30, deliveries_per_run):
        for d in range(first, min(30, first + deliveries_per_run)):
            delivery = [r for r in rows if r[1] == day(d)]
            # Each delivery comes in two files, so that a batch may end within it.
            for part in (delivery[::2], delivery[1::2]):
                if part:
                    spark.createDataFrame(part, ACTION_ARRIVALS).coalesce(1).write.mode("append").parquet(source)
        if first + deliveries_per_run >= 30:
            close_day(spark, source, day(29))
        reports = report_lapsed_shoppers(spark, source, state, lapse_days=10, files_per_batch=files_per_batch)
    got = [tuple(r) for r in reports.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, 30, 10)


def test_repeated_batch_reports_nothing_twice(spark, tmp_path):
    """What is known of shoppers is a table, not streaming state, and a stopped batch is done over. The rows are made up."""
    source, state = f"{tmp_path}/feed", tmp_path / "state"
    rows = [(1, day(0), day(0), 1, 1), (2, day(0), day(0), 1, 1), (2, day(9), day(9), 1, 1)]
    spark.createDataFrame(rows, ACTION_ARRIVALS).coalesce(1).write.parquet(source)
    report_lapsed_shoppers(spark, source, str(state), lapse_days=10)
    close_day(spark, source, day(19))
    expected = {(1, day(10), day(0)), (2, day(19), day(9))}
    assert {tuple(r) for r in report_lapsed_shoppers(spark, source, str(state), lapse_days=10).collect()} == expected
    assert not (state / "checkpoint" / "state").exists()
    for mark in ("1", ".1.crc"):
        (state / "checkpoint" / "commits" / mark).unlink(missing_ok=True)
    assert sorted(tuple(r) for r in report_lapsed_shoppers(spark, source, str(state), lapse_days=10).collect()) == sorted(expected)
