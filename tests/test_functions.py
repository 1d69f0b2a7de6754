"""Date ranges, windows, encodings and day arithmetic."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from shopcast.functions.dates import DateRange, add_months, span, trailing_windows, truncated_offset
from shopcast.functions.encoding import age_bucket, indicators
from shopcast.functions.scores import date_error_score, rank_weight

D = dt.date


def test_closed_and_half_open(spark):
    days = spark.createDataFrame([(D(2017, 3, 31),), (D(2017, 4, 1),), (None,)], "d date")
    both = DateRange("2017-03-01", "2017-04-01")
    left = both.with_closed("left")
    assert days.where(both.contains("d")).count() == 2
    assert days.where(left.contains("d")).count() == 1


def test_trailing_windows_are_not_clipped():
    windows = dict(trailing_windows(DateRange("2017-03-20", "2017-04-01")))
    assert windows[90].start == D(2017, 1, 1)
    assert windows[0].start == D(2017, 3, 20)
    assert windows[1] == DateRange("2017-03-31", "2017-04-01")
    assert span(list(windows.values())).start == D(2017, 1, 1)


def test_add_months_clamps():
    assert add_months(D(2017, 1, 31), 1) == D(2017, 2, 28)
    assert add_months(D(2017, 4, 1), -9) == D(2016, 7, 1)


def test_truncated_offset(spark):
    df = spark.createDataFrame([(-2.7,), (45.9,), (float("nan"),), (None,), (0.2,)], "x double")
    got = [r[0] for r in df.select(truncated_offset("x")).collect()]
    assert got == [2, 45, 30, 30, 0]


def test_age_bucket_nan_and_edges(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (0.0,), (55.9,), (56.0,), (15.0,)], "age double")
    got = [r[0] for r in df.select(age_bucket("age")).collect()]
    assert got == [-1, 0, 1, 5, 6, 1]


def test_indicators_name_negatives_and_zero_unlisted(spark):
    df = spark.createDataFrame([(-1,), (7,), (None,)], "v int")
    cols = df.select(*indicators("v", (-1, 0), "k"))
    assert cols.columns == ["k_neg1", "k_0"]
    assert [tuple(r) for r in cols.collect()] == [(1, 0), (0, 0), (0, 0)]


def test_scores(spark):
    df = spark.createDataFrame([(1, 0), (3, 3), (10, -100000)], "r int, d int")
    got = df.select(rank_weight("r").alias("w"), date_error_score("d").alias("s")).collect()
    assert got[0]["w"] == 1.0 and got[0]["s"] == 1.0
    assert got[1]["w"] == pytest.approx(1 / (1 + math.log(3)))
    assert got[1]["s"] == pytest.approx(10 / 19)
    assert 0 < got[2]["s"] < 1e-8


def test_to_date_or_null(spark):
    from shopcast.functions.dates import to_date_or_null

    # Made-up strings, two of them malformed.
    df = spark.createDataFrame([("2017-02-01",), ("2017-13-45",), ("soon",), (None,)], "s string")
    got = [r[0] for r in df.select(to_date_or_null("s")).collect()]
    assert got == [D(2017, 2, 1), None, None, None]


def test_recommended_settings_scale_with_cores():
    from shopcast.runtime import recommended_settings

    settings = recommended_settings(1000)
    assert settings["spark.sql.adaptive.enabled"] == "true"
    assert int(settings["spark.sql.shuffle.partitions"]) == 3000
