"""Calibration equals pooling neighbours that fall, and gains count buyers by tenths of a ranking."""

from __future__ import annotations

import random

import pytest

from shopcast.ml.calibration import fit_calibration, squared_errors, with_calibrated
from shopcast.operators.metrics import buyers_by_tenth


def pooled(rows):
    """The closest never-decreasing values for sorted (score, label) rows."""
    blocks = []
    for score in sorted({s for s, _ in rows}):
        labels = [label for s, label in rows if s == score]
        blocks.append([[score], sum(labels), len(labels)])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            scores, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + total, blocks[-1][2] + n]
    return {score: total / n for scores, total, n in blocks for score in scores}


def test_calibration(spark):
    rng = random.Random(6)
    rows = [(s / 20, int(rng.random() < s / 30)) for s in (rng.randrange(20) for _ in range(200))]
    frame = spark.createDataFrame(rows, "raw_prob double, bought int").repartition(3)
    calibrated = with_calibrated(fit_calibration(frame), frame)
    got = {r.raw_prob: r.prob for r in calibrated.collect()}
    assert got == pytest.approx(pooled(rows))
    errors = squared_errors(calibrated.selectExpr("*", "1 AS month"), by="month").first()
    assert errors.prob_error <= errors.raw_prob_error


def test_buyers_by_tenth(spark):
    rows = [(i, 1 - i // 2 / 100) for i in range(25)]
    buyers = [0, 2, 3, 24]
    scored = spark.createDataFrame(rows, "user_id long, prob double").repartition(3)
    truth = spark.createDataFrame([(i,) for i in buyers], "user_id long")
    got = {r.tenth: r for r in buyers_by_tenth(scored, truth).collect()}
    tenths = {user: -(-10 * (user + 1) // 25) for user, _ in rows}
    assert {t: (r.users, r.buyers) for t, r in got.items()} == {
        t: (list(tenths.values()).count(t), sum(tenths[b] == t for b in buyers)) for t in range(1, 11)
    }
    assert [got[t].captured for t in (1, 2, 10)] == [0.25, 0.75, 1.0]
    assert {r.captured for r in buyers_by_tenth(scored, truth.limit(0)).collect()} == {None}
    assert buyers_by_tenth(scored.limit(0), truth).collect() == []
