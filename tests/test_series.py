"""Snapshots for several cutoffs in one pass equal the snapshots built one at a time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopcast.plans.series import Cutoff, paired_snapshots, series_actions, snapshot_series_one_pass
from shopcast.plans.snapshot import scoring_snapshot, snapshot_series, training_snapshot
from shopcast.sources.tables import ShopData

D = dt.date


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_pass_equals_union_of_snapshots(spark, odd_dir):
    data = ShopData.from_folder(spark, odd_dir)
    cutoffs = [D(2016, 12, 1), D(2017, 1, 1), D(2017, 4, 1)]
    one_pass = snapshot_series_one_pass(data, [Cutoff.monthly(c) for c in cutoffs])
    assert same_rows(one_pass, snapshot_series(data, cutoffs).select(*one_pass.columns))


@pytest.mark.parametrize("closed", ["both", "left"])
def test_paired_snapshots(spark, odd_dir, closed):
    data = ShopData.from_folder(spark, odd_dir)
    train_cut = Cutoff(D(2017, 4, 1), D(2016, 7, 1), D(2017, 5, 1))
    score_cut = Cutoff(D(2017, 5, 1), D(2016, 8, 1), D(2017, 6, 1))
    training, scoring = paired_snapshots(data, train_cut, score_cut, closed)
    expected_train = training_snapshot(data, train_cut.features(closed), train_cut.labels(closed), orphans="drop")
    expected_score = scoring_snapshot(data, score_cut.features(closed))
    assert same_rows(training, expected_train.select(*training.columns))
    assert same_rows(scoring, expected_score.select(*scoring.columns))
    assert training.where(F.col("user_id").isNull()).count() == 0


def test_snapshot_ignores_row_order_and_partitioning(spark, odd_dir):
    data = ShopData.from_folder(spark, odd_dir)
    shuffled = ShopData(
        data.users.repartition(7),
        data.orders.repartition(7, "o_area"),
        data.actions.repartition(7, "a_date"),
        data.comments.repartition(3),
    )
    assert same_rows(training_snapshot(shuffled), training_snapshot(data))


def test_actions_are_dealt_out_before_they_are_added_up(spark, odd_dir):
    """Adding up within a file first would take memory for each of its shoppers and cutoffs."""
    actions = ShopData.from_folder(spark, odd_dir).actions
    plan = series_actions(actions, [Cutoff.monthly(D(2017, 4, 1))], "both")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_NUM" in plan
