"""Global numbering, top-k, and the shape of the main physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopcast.functions.dates import DateRange, trailing_windows
from shopcast.operators.features import action_multi_window, action_window_sums
from shopcast.operators.joins import full_join_tables
from shopcast.operators.labels import purchase_label
from shopcast.operators.ranking import numbered, top_k
from shopcast.plans.snapshot import training_snapshot
from shopcast.sources.tables import ShopData, read_table

FEATURES = DateRange("2016-07-01", "2017-04-01")


def test_numbered_matches_row_number(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(500)], "id long, score double").repartition(5)
    order = [F.col("score").desc(), F.col("id").asc()]
    got = {r["id"]: r["rank"] for r in numbered(df, order).collect()}
    want = {r["id"]: r["rn"] for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want


def test_top_k_is_bounded_and_ordered(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(100)], "id long, day int").repartition(4)
    kept = top_k(df, [F.col("day").asc(), F.col("id").asc()], 7).collect()
    assert [r["rank"] for r in kept] == list(range(1, 8))
    assert [r["id"] for r in kept] == [0, 5, 10, 15, 20, 25, 30]
    plan = top_k(df, [F.col("day").asc()], 7)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "Coalesce" in plan


@pytest.mark.parametrize("closed", ["both", "left"])
def test_multi_window_equals_single_windows(spark, small_dir, closed):
    actions = read_table(spark, small_dir, "user_action")
    rng = FEATURES.with_closed(closed)
    combined = action_multi_window(actions, rng)
    singles = [action_window_sums(actions, window, w) for w, window in trailing_windows(rng)]
    merged = full_join_tables(singles).select(*combined.columns)
    merged = merged.where(F.coalesce(*[F.col(c) for c in combined.columns[1:]]).isNotNull())
    assert combined.exceptAll(merged).count() == 0 and merged.exceptAll(combined).count() == 0


def test_no_leak_law(spark, small_dir):
    """With end days excluded, rows dated on or after the cutoff change no feature."""
    data = ShopData.from_folder(spark, small_dir)
    feats, labels = FEATURES.with_closed("left"), DateRange("2017-04-01", "2017-05-01", "left")
    cut = F.lit("2017-04-01").cast("date")
    trimmed = ShopData(
        data.users,
        data.orders.where(F.col("o_date") < cut),
        data.actions.where(F.col("a_date") < cut),
        data.comments.where(F.to_date("comment_create_tm") < cut),
    )
    cols = [c for c in training_snapshot(data, feats, labels).columns if c not in ("earliest_date", "bought")]
    full = training_snapshot(data, feats, labels, orphans="drop").select(*cols)
    cut_only = training_snapshot(trimmed, feats, labels, orphans="drop").select(*cols)
    assert full.exceptAll(cut_only).count() == 0 and cut_only.exceptAll(full).count() == 0


def test_snapshot_plan_scans_actions_once_with_pushed_filters(spark, small_dir):
    plan = training_snapshot(ShopData.from_folder(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("user_action.parquet") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = next(line for line in plan.splitlines() if "user_action.parquet" in line)
    assert "GreaterThanOrEqual(a_date,2016-07-01)" in scan.partition("PushedFilters")[2]


def test_multi_window_plan_is_one_scan_and_no_join(spark, small_dir):
    import contextlib
    import io
    import re

    df = action_multi_window(read_table(spark, small_dir, "user_action"), FEATURES)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain(mode="formatted")
        plan = out.getvalue()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "Join" not in plan
    # Map-side partial sums run before the shuffle, so a hot user costs one row per task.
    exchange = re.search(r"^\(\d+\) Exchange", plan, re.M)
    assert exchange is not None and 0 <= plan.find("partial_sum") < exchange.start()
    assert "In(a_type, [1,2])" in plan and "GreaterThanOrEqual(a_date,2016-07-01)" in plan


def test_purchase_labels_read_the_orders_once(spark, small_dir, capsys):
    data = ShopData.from_folder(spark, small_dir)
    for labelled, scans in (
        (purchase_label(data.users, data.orders, DateRange("2017-04-01", "2017-05-01")), 1),
        (training_snapshot(data), 2),
    ):
        labelled.explain()
        assert capsys.readouterr().out.count("user_order.parquet") == scans
