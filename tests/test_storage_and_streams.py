"""Typed CSV reads, stored-table reuse, restart-safe writes, streams and incremental merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopcast.functions.dates import DateRange
from shopcast.operators.features import action_multi_window, comment_score_counts
from shopcast.operators.labels import purchase_label
from shopcast.operators.reports import daily_action_totals, user_activity_daily
from shopcast.runtime import materialize, stored_copy
from shopcast.sources.csv import PARSE_FAILED, parse_failure_count, read_csv_typed, read_csv_text
from shopcast.sources.schemas import ORDERS, USERS
from shopcast.sources.store import is_complete, reuse_or_compute, write_once
from shopcast.sources.tables import read_table
from shopcast.streaming import feeds, incremental
from shopcast.streaming.incremental import merge_activity_batch, read_activity
from shopcast.streaming.quarantine import on_time_daily_totals, quarantine_late_actions, quarantined_rows

FEATURES = DateRange("2016-07-01", "2017-04-01")
LABELS = DateRange("2017-04-01", "2017-05-01")


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_typed_csv_matches_by_name_and_nulls_bad_fields(spark, tmp_path):
    # Made-up export: columns out of order, one malformed date, one non-number, one empty field.
    path = tmp_path / "orders.csv"
    path.write_text(
        "o_date,user_id,sku_id,o_id,o_area,o_sku_num\n"
        "2017-02-01,1,10,100,3,2\n"
        "2017-13-45,2,11,101,4,1\n"
        "2017-02-03,3,12,102,abc,\n"
    )
    flagged = read_csv_typed(spark, str(path), ORDERS, flag_failures=True)
    rows = {r["user_id"]: r for r in flagged.collect()}
    assert flagged.columns[:6] == ORDERS.fieldNames()
    assert rows[1]["o_date"] == dt.date(2017, 2, 1) and rows[1]["o_area"] == 3
    assert rows[2]["o_date"] is None and rows[2][PARSE_FAILED]
    assert rows[3]["o_area"] is None and rows[3]["o_sku_num"] is None and rows[3][PARSE_FAILED]
    assert parse_failure_count(flagged).first()[0] == 2


def test_gbk_and_utf8_give_the_same_rows(spark, tmp_path):
    # Made-up profiles with a Chinese column name that only GBK decoding reads back intact.
    text = "user_id,age,sex,user_lv_cd,备注\n1,25,1,2,张三\n2,,0,5,李四\n"
    (tmp_path / "gbk").mkdir()
    (tmp_path / "utf8").mkdir()
    (tmp_path / "gbk" / "users.csv").write_bytes(text.encode("gbk"))
    (tmp_path / "utf8" / "users.csv").write_bytes(text.encode("utf-8"))
    gbk = read_csv_typed(spark, str(tmp_path / "gbk"), USERS, encoding="GBK")
    utf8 = read_csv_typed(spark, str(tmp_path / "utf8"), USERS)
    assert same_rows(gbk, utf8) and gbk.count() == 2
    assert gbk.where(F.col("age").isNull()).count() == 1
    names = [r["备注"] for r in read_csv_text(spark, str(tmp_path / "gbk"), encoding="GBK").orderBy("user_id").collect()]
    assert names == ["张三", "李四"]


def test_incomplete_dates_are_parse_failures(spark, tmp_path):
    """Made-up lines with dates that a plain cast would complete or cut."""
    lines = ["user_id,o_date", "1,2017", "2,2017-02", "3,2017-02-01 junk", "4,2017-02-30", "5, 2017-02-01 ", "6,"]
    (tmp_path / "orders.csv").write_text("\n".join(lines))
    rows = read_csv_typed(spark, str(tmp_path), ORDERS, flag_failures=True).orderBy("user_id").collect()
    assert [r.o_date for r in rows] == [None, None, None, None, dt.date(2017, 2, 1), None]
    assert [r[PARSE_FAILED] for r in rows] == [True, True, True, True, False, False]


def test_files_with_other_column_orders_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("user_id,o_id\n1,2\n")
    (tmp_path / "b.csv").write_text("o_id,user_id\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_csv_typed(spark, str(tmp_path), ORDERS).collect()


def test_stored_copy_divided_by_a_column(spark):
    """The filtered read lists only the folder it needs; codes like '01' stay texts."""
    rows = [("01", 1), ("02", 2), (None, 3), ("01", 4)]
    stored = stored_copy(spark.createDataFrame(rows, "part string, n int"), "divided", partition_by=("part",))
    assert stored.dtypes == [("part", "string"), ("n", "int")]
    assert sorted(map(tuple, stored.collect()), key=lambda r: r[1]) == rows
    plan = stored.where("part = '01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan
    assert sorted(r.n for r in stored.where("part = '01'").collect()) == [1, 4]


def test_reuse_or_compute(spark, tmp_path):
    calls = []

    def compute():
        calls.append(1)
        return spark.range(5).withColumnRenamed("id", "x")

    root = str(tmp_path / "store")
    first = reuse_or_compute(spark, root, "op", {"k": 1}, "v1", compute)
    again = reuse_or_compute(spark, root, "op", {"k": 1}, "v1", compute)
    assert len(calls) == 1 and same_rows(first, again)
    reuse_or_compute(spark, root, "op", {"k": 2}, "v1", compute)
    reuse_or_compute(spark, root, "op", {"k": 1}, "v2", compute)
    assert len(calls) == 3


def test_reuse_ignores_a_stopped_write(spark, tmp_path):
    root = tmp_path / "store"
    calls = []

    def compute():
        calls.append(1)
        return spark.range(3)

    reuse_or_compute(spark, str(root), "op", {}, "v", compute)
    stored = next((root / "op").iterdir())
    (stored / "_SUCCESS").unlink()
    assert not is_complete(spark, str(stored))
    reuse_or_compute(spark, str(root), "op", {}, "v", compute)
    assert len(calls) == 2 and is_complete(spark, str(stored))


def test_versions_are_written_once_and_survive_stops(spark, tmp_path):
    table = str(tmp_path / "table")
    writes = []

    def write(folder, rows=2):
        writes.append(folder)
        spark.range(rows).write.mode("overwrite").parquet(folder)

    def stopped(folder):
        write(folder, rows=5)
        (tmp_path / "table" / "k2" / "_SUCCESS").unlink()
        raise KeyboardInterrupt

    first = write_once(spark, table, "k1", write)
    assert write_once(spark, table, "k1", write) == first and len(writes) == 1
    with pytest.raises(KeyboardInterrupt):
        write_once(spark, table, "k2", stopped)
    assert write_once(spark, table, "k1", write) == first and spark.read.parquet(first).count() == 2
    second = write_once(spark, table, "k2", write)
    assert len(writes) == 3 and spark.read.parquet(second).count() == 2


def land(df, folder, parts: int) -> None:
    """Append a feed to a landing folder in `parts` consecutive slices."""
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    bounds = indexed.agg(F.min("_i"), F.max("_i")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = -(-(hi - lo) // parts)
    for k in range(parts):
        piece = indexed.where((F.col("_i") >= lo + k * step) & (F.col("_i") < lo + (k + 1) * step)).drop("_i")
        piece.coalesce(1).write.mode("append").parquet(folder)


def test_streams_equal_batch_answers(spark, small_dir, tmp_path):
    actions = read_table(spark, small_dir, "user_action")
    comments = read_table(spark, small_dir, "user_comment_score")
    orders = read_table(spark, small_dir, "user_order")
    users = read_table(spark, small_dir, "user_basic_info")
    for name, df in (("a", actions), ("c", comments), ("o", orders)):
        land(df, str(tmp_path / name), 3)
    windows = feeds.stream_action_window_sums(spark, str(tmp_path / "a"), str(tmp_path / "s1"), FEATURES, files_per_batch=1)
    assert same_rows(windows, action_multi_window(actions, FEATURES))
    counts = feeds.stream_comment_score_counts(spark, str(tmp_path / "c"), str(tmp_path / "s2"), FEATURES, files_per_batch=1)
    assert same_rows(counts, comment_score_counts(comments, FEATURES))
    labels = feeds.stream_purchase_labels(spark, users, str(tmp_path / "o"), str(tmp_path / "s3"), LABELS, files_per_batch=1)
    assert same_rows(labels, purchase_label(users, orders, LABELS, "drop"))
    daily = feeds.stream_daily_action_totals(spark, str(tmp_path / "a"), str(tmp_path / "s4"), files_per_batch=1)
    assert same_rows(daily, daily_action_totals(actions))


def test_users_of_a_day_are_stored_as_a_table(spark, tmp_path):
    """Users seen on a day don't pile up in streaming state, and count once however often they come. The rows are made up."""
    day, source, state = dt.date(2017, 1, 1), str(tmp_path / "in"), tmp_path / "state"
    for users in ([1, 1, 2], [2, 3], [1]):
        rows = [(user, 5, day, 2, kind) for user in users for kind in (1, None)]
        frame = spark.createDataFrame(rows, "user_id long, sku_id long, a_date date, a_num int, a_type int")
        frame.coalesce(1).write.mode("append").parquet(source)
        totals = feeds.stream_daily_action_totals(spark, source, str(state))
    assert {tuple(r) for r in totals.collect()} == {(day, 1, 6, 12, 3), (day, None, 6, 12, 3)}
    assert not (state / "users" / "checkpoint" / "state").exists()


def test_stream_resumes_without_double_counting(spark, small_dir, tmp_path):
    actions = read_table(spark, small_dir, "user_action")
    first, second = actions.randomSplit([0.5, 0.5], seed=1)
    land(first, str(tmp_path / "in"), 2)
    state = str(tmp_path / "state")
    feeds.stream_action_window_sums(spark, str(tmp_path / "in"), state, FEATURES, files_per_batch=1)
    land(second, str(tmp_path / "in"), 2)
    resumed = feeds.stream_action_window_sums(spark, str(tmp_path / "in"), state, FEATURES, files_per_batch=1)
    assert same_rows(resumed, action_multi_window(actions, FEATURES))


def test_incremental_merge_is_split_independent_and_idempotent(spark, small_dir, tmp_path):
    actions = read_table(spark, small_dir, "user_action")
    orders = read_table(spark, small_dir, "user_order")
    expected = user_activity_daily(actions, orders)
    for order in ((0, 0), (0, 2, 1, 0)):
        parts = max(order) + 1
        table = str(tmp_path / f"t{parts}")
        a_parts = actions.randomSplit([1.0] * parts, seed=5)
        o_parts = orders.randomSplit([1.0] * parts, seed=6)
        for b in order:
            merge_activity_batch(spark, table, b, a_parts[b], o_parts[b])
        assert same_rows(read_activity(spark, table), expected)


def test_merge_sorts_no_rows_by_day_alone(spark, small_dir, tmp_path, monkeypatch):
    """Only the few days of a batch are laid beside its rows, so a busy day isn't gathered in one task."""
    actions, orders = read_table(spark, small_dir, "user_action"), read_table(spark, small_dir, "user_order")
    plans = []

    def materialized(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(incremental, "materialize", materialized)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for batch in (0, 1):
            merge_activity_batch(spark, str(tmp_path / "t"), batch, actions, orders)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plans and not any("SortMergeJoin" in plan or "SortAggregate" in plan for plan in plans)


def test_quarantine_does_not_depend_on_the_batches(spark, small_dir, tmp_path):
    arrivals = read_table(spark, small_dir, "action_arrival")
    results = []
    for name, cuts in (("one", []), ("three", ["2016-07-03", "2017-01-20"])):
        source, state = str(tmp_path / name / "in"), str(tmp_path / name / "state")
        for start, end in zip(["2000-01-01", *cuts], [*cuts, "2100-01-01"]):
            arrivals.where(f"arrived_on >= '{start}' AND arrived_on < '{end}'").write.mode("append").parquet(source)
            quarantine_late_actions(spark, source, state, max_lateness_days=7)
        late, on_time = quarantined_rows(spark, state), on_time_daily_totals(spark, state)
        results.append((late.select(*arrivals.columns, "latest_day"), on_time))
    (late, on_time), (late_split, on_time_split) = results
    assert same_rows(late, late_split) and same_rows(on_time, on_time_split)
    assert late.where("a_date >= date_sub(latest_day, 7)").count() == 0 < late.count()
    assert late.count() + on_time.agg(F.sum("action_rows")).first()[0] == arrivals.where("a_date IS NOT NULL").count()


def test_compaction_keeps_the_latest_rows(spark, tmp_path):
    from pyspark.sql.types import LongType, StructField, StructType

    from shopcast.streaming.changelog import append_changes, compact, latest_rows

    schema = StructType([StructField("k", LongType()), StructField("v", LongType())])
    table = str(tmp_path / "log")
    write = append_changes(table)
    for batch in range(12):
        write(spark.createDataFrame([(batch % 3, batch), (None, batch)], schema), batch)
    before = latest_rows(spark, table, schema, ["k"])
    assert compact(spark, table, schema, ["k"], every=10)
    write(spark.createDataFrame([(0, 100)], schema), 12)
    after = latest_rows(spark, table, schema, ["k"])
    expected = {r["k"]: r["v"] for r in before.collect()}
    expected[0] = 100
    assert {r["k"]: r["v"] for r in after.collect()} == expected
    assert not compact(spark, table, schema, ["k"], every=10)


def test_inferred_csv_read(spark, tmp_path):
    from shopcast.sources.csv import read_csv_inferred

    # Made-up rows.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "x.csv").write_text("user_id,o_date,o_sku_num\n1,2017-02-01,3\n2,2017-02-02,\n")
    df = read_csv_inferred(spark, str(tmp_path / "in"))
    types = dict(df.dtypes)
    assert types["user_id"] == "int" and types["o_date"] == "date" and types["o_sku_num"] == "int"
    assert df.count() == 2


def test_snapshot_tables_round_trip_into_a_training_set(spark, small_dir, tmp_path):
    from shopcast.plans.forecast import training_rows, training_set
    from shopcast.plans.snapshot import feature_columns, split_snapshot, training_snapshot
    from shopcast.sources.schemas import LABELS_CSV
    from shopcast.sources.sinks import write_csv
    from shopcast.sources.tables import ShopData
    from pyspark.sql.types import IntegerType, LongType, StructField, StructType

    snapshot = training_snapshot(ShopData.from_folder(spark, small_dir))
    features, labels = split_snapshot(snapshot)
    write_csv(features, str(tmp_path / "feat"))
    write_csv(labels, str(tmp_path / "label"))
    feature_schema = StructType(
        [StructField("user_id", LongType())]
        + [StructField(c, IntegerType() if c == "o_area" else LongType()) for c in feature_columns()]
    )
    read_features = spark.read.schema(feature_schema).option("header", "true").csv(str(tmp_path / "feat"))
    read_labels = spark.read.schema(LABELS_CSV).option("header", "true").csv(str(tmp_path / "label"))
    assert same_rows(read_features, features) and same_rows(read_labels, labels)
    joined = training_set(read_features, read_labels).select(*training_rows(snapshot).columns)
    assert same_rows(joined, training_rows(snapshot))


def test_continuous_stream_keeps_the_table_current(spark, small_dir, tmp_path):
    from pyspark.sql.types import LongType, StructField, StructType

    from shopcast.operators.features import comment_score_counts
    from shopcast.streaming.changelog import latest_rows, start_continuous

    comments = read_table(spark, small_dir, "user_comment_score")
    land(comments, str(tmp_path / "in"), 2)
    stream = comment_score_counts(feeds.read_feed(spark, str(tmp_path / "in"), comments.schema, 1), FEATURES)
    query = start_continuous(stream, str(tmp_path / "t"), str(tmp_path / "ck"), every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    schema = StructType([StructField("user_id", LongType())] + [StructField(f"score_level_{k}", LongType()) for k in (1, 2, 3)])
    assert same_rows(latest_rows(spark, str(tmp_path / "t"), schema, ["user_id"]), comment_score_counts(comments, FEATURES))


def test_readers_refuse_an_uncommitted_table(spark, tmp_path):
    import pytest

    from shopcast.sources.schemas import LABELS_CSV
    from shopcast.sources.store import IncompleteTable, read_completed_csv

    path = tmp_path / "labels"
    # Made-up rows.
    spark.createDataFrame([(1, None, 0)], LABELS_CSV).write.option("header", "true").csv(str(path))
    assert read_completed_csv(spark, str(path), LABELS_CSV).count() == 1
    (path / "_SUCCESS").unlink()
    with pytest.raises(IncompleteTable):
        read_completed_csv(spark, str(path), LABELS_CSV)
