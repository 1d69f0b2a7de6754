"""Jobs that store results for reuse and survive being stopped and restarted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.functions.dates import DateRange
from shopcast.operators.features import PIVOT_ACTION_TYPES, PIVOT_SUMMED_TYPES, action_type_pivot
from shopcast.periods import FEBRUARY, TRAIN_FEATURES, TRAIN_LABELS
from shopcast.plans.merge import profile_feature_merge, profile_snapshot_features
from shopcast.plans.snapshot import snapshot_table_names, split_snapshot, training_snapshot
from shopcast.runtime import shared_path, stored_copy
from shopcast.sources.sinks import write_csv
from shopcast.sources.store import input_version, reuse_or_compute, store_key, write_once
from shopcast.sources.tables import ShopData, read_table


def feature_table_reuse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The February 2017 per-type action table, stored once per (range, types, input
    version) under the shared folder and read from there on later runs."""
    actions = read_table(spark, data_dir, "user_action")
    params = {
        "start": FEBRUARY.start.isoformat(),
        "end": FEBRUARY.end.isoformat(),
        "closed": FEBRUARY.closed,
        "types": list(PIVOT_ACTION_TYPES),
        "summed_types": list(PIVOT_SUMMED_TYPES),
    }
    return reuse_or_compute(
        spark,
        shared_path(spark, "stored_tables"),
        "action_type_pivot",
        params,
        input_version(actions),
        lambda: action_type_pivot(actions, FEBRUARY),
    )


def snapshot_run_key(data: ShopData, feature_range: DateRange, label_range: DateRange) -> str:
    """Identity of a snapshot run: its dates and the versions of its four inputs."""
    versions = [input_version(df) for df in (data.users, data.orders, data.actions, data.comments)]
    params = {
        "features": feature_range.label,
        "labels": label_range.label,
        "closed": [feature_range.closed, label_range.closed],
    }
    return store_key("training_snapshot", params, "|".join(versions))


def write_training_snapshot(
    spark: SparkSession,
    data: ShopData,
    out_dir: str,
    feature_range: DateRange = TRAIN_FEATURES,
    label_range: DateRange = TRAIN_LABELS,
) -> tuple[str, str]:
    """Write the snapshot's feature and label tables as header CSV, restart-safely.

    Each table is written only if no completed table of the same inputs and dates is
    already there, so a run restarted after a stop writes just what it had not finished
    and ends with the tables of an uninterrupted run. Returns the folders of the two tables;
    those of earlier inputs stay beside them.
    """
    key = snapshot_run_key(data, feature_range, label_range)
    feat_name, label_name = snapshot_table_names(feature_range, label_range)
    snapshot: list[DataFrame] = []

    def tables() -> tuple[DataFrame, DataFrame]:
        if not snapshot:
            snapshot.append(stored_copy(training_snapshot(data, feature_range, label_range), "training_snapshot"))
        return split_snapshot(snapshot[0])

    return (
        write_once(spark, f"{out_dir}/{feat_name}", key, lambda p: write_csv(tables()[0], p)),
        write_once(spark, f"{out_dir}/{label_name}", key, lambda p: write_csv(tables()[1], p)),
    )


def profile_snapshot_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot labels and features beside profile indicators, one row per profile user."""
    return profile_snapshot_features(ShopData.from_folder(spark, data_dir), TRAIN_FEATURES, TRAIN_LABELS)


def profile_feature_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled per-user merge of profile, action-type, area, comment and first-seen
    quantity features for February 2017."""
    return profile_feature_merge(ShopData.from_folder(spark, data_dir), FEBRUARY)
