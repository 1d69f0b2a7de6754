"""Snapshot jobs over the shop's feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopcast.plans.snapshot import (
    scoring_snapshot,
    snapshot_table_names,
    split_snapshot,
    training_snapshot,
)
from shopcast.periods import SCORE_FEATURES, TRAIN_FEATURES, TRAIN_LABELS
from shopcast.runtime import shared_path, stored_copy
from shopcast.sources.sinks import write_csv
from shopcast.sources.tables import ShopData


def training_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training snapshot, write its feature and label tables as header CSV under
    `<shared>/training_snapshot/`, replacing earlier output, and return the snapshot."""
    data = ShopData.from_folder(spark, data_dir)
    snapshot = stored_copy(training_snapshot(data, TRAIN_FEATURES, TRAIN_LABELS), "training_snapshot")
    features, labels = split_snapshot(snapshot)
    feat_name, label_name = snapshot_table_names(TRAIN_FEATURES, TRAIN_LABELS)
    out_dir = shared_path(spark, "training_snapshot")
    write_csv(features, f"{out_dir}/{feat_name}")
    write_csv(labels, f"{out_dir}/{label_name}")
    return snapshot


def training_snapshot_no_leak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training snapshot with every range excluding its end day."""
    data = ShopData.from_folder(spark, data_dir)
    return training_snapshot(data, TRAIN_FEATURES.with_closed("left"), TRAIN_LABELS.with_closed("left"))


def scoring_feature_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the later feature snapshot the forecast scores and write it as header CSV."""
    data = ShopData.from_folder(spark, data_dir)
    snapshot = stored_copy(scoring_snapshot(data, SCORE_FEATURES), "scoring_snapshot")
    out_dir = shared_path(spark, "scoring_feature_snapshot")
    write_csv(snapshot, f"{out_dir}/feat_{SCORE_FEATURES.label}")
    return snapshot
