"""Batch-by-batch maintenance of the per-user daily activity table.

The table is Parquet partitioned by day. Merging a batch reads only the day partitions the
batch touches, adds the batch's sums to them, and rewrites just those partitions (dynamic
partition overwrite). Every day keeps the ids of the batches it has absorbed, so batches may
come in any order, and applying one again, or finishing one that was stopped part-way,
changes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.operators.reports import user_activity_daily
from shopcast.runtime import materialize, path_exists

APPLIED = "applied_batches"
ACTIVITY_COLUMNS = ["user_id", "day", "action_1", "action_2", "order_lines", "o_sku_sum"]
SUMMED = ["action_1", "action_2", "order_lines", "o_sku_sum"]


def merge_activity_batch(
    spark: SparkSession, table_path: str, batch_id: int, actions: DataFrame, orders: DataFrame
) -> None:
    """Upsert one batch of actions and orders into the table by (user_id, day).

    New keys are inserted and existing keys get the batch's sums added.
    """
    no_batches = F.expr("CAST(array() AS array<bigint>)")
    rows, applied = materialize(user_activity_daily(actions, orders).select(*ACTIVITY_COLUMNS)), None
    if path_exists(spark, table_path):
        # The days of a batch are few, and as literals they prune the partitions read.
        days = [row["day"] for row in rows.select("day").distinct().collect()]
        touched = spark.read.parquet(table_path).where(F.col("day").isin(days))
        # All rows of a day name the same batches.
        applied = materialize(touched.select("day", APPLIED).distinct())
        absorbed = applied.where(F.array_contains(APPLIED, F.lit(batch_id)))
        rows = touched.select(*rows.columns).unionByName(rows).join(F.broadcast(absorbed), "day", "left_anti")
    merged = rows.groupBy("user_id", "day").agg(*[F.sum(c).cast("bigint").alias(c) for c in SUMMED])
    if applied is not None:
        merged = merged.join(F.broadcast(applied), "day", "left")
    else:
        merged = merged.withColumn(APPLIED, no_batches)
    merged = merged.withColumn(
        APPLIED, F.concat(F.coalesce(APPLIED, no_batches), F.array(F.lit(batch_id).cast("bigint")))
    )
    # Cut the lineage first: the write replaces partitions that the merge has read.
    (
        materialize(merged)
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table_path)
    )


def read_activity(spark: SparkSession, table_path: str) -> DataFrame:
    """The table as (user_id, day, action_1, action_2, order_lines, o_sku_sum)."""
    return spark.read.parquet(table_path).select(*ACTIVITY_COLUMNS)
