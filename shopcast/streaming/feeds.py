"""Streaming versions of the per-user and per-day tables.

The feeds arrive as Parquet files in a landing folder. Each job runs a stateful streaming
aggregation (no watermark, so late rows still update their keys), stores every micro-batch's
changed rows in a keyed table, keeps its progress in a checkpoint, and returns the table as
it stands once the available input is processed. The aggregations are the batch operators
themselves, so batch and stream answers agree by construction.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from shopcast.functions.dates import TRAILING_DAYS, DateRange
from shopcast.operators.features import action_multi_window, action_window_columns, comment_score_counts
from shopcast.operators.labels import profile_ids
from shopcast.sources.schemas import ACTIONS, COMMENTS, ORDERS
from shopcast.streaming.changelog import BATCH, append_changes, batch_path, compact, latest_rows, run_until_caught_up, write_base

# Files taken per micro-batch when a landing folder holds a backlog: enough to keep a
# cluster busy, few enough that a backlog is worked off in bounded steps.
FILES_PER_BATCH = 100

_SEEN = ("a_date", "a_type", "user_id")


def read_feed(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A landing folder of Parquet files as a stream, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _paths(state_dir: str) -> tuple[str, str]:
    return f"{state_dir.rstrip('/')}/table", f"{state_dir.rstrip('/')}/checkpoint"


def stream_action_window_sums(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    feature_range: DateRange,
    days: tuple[int, ...] = TRAILING_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep the trailing-window browse and follow totals per user current as actions arrive."""
    table, checkpoint = _paths(state_dir)
    stream = action_multi_window(read_feed(spark, source_dir, ACTIONS, files_per_batch), feature_range, days)
    run_until_caught_up(stream, table, checkpoint)
    schema = StructType([StructField("user_id", LongType())] + [StructField(c, LongType()) for c in action_window_columns(days)])
    compact(spark, table, schema, ["user_id"])
    return latest_rows(spark, table, schema, ["user_id"])


def stream_comment_score_counts(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    feature_range: DateRange,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep per-user good, medium and bad comment counts current as comment scores arrive."""
    table, checkpoint = _paths(state_dir)
    comments = read_feed(spark, source_dir, COMMENTS, files_per_batch)
    run_until_caught_up(comment_score_counts(comments, feature_range), table, checkpoint)
    schema = StructType([StructField("user_id", LongType())] + [StructField(f"score_level_{k}", LongType()) for k in (1, 2, 3)])
    compact(spark, table, schema, ["user_id"])
    return latest_rows(spark, table, schema, ["user_id"])


def stream_purchase_labels(
    spark: SparkSession,
    users: DataFrame,
    source_dir: str,
    state_dir: str,
    label_range: DateRange,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep every profile user's earliest label-range order date and bought flag current as
    order lines arrive; orders by ids missing from the profiles are ignored.

    The table starts with every profile user unlabelled; each micro-batch upserts the users
    whose earliest date moved earlier.
    """
    table, checkpoint = _paths(state_dir)
    profiles = profile_ids(users)
    schema = StructType([StructField("user_id", LongType()), StructField("earliest_date", DateType())])
    write_base(profiles.select("user_id", F.lit(None).cast("date").alias("earliest_date")), table)
    firsts = (
        read_feed(spark, source_dir, ORDERS, files_per_batch)
        .where(label_range.contains("o_date"))
        .join(profiles, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.min("o_date").alias("earliest_date"))
    )
    run_until_caught_up(firsts, table, checkpoint)
    compact(spark, table, schema, ["user_id"])
    labels = latest_rows(spark, table, schema, ["user_id"])
    return labels.select("user_id", "earliest_date", F.col("earliest_date").isNotNull().cast("int").alias("bought"))


def _count_users(seen_path: str, table_path: str) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function that stores who is new on a day, and the counts of the days that gained users."""

    def store(rows: DataFrame, batch_id: int) -> None:
        new, schema = rows.distinct(), StructType([*rows.schema.fields, StructField(BATCH, LongType())])
        if batch_id:
            earlier = rows.sparkSession.read.schema(schema).parquet(seen_path).where(F.col(BATCH) < batch_id)
            known = earlier.select(*[F.col(c).alias(f"_{c}") for c in _SEEN])
            new = new.join(known, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _SEEN]), "left_anti")
        new.write.mode("overwrite").parquet(batch_path(seen_path, batch_id))
        seen = rows.sparkSession.read.schema(schema).parquet(seen_path).where(F.col(BATCH) <= batch_id)
        counts = seen.groupBy("a_date", "a_type").agg(F.count(F.lit(1)).alias("users"), F.max(BATCH).alias("_newest"))
        append_changes(table_path)(counts.where(F.col("_newest") == batch_id).drop("_newest"), batch_id)

    return store


def stream_daily_action_totals(
    spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Keep daily action rows, units and distinct users per action type current as actions
    arrive; a late row updates its own day.

    Two streams share the feed: one totals rows and units per (a_date, a_type), the other keeps
    the users seen on each day. There are too many of these for the memory of a streaming state,
    so they are stored as a table.
    """
    volume_table, volume_checkpoint = _paths(f"{state_dir.rstrip('/')}/volume")
    users_table, users_checkpoint = _paths(f"{state_dir.rstrip('/')}/users")
    dated = read_feed(spark, source_dir, ACTIONS, files_per_batch).where(F.col("a_date").isNotNull())
    volume = dated.groupBy("a_date", "a_type").agg(
        F.count(F.lit(1)).alias("action_rows"), F.sum("a_num").cast("bigint").alias("units")
    )
    run_until_caught_up(volume, volume_table, volume_checkpoint)
    store_users = _count_users(f"{state_dir.rstrip('/')}/users/seen", users_table)
    run_until_caught_up(dated.select(*_SEEN), users_table, users_checkpoint, store=store_users)
    keys = [StructField("a_date", DateType()), StructField("a_type", IntegerType())]
    volume_schema = StructType(keys + [StructField("action_rows", LongType()), StructField("units", LongType())])
    users_schema = StructType(keys + [StructField("users", LongType())])
    compact(spark, volume_table, volume_schema, ["a_date", "a_type"])
    compact(spark, users_table, users_schema, ["a_date", "a_type"])
    v = latest_rows(spark, volume_table, volume_schema, ["a_date", "a_type"])
    u = latest_rows(spark, users_table, users_schema, ["a_date", "a_type"])
    same_key = (v["a_date"] == u["a_date"]) & v["a_type"].eqNullSafe(u["a_type"])
    return v.join(u, same_key, "left").select(v["a_date"], v["a_type"], "action_rows", "units", "users")
