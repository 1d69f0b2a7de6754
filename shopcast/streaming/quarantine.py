"""Diverting action rows that arrive too late into a quarantine.

The action feed comes in deliveries, in the order of their days. A row is late when its own day
lies more than `max_lateness_days` before the latest action day of all earlier deliveries. Late
rows go to the quarantine, and every other row with a date feeds the daily totals. The rule looks
at deliveries and not at micro-batches, so any split of the feed into batches gives the same
tables. Output is stored per micro-batch, so a replayed batch overwrites its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType

from shopcast.sources.schemas import ACTION_ARRIVALS
from shopcast.streaming.changelog import BATCH, batch_path

DELIVERIES = StructType(
    [StructField("arrived_on", DateType()), StructField("max_date", DateType()), StructField(BATCH, LongType())]
)
LATE_ROWS = StructType([*ACTION_ARRIVALS.fields, StructField("latest_day", DateType()), StructField(BATCH, LongType())])
ON_TIME = StructType(
    [
        StructField("a_date", DateType()),
        StructField("a_type", IntegerType()),
        StructField("user_id", LongType()),
        StructField("action_rows", LongType()),
        StructField("units", LongType()),
        StructField(BATCH, LongType()),
    ]
)


def quarantine_late_actions(
    spark: SparkSession, source_dir: str, state_dir: str, max_lateness_days: int, files_per_batch: int | None = None
) -> None:
    """Process what has arrived in `source_dir` since the last call.

    By default all waiting files form one micro-batch. With `files_per_batch` older files go
    first, and a delivery that comes after a later one raises ValueError.
    """
    root = state_dir.rstrip("/")
    deliveries_path = f"{root}/deliveries"

    def split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        deliveries = batch.groupBy("arrived_on").agg(F.max("a_date").alias("max_date"))
        deliveries.write.mode("overwrite").parquet(batch_path(deliveries_path, batch_id))
        known = batch.sparkSession.read.schema(DELIVERIES).parquet(deliveries_path).where(F.col(BATCH) <= batch_id)
        _check_order(known, batch_id)

        judged = batch.join(_latest_days(known), "arrived_on", "left").withColumn(
            "_late", F.coalesce(F.col("a_date") < F.date_sub("latest_day", max_lateness_days), F.lit(False))
        )
        late = judged.where("_late").select(*ACTION_ARRIVALS.fieldNames(), "latest_day")
        late.write.mode("overwrite").parquet(batch_path(f"{root}/quarantine", batch_id))
        on_time = judged.where("NOT _late AND a_date IS NOT NULL").groupBy("a_date", "a_type", "user_id").agg(
            F.count("*").alias("action_rows"), F.sum("a_num").alias("units")
        )
        on_time.write.mode("overwrite").parquet(batch_path(f"{root}/on_time", batch_id))
        batch.unpersist()

    feed = spark.readStream.schema(ACTION_ARRIVALS)
    if files_per_batch:
        feed = feed.option("maxFilesPerTrigger", files_per_batch)
    query = (
        feed.parquet(source_dir)
        .writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(split)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _check_order(deliveries: DataFrame, batch_id: int) -> None:
    is_new = F.col(BATCH) == batch_id
    first, last = deliveries.agg(
        F.min(F.when(is_new, F.col("arrived_on"))), F.max(F.when(~is_new, F.col("arrived_on")))
    ).first()
    if first and last and first < last:
        raise ValueError(f"the delivery of {first} came after that of {last}")


def _latest_days(deliveries: DataFrame) -> DataFrame:
    """(arrived_on, latest_day): the latest action day of all earlier deliveries, NULL for the first."""
    # One row per delivery day, so the window over all of them stays small.
    earlier = Window.orderBy("arrived_on").rowsBetween(Window.unboundedPreceding, -1)
    days = deliveries.groupBy("arrived_on").agg(F.max("max_date").alias("max_date"))
    return days.select("arrived_on", F.max("max_date").over(earlier).alias("latest_day"))


def quarantined_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The late rows, each with the latest day known before its delivery and its micro-batch."""
    return spark.read.schema(LATE_ROWS).parquet(f"{state_dir.rstrip('/')}/quarantine")


def on_time_daily_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rows, units and distinct users per day and action type, from the rows that were on time."""
    parts = spark.read.schema(ON_TIME).parquet(f"{state_dir.rstrip('/')}/on_time")
    users = parts.groupBy("a_date", "a_type", "user_id").agg(
        F.sum("action_rows").alias("action_rows"), F.sum("units").alias("units")
    )
    return users.groupBy("a_date", "a_type").agg(
        F.sum("action_rows").alias("action_rows"), F.sum("units").alias("units"), F.count("user_id").alias("users")
    )
