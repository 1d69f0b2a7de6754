"""Reporting shoppers who have gone a month without an action, while the feed arrives as a stream.

Each micro-batch is reduced to the latest action per shopper and delivery, laid beside the little that is
known of each shopper, and judged up to the newest delivery, whose day may not be over. So the reports
don't depend on how the feed is split into micro-batches. Reports and what is known are stored together
in a folder for each micro-batch, which a repeated one replaces: no report is lost or comes twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcast.sources.schemas import ACTION_ARRIVALS
from shopcast.streaming.changelog import batch_path

LAPSE_DAYS = 30

_SHOPPERS = "user_id long, arrived_on date, a_date date, judged_until date, known boolean, lapsed_on date"


def report_lapsed_shoppers(
    spark: SparkSession, source_dir: str, state_dir: str, lapse_days: int = LAPSE_DAYS, files_per_batch: int | None = None
) -> DataFrame:
    """Process the deliveries that have come to `source_dir` since the last call, and return all reports.

    A shopper is reported on each day on which the last known action is `lapse_days` days old or
    older and the day before it wasn't: user_id, lapsed_on, last_action_date. Reports stand, even
    if a later delivery has older actions. Deliveries come in the order of their days. A day is
    judged when the next one begins; `close_day` ends the last. Progress is kept in `state_dir`.
    """
    root = state_dir.rstrip("/")
    feed = spark.readStream.schema(ACTION_ARRIVALS)
    if files_per_batch:
        feed = feed.option("maxFilesPerTrigger", files_per_batch)
    query = (
        feed.parquet(source_dir)
        .select("user_id", "arrived_on", "a_date")
        .writeStream.foreachBatch(_judged_into(f"{root}/shoppers", lapse_days))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    reports = spark.read.schema(_SHOPPERS).parquet(f"{root}/shoppers").where(F.col("lapsed_on").isNotNull())
    return reports.select("user_id", "lapsed_on", F.col("a_date").alias("last_action_date"))


def close_day(spark: SparkSession, source_dir: str, day: dt.date) -> None:
    """Tell the stream that all deliveries of `day` have come, by an empty delivery of the next day."""
    marker = [(None, day + dt.timedelta(days=1), None, None, None)]
    spark.createDataFrame(marker, ACTION_ARRIVALS).coalesce(1).write.mode("append").parquet(source_dir)


def _judged_into(table_path: str, lapse_days: int):
    """A `foreachBatch` function that stores a micro-batch's reports and what is known after it."""

    def judge(rows: DataFrame, batch_id: int) -> None:
        newest = rows.agg(F.max("arrived_on")).first()[0]
        deliveries = rows.where(F.col("a_date").isNotNull()).withColumn("judged_until", F.lit(None).cast("date"))
        if batch_id:
            earlier = rows.sparkSession.read.schema(_SHOPPERS).parquet(batch_path(table_path, batch_id - 1))
            deliveries = deliveries.unionByName(earlier.where("known").select(deliveries.columns))
        judged = _with_lapse(deliveries, newest, lapse_days)
        judged.where("known OR lapsed_on IS NOT NULL").write.mode("overwrite").parquet(batch_path(table_path, batch_id))

    return judge


def _with_lapse(deliveries: DataFrame, open_day: dt.date, lapse_days: int) -> DataFrame:
    """Per shopper and delivery: the last action known then, and the day of lapsing if it is due for a report.

    Days from `judged_until` to the one before the open day are judged. `known` marks the deliveries
    that matter later: the shopper's last before the open day, and the one of that day.
    """
    by_day = Window.partitionBy("user_id").orderBy("arrived_on")
    following, before = F.lead("arrived_on").over(by_day), F.lag("a_date").over(by_day)
    lapse = F.greatest("arrived_on", F.date_add("a_date", lapse_days))
    # Who had lapsed by the day before a delivery, and stays so, has been reported.
    stays = (F.col("_lapse") == F.col("arrived_on")) & (F.date_add("_before", lapse_days) < F.col("arrived_on"))
    due = (
        (F.col("_lapse") < F.least("_next", F.lit(open_day)))
        & F.coalesce(F.col("_lapse") >= F.col("judged_until"), F.lit(True))
        & ~F.coalesce(stays, F.lit(False))
    )
    return (
        deliveries.groupBy("user_id", "arrived_on")
        .agg(F.max("a_date").alias("a_date"), F.max("judged_until").alias("judged_until"))
        .withColumn("a_date", F.max("a_date").over(by_day))
        .select("*", following.alias("_next"), before.alias("_before"), lapse.alias("_lapse"))
        .select(
            "user_id",
            "arrived_on",
            "a_date",
            F.greatest("judged_until", F.lit(open_day)).alias("judged_until"),
            F.coalesce(F.col("_next") >= F.lit(open_day), F.lit(True)).alias("known"),
            F.when(due, F.col("_lapse")).alias("lapsed_on"),
        )
    )
