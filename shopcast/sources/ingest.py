"""Storing the shop's CSV exports once, as typed tables divided by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shopcast.sources.csv import read_csv_typed
from shopcast.sources.schemas import TABLE_SCHEMAS

#: Feeds and the column that says to which month a row belongs. Profiles have none.
FEED_DAYS = {"user_basic_info": None, "user_order": "o_date", "user_action": "a_date", "user_comment_score": "comment_create_tm"}


def ingest_feed(spark: SparkSession, export_dir: str, table: str, out_dir: str) -> None:
    """Store the export of a feed as `<out_dir>/<table>`, replacing what is there.

    Rows without a date are stored under a NULL month, and far-off dates under their own. Spark
    sizes the files: a small month gets one, and a large one is written by several tasks.
    """
    rows, day = read_csv_typed(spark, export_dir, TABLE_SCHEMAS[table]), FEED_DAYS[table]
    month = F.trunc(F.to_date(day), "month") if day else F.lit(None).cast("date")
    (
        rows.withColumn("month", month)
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("month")
        .parquet(f"{out_dir.rstrip('/')}/{table}")
    )


def read_months(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """A stored feed with its column `month`, by which reads skip the other months."""
    schema = StructType([*TABLE_SCHEMAS[table].fields, StructField("month", DateType())])
    return spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/{table}")


def rows_by_month(spark: SparkSession, out_dir: str) -> DataFrame:
    """(table_name, month, row_count, users) of all stored feeds."""
    counts = [
        read_months(spark, out_dir, table)
        .groupBy(F.lit(table).alias("table_name"), "month")
        .agg(F.count("*").alias("row_count"), F.count_distinct("user_id").alias("users"))
        for table in FEED_DAYS
    ]
    return reduce(DataFrame.union, counts)
