"""Reading corpus tables and joining them with sides whose size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.sources.tables import table_path

BROADCAST_VALUES = 2_000_000


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def broadcast_if_small(df: DataFrame, weight: str = "1", most: int = BROADCAST_VALUES) -> DataFrame:
    """Mark a stored table for a broadcast join if the sum of `weight` over its rows is small.

    Larger tables come back unmarked, so that Spark joins them by a shuffle.
    """
    return F.broadcast(df) if (df.agg(F.expr(f"sum({weight})")).first()[0] or 0) <= most else df
