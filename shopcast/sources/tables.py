"""Loading the raw feeds from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopcast.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class ShopData:
    """The four feeds a snapshot needs. Every field is a lazily planned DataFrame."""

    users: DataFrame
    orders: DataFrame
    actions: DataFrame
    comments: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> ShopData:
        return cls(
            users=read_table(spark, folder, "user_basic_info"),
            orders=read_table(spark, folder, "user_order"),
            actions=read_table(spark, folder, "user_action"),
            comments=read_table(spark, folder, "user_comment_score"),
        )
