"""Global rankings: full numbering of a sorted table, and a bounded top-k list."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.runtime import materialize


def numbered(df: DataFrame, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """Number all rows 1..n in `order` without gathering them into one partition.

    The rows are range-partitioned and sorted by Spark, tagged with their partition and
    position, and checkpointed so the tags stay fixed. Per-partition row counts (one row
    per partition, so a small and bounded table) give each partition its starting rank.
    """
    tagged = materialize(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row_id"),
        )
    )
    starts = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first_id"))
        .select(
            "_part",
            "_first_id",
            (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
        )
    )
    rank = (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1).cast("int").alias(rank_name)
    return (
        tagged.join(F.broadcast(starts), "_part")
        .select(rank, *[c for c in df.columns])
    )


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows in `order`, numbered 1..k.

    Spark plans orderBy + limit as a top-k per partition followed by one merge of what the
    partitions kept, so no full sort happens. The candidates are first checkpointed (computed
    at full parallelism) and then read as about sqrt(P) partitions, each keeping its own top
    k with a bounded heap, so the final merge sees at most sqrt(P) * k rows rather than P * k.
    Only the k kept rows are numbered.
    """
    staged = materialize(df)
    groups = max(1, math.isqrt(staged.rdd.getNumPartitions()))
    kept = staged.coalesce(groups).orderBy(*order).limit(k)
    return kept.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name), *df.columns)
