"""Key joins between per-user tables.

Inputs are already aggregated to one row per key, and aggregates come out hash-partitioned
on that key, so a chain of these joins shuffles only the base table. Spark's adaptive
execution broadcasts a side only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_features(base: DataFrame, tables: list[DataFrame], key: str = "user_id") -> DataFrame:
    """Attach feature tables to a base table; base rows with no match get NULL features."""
    return reduce(lambda acc, table: acc.join(table, key, "left"), tables, base)


def full_join_tables(tables: list[DataFrame], key: str = "user_id") -> DataFrame:
    """Merge tables keyed the same way, keeping keys found in any of them (one key column)."""
    return reduce(lambda acc, table: acc.join(table, key, "full"), tables)


def attach_truth(predictions: DataFrame, truth: DataFrame, key: str = "user_id") -> DataFrame:
    """Pair each prediction row with its truth row, if any."""
    return predictions.join(truth, key, "left")


def drop_unlabelled(df: DataFrame, label: str = "bought") -> DataFrame:
    """Keep rows that carry a label."""
    return df.where(F.col(label).isNotNull())
