"""Assigning rows to weighted shards in a tree of regions and racks.

At each level every child draws a number from the row's key and its own name, scaled by its
weight, and the smallest draw wins. A changed weight changes only its own draws, so rows move
only into or out of that child; all other subtrees keep theirs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.runtime import stored_copy

#: Of a tree level: names with weights of shards, or with subtrees.
Tree = dict[str, "Tree | float"]

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2

#: Rows that are numbered in one group.
ROWS_PER_GROUP = 100_000


def even_tree(shards: int, first: int = 16) -> Tree:
    """A tree of equal shards named 0, 1, ... that can grow.

    The `first` shards fill racks and regions in order. Each further one is a region of its own,
    so that a new shard only takes rows and moves none between the others. `first` belongs to the
    layout and must stay as it is when shards are added.
    """
    if shards < first:
        raise ValueError(f"a layout that began with {first} shards can't have {shards}")
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        region = f"region {rack // RACKS_PER_REGION}" if shard < first else f"region of shard {shard}"
        tree.setdefault(region, {}).setdefault(f"rack {rack}" if shard < first else "rack", {})[str(shard)] = 1.0
    return tree


def weight(tree: Tree | float) -> float:
    return sum(map(weight, tree.values())) if isinstance(tree, dict) else tree


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """The name of the shard that `key` belongs to. A child of weight 0 gets no rows."""
    children = {name: child for name, child in tree.items() if weight(child) > 0}
    if not children:
        raise ValueError(f"no shard with a positive weight below {path or 'the root'!r}")
    draws = [
        F.struct((-F.log(_uniform(key, f"{path}/{name}")) / weight(child)).alias("draw"), F.lit(name).alias("name"))
        for name, child in children.items()
    ]
    winner = F.array_min(F.array(*draws))["name"] if len(draws) > 1 else F.lit(next(iter(children)))
    result = F.lit(None).cast("string")
    for name, child in children.items():
        inner = shard_of(key, child, f"{path}/{name}") if isinstance(child, dict) else F.lit(name)
        result = F.when(winner == name, inner).otherwise(result)
    return result


def _uniform(key: Column, name: str) -> Column:
    """A number between 0 and 1, both excluded, that the key and the name decide."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / float(1 << 53)


def with_slots(rows: DataFrame, group: str, order: list[str], rows_per_group: int = ROWS_PER_GROUP) -> DataFrame:
    """`rows` with the column `slot`: 0, 1, 2, ... within each value of `group`, without gaps.

    Each group is numbered in parts of about rows_per_group rows, dealt by a hash of the
    `order` columns, and each part begins where the part before ends.
    """
    parts = max(1, math.ceil(rows.count() / rows_per_group))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    starts = (
        dealt.groupBy(group, "_part")
        .agg(F.count("*").alias("_n"))
        .withColumn("_start", F.sum("_n").over(Window.partitionBy(group).orderBy("_part")) - F.col("_n"))
        .drop("_n")
    )
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return (
        dealt.withColumn("_place", place)
        .join(starts, [group, "_part"])
        .select(*rows.columns, (F.col("_start") + F.col("_place")).cast("long").alias("slot"))
    )


def shard_documents(docs: DataFrame, shards: int = 16, first: int = 16) -> DataFrame:
    """A manifest of `docs` (doc_id, text): where each document goes and how large it is.

    Columns: doc_id, size (UTF-8 bytes and one separator), text_crc32, shard, slot (place in the
    shard) and grown_shard (its shard if there were one more). Only the doc_id decides the shard,
    so equal ids, and all rows without one, share theirs. NULL texts count as empty. The layout
    began with `first` shards.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), even_tree(shards, first)).cast("int").alias("shard"),
        shard_of(F.col("doc_id"), even_tree(shards + 1, first)).cast("int").alias("grown_shard"),
    )
    return with_slots(stored_copy(placed, "shard_manifest"), "shard", ["doc_id", "text_crc32", "size"])
