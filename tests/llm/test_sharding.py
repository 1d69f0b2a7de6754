"""Shards fill by weight, keep their rows when others change, and number them without gaps."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopcast.llm.sharding import even_tree, shard_documents, shard_of, with_slots


def test_growth_slots_and_odd_rows(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("shard"))
    docs = docs.union(spark.sql("SELECT 5L, '', 1 UNION ALL SELECT 5L, '', 1 UNION ALL SELECT NULL, NULL, 1"))
    rows = shard_documents(docs, 16).collect()
    assert len(rows) == 20_003
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) and 1000 < len(s) < 1500 for s in slots.values())
    assert {(r["size"], r.text_crc32) for r in rows if r.doc_id is None} == {(1, 0)}
    assert shard_documents(docs.limit(0)).collect() == []


def test_each_new_shard_only_takes_rows(spark):
    key = F.col("id")
    counts = range(9, 14)
    layouts = spark.range(5000).select(*[shard_of(key, even_tree(n, first=9)).cast("int").alias(f"of_{n}") for n in counts])
    for row in layouts.collect():
        assert all(after in (before, n) for n, before, after in zip(counts, row, row[1:]))
    with pytest.raises(ValueError):
        even_tree(8, first=9)


def test_weights_move_rows_only_with_their_subtree(spark):
    before = {"east": {"a": 1.0, "b": 1.0}, "west": {"c": 2.0, "d": 1.0, "off": 0.0}}
    after = {"east": {"a": 1.0, "b": 1.0}, "west": {"c": 1.0, "d": 2.0, "off": 0.0}}
    key = F.col("id")
    moved = spark.range(30_000).select(shard_of(key, before).alias("x"), shard_of(key, after).alias("y"))
    counts = {(r.x, r.y): r["count"] for r in moved.groupBy("x", "y").count().collect()}
    assert set(counts) == {("a", "a"), ("b", "b"), ("c", "c"), ("c", "d"), ("d", "d")}
    assert abs(sum(n for (x, _), n in counts.items() if x == "c") / 30_000 - 0.4) < 0.02


def test_slots_over_several_parts(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), "id")
    got = with_slots(rows, "g", ["id"], rows_per_group=50).groupBy("g").agg(F.sort_array(F.collect_list("slot")).alias("s"))
    assert all(r.s == list(range(len(r.s))) for r in got.collect())
