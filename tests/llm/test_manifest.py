"""Proofs equal those of a tree that is built whole in memory."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shopcast.llm.manifest import document_proofs, record_digest


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf its siblings level by level, left and right."""
    ways, groups = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        above, merged = [], []
        for k in range(0, len(leaves), 3):
            run = leaves[k : k + 3]
            for j, group in enumerate(groups[k : k + 3]):
                for i in group:
                    ways[i].append((run[:j], run[j + 1 :]))
            above.append(H(*run))
            merged.append(sum(groups[k : k + 3], []))
        leaves, groups = above, merged
    return leaves[0], ways


def leaf(row):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def brute_force(rows, changed):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources]
    inner = [tree([leaf(r) for r in m]) for m in members]
    root, outer = tree([subroot for subroot, _ in inner])
    result = []
    for group, (subroot, ways), above in zip(members, inner, outer):
        for row, way in zip(group, ways):
            siblings = [d for left, right in [*way, *above] for d in [*left, *right]]
            digest = leaf(changed(row))
            for left, right in [*way, *above]:
                digest = H(*left, digest, *right)
            result.append((row[0], leaf(row), subroot, root, H(*siblings), digest))
    return sorted(result, key=str)


@pytest.mark.parametrize("block_levels", [1, 2, 8])
def test_equals_a_tree_in_memory(spark, block_levels):
    rng = random.Random(2)
    rows = [(None, None, None, None, None), (7, "", "", 0, ""), (7, "", "", 0, ""), (7, "", "en", 1, "é"), (8, "one", None, 1, "\n")]
    rows += [(i, rng.choice(("a", "a", "é", "z")), "en", i, f"line\n{i}" if i % 3 else "long " * 50_000) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.selectExpr("*", "1 AS tree", "2 AS place", "3 AS digest").repartition(5)
    got = document_proofs(docs, record_digest(text=F.replace("text", F.lit("\n"), F.lit(""))), block_levels)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(rows, without_breaks)


def without_breaks(row):
    return (*row[:4], None if row[4] is None else row[4].replace("\n", ""))


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x")], "doc_id long, source string, lang string, n_chars long, text string")
    [row] = document_proofs(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == H("")
    assert document_proofs(docs.limit(0)).collect() == []
