"""Benchmark passages are found as by comparing every window word for word."""

from __future__ import annotations

import random
import re

import pytest

from shopcast.llm.decontamination import with_benchmark_hits, without_hit_words


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def brute_force(text, items, size):
    words, hit, ids = words_of(text), set(), set()
    for item, passage in items:
        theirs = words_of(passage)
        n = min(size, len(theirs))
        windows = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                ids.add(item)
    return len(words), hit, ids


@pytest.mark.parametrize("pass_bytes", [1 << 20, 300])
def test_equals_brute_force(spark, pass_bytes):
    """Texts are made up from few words, so that passages overlap and repeat."""
    rng = random.Random(2)
    vocabulary = ["a", "B", "é", "x1", "É", "the", "of"]

    def make(n):
        return rng.choice([" ", ", ", "-"]).join(rng.choice(vocabulary) for _ in range(n))

    items = [(i, make(rng.choice([4, 5, 6, 9]))) for i in range(25)] + [(90, None), (91, ""), (92, "?!"), (93, "the x1")]
    docs = [(i, make(rng.randrange(40)), 1) for i in range(60)] + [(100, None, 1), (101, "", 1), (102, "x1", 1)]
    docs += [(103, items[3][1] + " " + "long " * 30_000, 1)]
    found = with_benchmark_hits(
        spark.createDataFrame(docs, "doc_id long, text string, n_words int"),
        spark.createDataFrame(items, "item_id long, text string"),
        window_words=5,
        pass_bytes=pass_bytes,
    )
    texts = {d: t for d, t, _ in docs}
    for row in found.collect():
        hit = {w for r in row.hit_words for w in range(r.first, r.end)}
        assert (row.n_words, hit, set(row.hit_items)) == brute_force(texts[row.doc_id], items, 5)


def test_texts_without_words_come_first(spark):
    passage = "one two three"
    docs = spark.createDataFrame([(0, None), (1, "?!"), (2, passage), (3, "x " + passage)], "doc_id long, text string")
    items = spark.createDataFrame([(5, ""), (6, None), (7, passage)], "item_id long, text string")
    found = with_benchmark_hits(docs.coalesce(1), items.coalesce(1)).collect()
    assert {r.doc_id: [tuple(h) for h in r.hit_words] for r in found} == {0: [], 1: [], 2: [(0, 3)], 3: [(1, 4)]}


def test_cutting_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Éa, one TWO three. b"), (2, "one two"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three")], "item_id int, text string")
    cut = without_hit_words(with_benchmark_hits(docs, items))
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "Éa, . b", 2: "one two", 3: None}
    assert with_benchmark_hits(docs.limit(0), items).collect() == []
    assert [r.hit_items for r in with_benchmark_hits(docs, items.limit(0)).collect()] == [[], [], []]
