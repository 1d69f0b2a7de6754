"""Cut passages equal those found by looking up every window in all earlier documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shopcast.llm.repeated_passages import cut_repeated_passages, sort_suffixes


def brute_force(rows, length):
    owner = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1 if doc is not None else 0):
            owner[data[i : i + length]] = min(doc, owner.get(data[i : i + length], doc))
    result = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for i in range(len(data) - length + 1 if doc is not None else 0):
            if owner[data[i : i + length]] < doc:
                gone[i : i + length] = [True] * length
        edges = [i for i in range(len(data) + 1) if gone[i] != (i > 0 and gone[i - 1])]
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result.append((doc, len(data), list(zip(edges[::2], edges[1::2])), kept))
    return sorted(result, key=str)


def made_up_rows():
    rng = random.Random(4)
    words = ["one", "two", "é", "three ", "fourteen", "\n"]
    passages = [" ".join(rng.choice(words) for _ in range(n)) for n in (10, 14, 20, 60, 200)]
    rows = [(None, passages[4]), (None, passages[4]), (3, None), (4, ""), (5, "short"), (6, "short"), (7, "-" * 300), (8, "=" + "-" * 99)]
    rows += [(9, passages[4]), (9, passages[4]), (9, passages[3] + "x" + passages[4][30:]), (10, passages[4]), (11, "ab" * 40_000), (12, "ba" * 60)]
    for doc in range(20, 90):
        own = " ".join(str(rng.randrange(10_000)) for _ in range(rng.randrange(60)))
        passage = rng.choice(passages)
        a = rng.randrange(len(passage))
        rows.append((doc, own + passage[a : a + rng.randrange(200)] + rng.choice((own, "", rng.choice(passages)))))
    rows += [(doc + 100, text) for doc, text in rows[14:60]]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("match_bytes, seed_bytes, block", [(50, 24, 1 << 20), (20, 9, 1000), (12, 12, 64)])
def test_equals_brute_force(spark, match_bytes, seed_bytes, block):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS found", "2 AS seeds").repartition(4)
    got = cut_repeated_passages(docs, match_bytes, seed_bytes, block).collect()
    got = [(r.doc_id, r.n_bytes, [tuple(c) for c in r.cut], bytes(r.kept)) for r in got]
    assert sorted(got, key=str) == brute_force(rows, match_bytes)
    assert cut_repeated_passages(docs.limit(0)).collect() == []


def test_sorted_suffixes():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    group = np.sort(rng.integers(0, 40, 2000))
    begins = rng.integers(0, 2900, 2000)
    order, new = sort_suffixes(data, begins, group, 12)
    strings = [(g, data[b : b + 12].tobytes()) for g, b in zip(group, begins)]
    assert order.tolist() == sorted(range(2000), key=strings.__getitem__)
    assert new.tolist() == [i == 0 or strings[order[i]] != strings[order[i - 1]] for i in range(2000)]
