"""The audit equals filtering documents one after another, in every order."""

from __future__ import annotations

import itertools
import random

from shopcast.llm.filter_audit import FILTERS, adjacent_swaps, audit_filters, filter_failures


def fails(rows, doc_id, text):
    text = text or ""
    words = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
    }


def brute_force(rows, labels):
    documents = [(source or "", fails(rows, i, t), labels.get(i, (0, 0))) for i, t, source in rows]
    result = set()
    for part in {p for p, _, _ in documents}:
        mine = [(f, marks) for p, f, marks in documents if p == part]
        steps, shares = [], dict.fromkeys(FILTERS, 0)
        for order in itertools.permutations(FILTERS):
            left = mine
            for step, name in enumerate(order, start=1):
                removed = [(f, marks) for f, marks in left if f[name]]
                left = [(f, marks) for f, marks in left if not f[name]]
                shares[name] += len(removed)
                failing = sum(f[name] for f, _ in mine)
                alone = sum(f[name] and sum(f.values()) == 1 for f, _ in mine)
                good, toxic = (sum(marks[k] == 1 for _, marks in removed) for k in (0, 1))
                steps.append((part, "".join(order), step, len(left), len(removed), failing - len(removed), alone, good, toxic, name))
        result |= {(*step[:-1], shares[step[-1]]) for step in steps}
    return result


def test_equals_filtering_in_every_order(spark):
    """The documents are made up so that all filters fail, alone and together."""
    rng = random.Random(5)
    rows = [(None, "kept", "web"), (None, None, None), (3, None, "web"), (4, "", "web"), (5, "\x0b \t", None), (6, "　É", "")]
    for doc_id in range(10, 90):
        words = [rng.choice(["w%d", "W%d", "É%d"]) % rng.randrange(rng.choice((9, 900))) for _ in range(rng.choice((20, 49, 50, 70)))]
        rows.append((doc_id, rng.choice((" ", "\n", "  ")).join(words) + rng.choice(("", "", "|")), rng.choice(("web", "books", None))))
    rows += [(doc_id + 100, text, "books") for doc_id, text, _ in rows[10:40]] + [(200, "long " * 100_000, "web")]
    labels = {i: (rng.choice((0, 1, None)), rng.choice((0, 1))) for i, _, _ in rows if i is not None and i % 3}
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string").selectExpr("*", "'x' AS part", "1 AS A")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] * 2, "doc_id long, quality int, toxic int")
    got = audit_filters(filter_failures(docs, marks)).collect()
    assert {tuple(r) for r in got} == brute_force(rows, labels)
    assert len(got) == 600 * 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(filter_failures(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).collect() == []


def test_swaps_visit_every_order():
    order, seen = list("abcd"), {("a", "b", "c", "d")}
    for i in adjacent_swaps(4):
        order[i : i + 2] = reversed(order[i : i + 2])
        seen.add(tuple(order))
    assert len(seen) == 24
