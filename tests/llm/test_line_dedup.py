"""Line dedup equals a comparison of every line with every earlier one."""

from __future__ import annotations

import random

from shopcast.llm.line_dedup import drop_repeated_lines


def one_edit(a, b):
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    return a == b or a[1:] == b[1:] or a[1:] == b or a == b[1:]


def brute_force(rows, min_words):
    earlier, result = [], {}
    for doc, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split(" ")
            if not line.strip():
                kept.append(line)
                continue
            near = [other for other in earlier if min(len(words), len(other)) >= min_words]
            if words not in earlier and not any(one_edit(words, other) for other in near):
                kept.append(line)
            earlier.append(words)
        result[doc] = None if text is None else "\n".join(kept)
    return result


def test_equals_brute_force(spark):
    """The lines are made up, with copies, one- and two-word edits and swapped words."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(9)]
    base = [[rng.choice(words) for _ in range(n)] for n in (6, 7, 9, 14, 25)]
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "        "), (5, "one"), (6, "one"), (7, "one two"), (8, "\t\n\u3000\r\none")]
    rows += [(9, "a\tb\tc\n\t\none two"), (70, "\u3000\na\tb\tc\n\t")]
    for doc in range(10, 70):
        lines = []
        for _ in range(rng.randrange(1, 5)):
            line = list(rng.choice(base))
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(line))
                rng.choice([lambda: line.pop(at), lambda: line.insert(at, "new"), lambda: line.__setitem__(at, rng.choice(words))])()
            if rng.random() < 0.2:
                line[0], line[-1] = line[-1], line[0]
            lines.append(" ".join(line))
        rows.append((doc, "\n".join(lines)))
    docs = spark.createDataFrame([(d, t, 7, "x") for d, t in rows], "doc_id long, text string, at int, line string")
    got = drop_repeated_lines(docs, min_words=6)
    assert got.columns == ["doc_id", "text", "at", "line", "removed_lines"]
    assert {r.doc_id: r.text for r in got.collect()} == brute_force(rows, 6)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert drop_repeated_lines(spark.createDataFrame([], schema)).collect() == []
    line = "a b c d e f g"
    docs = spark.createDataFrame([(None, line), (1, line), (1, line), (2, line)], schema)
    got = sorted(map(tuple, drop_repeated_lines(docs).collect()), key=str)
    assert got == [(1, line, 0), (1, line, 0), (2, "", 1), (None, line, 0)]


def test_no_python_on_the_main_path(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    plan = drop_repeated_lines(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
