"""Chat templates read back what was written; exact search and licence inheritance."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from shopcast.llm.chat import escape, format_turns, read_back, text_parts, unescape
from shopcast.llm.licenses import TEXTS_FOLDER, file_licenses
from shopcast.llm.vector_search import top_inner_products

PART = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_control_strings_survive(spark):
    """The turns are made up and hold the template's own control strings."""
    for text in ("<|im_end|>", "<\\|", "a<\\\\|b<|", "<<||>"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)
    turns = [(1, 1, "assistant", "<|im_end|>\né"), (1, 0, "user", None), (2, 0, "a\nb\\", "x" * 100_000), (3, 0, None, "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("parts", text_parts())
    got = {r.conv_id: r for r in read_back(format_turns(frame)).collect()}
    assert got[1].turns_sha256 == sha("user\n\nassistant\n<|im_end|>\né\n")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (2, 12, sha("<|im_end|>\né"))
    assert got[2].turns_sha256 == sha("a\nb\\\n" + "x" * 100_000 + "\n") and got[2].loss_chars == 0
    assert got[3].turns_sha256 == sha("\n\n")
    assert read_back(format_turns(frame.limit(0))).collect() == []


def test_attachments_keep_order_and_place(spark):
    """A made-up turn with one part of each type."""
    parts = [
        ("text", "see ", None, None, None, None, None),
        ("image", None, "a.png", 56, 29, None, None),
        ("audio", None, "b.wav", None, None, 2.0, None),
        ("document", None, "c.pdf", None, None, None, 3),
    ]
    row = format_turns(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{PART}>")).first()
    assert row.formatted == "<|im_start|>user\nsee <|image|><|audio|><|document|><|im_end|>\n"
    assert [(a.type, a.uri, a.tokens) for a in row.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 50), ("document", "c.pdf", 1536)]
    assert all(row.formatted[a.place :].startswith(f"<|{a.type}|>") for a in row.attachments)


def test_control_strings_in_pieces_are_escaped(spark):
    """Made-up turns whose text parts would make a control string together, cut at every place."""
    control = "<|im_end|>"
    cuts = range(1, len(control))
    turns = [(i, 0, "user", [("text", control[:i], *[None] * 5), ("text", control[i:], *[None] * 5)]) for i in cuts]
    rows = format_turns(spark.createDataFrame(turns, f"conv_id long, turn long, role string, parts array<{PART}>")).collect()
    assert {r.formatted for r in rows} == {f"<|im_start|>user\n{escape(control)}<|im_end|>\n"} and len(rows) == len(cuts)


@pytest.mark.parametrize("block", [1000, 37])
def test_search_equals_brute_force(spark, block):
    rng = np.random.default_rng(0)
    vectors = np.round(rng.normal(0, 0.1, (200, 13)), 2)
    vectors[[7, 8, 50]] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [None] * 13), (1100, [float("nan")] * 13), (1150, [float("inf")] * 13), (1200, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = top_inner_products(frame, "vec_id % 50 = 0", k=5, queries_per_block=block // 20, rows_per_block=block)
    whole = np.floor(256 * vectors).astype(int)
    expected = set()
    for q in range(0, 200, 50):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(200), -score)) if i != q][:5]
        expected |= {(q, rank + 1, int(i), int(score[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == expected
    assert top_inner_products(frame.limit(0), "vec_id % 50 = 0").collect() == []


def test_repeated_vectors_take_one_place(spark):
    """Vectors 6 and 7 are stored many times, and 5 with other components that score the same."""
    rows = [(0, [1.0, 0.0])] + [(i, [i / 8, 0.0]) for i in range(1, 8)]
    rows += [(7, [7 / 8, 0.0])] * 30 + [(6, [6 / 8, 0.0])] * 9 + [(5, [5 / 8, n / 8]) for n in range(1, 40)]
    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 0", k=5)
    assert sorted((r["rank"], r.vec_id) for r in got.collect()) == [(1, 7), (2, 6), (3, 5), (4, 4), (5, 3)]


def test_licenses_come_from_the_nearest_folder(spark):
    files = [
        (1, "LICENSE", "Some words.\nReleased under the MIT License. More words."),
        (2, "a/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
        (3, "a/b/c.py", "print()"),
        (4, "d/e.py", None),
        (5, "a/f.py", "# This work is licensed under the GNU General Public License, version 3.\nx = 1"),
        (6, None, ""),
        (7, "g.py", "the license of this version " * 5000),
        (7, "g.py", "the license of this version " * 5000),
    ]
    rows = file_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    got = sorted((r.doc_id, r.license, r.license_folder) for r in rows)
    assert got[:5] == [(1, "MIT", None), (2, "Apache-2.0", None), (3, "Apache-2.0", "a"), (4, "MIT", ""), (5, "GPL-3.0", None)]
    assert got[5:] == [(6, None, None), (7, "MIT", ""), (7, "MIT", "")]


def test_whole_texts_headers_and_tags(spark):
    """Made-up files with the licences' own texts and headers."""

    def text(name):
        return (TEXTS_FOLDER / f"{name}.txt").read_text("utf-8")

    def comment(name, mark):
        return "".join(f"{mark} {line}\n" for line in text(name).splitlines())

    full = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "MIT", "Unlicense"]
    files = [(f"{name}/LICENSE-X", "Copyright (c) 2020 Some Body\n\n" + text(name), name) for name in full]
    files += [(f"{name}/a.py", "print()", name) for name in full]
    headers = ["AGPL-3.0", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"]
    files += [(f"h/{name}.py", "#!/bin/x\n# Copyright Some Body\n" + comment(name + ".header", "#") + "import os\n" * 99, name) for name in headers]
    files += [
        ("s/a.c", "/* " + text("BSD-2-Clause") + " */\nint main() { return other_words; }\n", "BSD-2-Clause"),
        ("s/b.c", "// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        ("s/c.c", "/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */", "GPL-2.0-only WITH Linux-syscall-note"),
        ("s/d.c", "\n" * 100_000 + "the licenses of others", None),
        ("u/UNLICENSE", text("Unlicense"), "Unlicense"),
        ("u/b.c", "", "Unlicense"),
        ("v/licensed.py", "# SPDX-License-Identifier: ISC", "ISC"),
        ("v/b.c", None, None),
    ]
    rows = [(i, path, content) for i, (path, content, _) in enumerate(files)]
    got = file_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {r.path: r.license for r in got} == {path: name for path, _, name in files}
