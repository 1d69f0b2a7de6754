"""Held-out accuracy of the language network, and personal data against plain patterns."""

from __future__ import annotations

import random
import re

import numpy as np

from shopcast.llm.language import LanguageNetwork, labelled_sample, train, with_language
from shopcast.llm.personal_data import KINDS, PersonalDataFinder, with_personal_data


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text", "lang")
    network = train(labelled_sample(docs.where("doc_id % 4 <> 0"), per_language=60), steps=150)
    rows = with_language(docs.where("doc_id % 4 = 0 AND lang IS NOT NULL"), network).collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows)
    odd = [(None, 1.0), ("", 1.0), ("123 ?! \n", 1.0), ("x" * 100_000, 1.0), ("the of and " * 40_000, 1.0)]
    got = with_language(spark.createDataFrame(odd, "text string, score double"), network).collect()
    assert [r.lang_pred == "und" for r in got] == [True, True, True, False, False]
    assert all(0 <= r.score <= 1 for r in got)
    assert with_language(docs.limit(0), network).collect() == []


def test_gradients_equal_finite_differences():
    """Every weight of a small network that made-up bytes reach, in segments of several lengths."""
    rng = np.random.default_rng(3)
    network = LanguageNetwork(["a", "b", "c"], hidden=2)
    network.weights = {name: values.astype(np.float64) for name, values in network.weights.items()}
    lengths, label = np.array([1, 4, 7, 7]), np.array([0, 2, 1, 0])
    codes = np.where(np.arange(7) < lengths[:, None], rng.integers(1, 6, (4, 7)), 0).astype(np.uint8)

    def loss():
        probability = network._run(codes, lengths)[0][:, np.arange(4), label]
        return -np.log(probability)[np.arange(7)[:, None] < lengths].sum() / lengths.sum()

    for name, slopes in network.gradients(codes, lengths, label).items():
        values = network.weights[name]
        for at in np.ndindex(*values.shape):
            if name == "byte" and at[1] > 6:
                assert slopes[at] == 0
                continue
            start = values[at]
            values[at] = start + 1e-5
            above = loss()
            values[at] = start - 1e-5
            below = loss()
            values[at] = start
            assert abs(slopes[at] - (above - below) / 2e-5) < 1e-7, (name, at)


def test_training_on_nothing(spark):
    docs = spark.createDataFrame([("one", None)], "text string, lang string").selectExpr("1L AS doc_id", "*")
    assert with_language(docs, train(labelled_sample(docs))).first().lang_pred == "und"


def luhn(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits))
    return 12 <= len(digits) <= 19 and total % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= sum(map(str.isdigit, t)) <= 15),
}


def test_spans_equal_plain_patterns():
    """Random made-up strings of digits, signs and letters."""
    rng = random.Random(1)
    finder = PersonalDataFinder()
    for alphabet in ("0123456789.. @+-()ab%", "012.@a+ -", "4242 -"):
        for _ in range(4000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(90)))
            expected = [
                (m.start(), KINDS.index(kind), m.end())
                for kind, (pattern, valid) in PATTERNS.items()
                for m in re.finditer(pattern, text)
                if valid(m[0])
            ]
            got = [(s.start, KINDS.index(s.kind), s.end) for s in finder.spans(text) if s.kind in PATTERNS]
            assert got == sorted(expected), text


def test_added_kinds_and_odd_rows(spark):
    """The account number and login are made up."""
    text = "é IBAN: GB82 WEST 1234 5698 7654 32, see https://ann:secret@example.com/x account 12"
    rows = [(text, 1), (None, 1), ("", 1), ("4" * 200_000, 1)]
    got = [r.spans for r in with_personal_data(spark.createDataFrame(rows, "text string, spans int")).collect()]
    assert [(s.kind, text[s.start : s.end]) for s in got[0] if s.kind not in PATTERNS] == [
        ("account", "GB82 WEST 1234 5698 7654 32"),
        ("login", "ann:secret@example.com"),
    ]
    assert got[1:] == [[], [], []]
