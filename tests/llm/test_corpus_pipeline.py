"""Each stage of the corpus pipeline drops what it is for and keeps clean documents and further columns."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import (
    STAGES,
    deduplicate_lines,
    drop_benchmark_documents,
    drop_near_duplicates,
    encode_documents,
    identify_language,
)

#: `score`, `removed_lines` and `hit_words` are also names of columns that operators add.
COLUMNS = (
    "doc_id long, source string, lang string, text string, n_chars long, score string, removed_lines int, hit_words int"
)


def documents(spark, texts):
    """Made-up documents from (doc_id, text) or (doc_id, text, lang)."""
    rows = [(d, "web", *(lang or [None]), t, None if t is None else len(t), f"s{d}", 7, 8) for d, t, *lang in texts]
    return spark.createDataFrame(rows, COLUMNS)


def kept_ids(docs, result):
    """The ids that a stage kept, after a look at its columns."""
    assert result.columns == docs.columns
    rows = result.collect()
    assert all((r.score, r.removed_lines, r.hit_words) == (f"s{r.doc_id}", 7, 8) for r in rows)
    return sorted((r.doc_id for r in rows), key=lambda i: (i is None, i))


def test_copies_leave_no_fragments(spark):
    """Made-up documents: a text of short and long lines, two copies, and a text that shares one line."""
    text = "Title\n\nthis line has more than six words\n　\r\nShort end."
    docs = documents(spark, [(1, text), (2, text), (3, "\t\n" + text + "\n"), (4, "Title\nnew"), (5, " "), (6, None), (7, "")])
    result = deduplicate_lines(spark, docs, "")
    assert kept_ids(docs, result) == [1, 4, 5, 6, 7]
    got = {r.doc_id: (r.text, r.n_chars) for r in result.collect()}
    assert got == {1: (text, len(text)), 4: ("new", 3), 5: (" ", 1), 6: (None, None), 7: ("", 0)}


def test_texts_without_language_go(spark):
    """Made-up sentences in two languages."""
    rng = random.Random(4)
    words = {"en": "the house that was with them and this thing would".split(), "fi": "talo joka oli heidän kanssaan ja tämä äiti yö".split()}
    clean = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i in range(40) for lang in [("en", "fi")[i % 2]]]
    docs = documents(spark, [*clean, (90, None), (91, ""), (92, "12 + 3?"), (93, None, "en")])
    assert kept_ids(docs, identify_language(spark, docs, "")) == list(range(40))


def test_one_document_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(60)]
    near, far = [*words[:30], "other", *words[31:]], [*words[:10], "x", *words[11:30], "y", *words[31:50], "z", *words[51:]]
    texts = [(3, words), (5, near), (8, words), (9, far), (10, words[::-1]), (10, words[::-1]), (None, words)]
    docs = documents(spark, [*((d, " ".join(t)) for d, t in texts), (20, None), (21, ""), (22, "")])
    assert kept_ids(docs, drop_near_duplicates(spark, docs, "")) == [3, 9, 10, 10, 20, 21, 22, None]


def test_benchmark_passages_go(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(1, f"Before. {item.title()}!"), (2, item[:40]), (3, "clean"), (4, None), (5, ""), (6, "long " * 50_000 + item)]
    docs = documents(spark, texts)
    assert kept_ids(docs, drop_benchmark_documents(spark, docs, str(tmp_path))) == [2, 3, 4, 5]


def test_tokens_of_odd_texts(spark):
    rows = encode_documents(spark, documents(spark, [(1, "some words"), (2, None), (3, ""), (3, "")]), "").collect()
    assert sorted((r.doc_id, r.n_tokens > 0, len(r.token_ids) == r.n_tokens) for r in rows) == [
        (1, True, True), (2, False, True), (3, False, True), (3, False, True)
    ]


@pytest.mark.parametrize("stage", [function for _, function in STAGES])
def test_empty_table(spark, small_dir, stage):
    assert stage(spark, documents(spark, []), small_dir).collect() == []
