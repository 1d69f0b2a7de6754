"""Encoding and decoding agree with the tokenizers library token for token."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopcast.llm.bpe import decode_texts, encode_texts, load_vocabulary, merge_pairs

#: Made-up texts with control strings, rare characters and words as long as the text.
TEXTS = [
    None,
    "",
    " \n",
    "<|endoftext|>Hello'S  wor<|startoftext|>ld, 's I'LL 1234 --'s don't",
    "İstanbul ΟΔΟΣ é é ﬁ ① ½ Ⅷ ٣ \x1c \x85 \x00 a​b c\xa0𝒳 😀",
    "ab" * 20_000 + "'" * 50,
    "the the the of and",
]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_equals_the_library(spark, reference, small_dir):
    encoder = load_vocabulary(spark)
    corpus = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS + corpus)], "doc_id int, text string, decoded string")
    for row in decode_texts(encode_texts(docs, encoder), encoder).collect():
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), encoder).collect() == []
    missing = spark.createDataFrame([(None,), ([],)], "token_ids array<int>")
    assert [r.decoded for r in decode_texts(missing, encoder).collect()] == ["", ""]


def test_merges_equal_repeated_scans():
    rng = np.random.default_rng(0)
    pairs = [(a, b) for a in range(12) for b in range(12)]
    for _ in range(200):
        rng.shuffle(pairs)
        merges = {a * (1 << 24) + b: (rank, int(rng.integers(12))) for rank, (a, b) in enumerate(pairs[:40])}
        ids = rng.integers(0, 12, rng.integers(1, 30)).tolist()
        expected = list(ids)
        while ranked := [(merges[k][0], i) for i, (a, b) in enumerate(zip(expected, expected[1:])) if (k := a * (1 << 24) + b) in merges]:
            i = min(ranked)[1]
            expected[i : i + 2] = [merges[expected[i] * (1 << 24) + expected[i + 1]][1]]
        assert merge_pairs(list(ids), merges) == expected
