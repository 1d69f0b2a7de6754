"""Byte-pair encoding of whole texts with a public vocabulary, and decoding.

The merges of a word are found with a segment tree over its adjacent pairs: the root holds the
leftmost pair of the lowest rank. Each merge changes three leaves and the paths above them, so
a word of n bytes takes O(n log n) steps even if it fills a whole text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WORD_END = "</w>"

#: Encoded words that a worker remembers.
REMEMBERED_WORDS = 1_000_000

#: Larger than any token id.
PAIR_BASE = 1 << 24

_NO_PAIR = 1 << 62


def load_vocabulary(spark: SparkSession, path: str | None = None) -> WordEncoder:
    """The encoder of a tokenizer file whose words end in WORD_END, read by Spark.

    The path defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    return WordEncoder(settings)


def encode_texts(docs: DataFrame, encoder: WordEncoder) -> DataFrame:
    """`docs` with the column `token_ids` of each text; NULL and empty texts have no ids.

    Other columns are kept; one named `token_ids` is replaced.
    """
    docs = docs.drop("token_ids")
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    schema = T.StructType([*docs.schema.fields]).add("token_ids", T.ArrayType(T.IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                ids = [encoder.encode(text.as_py() or "") for text in part.column("text")]
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
                lists = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
                )
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=schema.names)

    return docs.mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, encoder: WordEncoder) -> DataFrame:
    """`encoded` with the column `decoded`: the tokens of `token_ids` as text, joined by spaces.

    NULL ids are decoded as none. Other columns are kept; one named `decoded` is replaced.
    """
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(encoder)
    schema = T.StructType([*encoded.schema.fields]).add("decoded", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.tokens
        tokens = pa.array([known.get(i) for i in range(max(known) + 1)], pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                ids = part.column("token_ids")
                ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
                lists = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), tokens.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(lists, " ")], names=schema.names)

    return encoded.mapInArrow(decode, schema)


#: Texts that a task encodes at a time.
_ROWS = 256


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in printable else next(free)) for b in range(256)]


_SEPARATORS = regex.compile("[\x1c-\x1f]")


class WordEncoder(dict):
    """Maps a run between blanks to its token ids as bytes of 32-bit integers, encoding it when first asked."""

    def __init__(self, settings: dict):
        super().__init__()
        model = settings["model"]
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.tokens = {i: token for token, i in [*vocabulary.items(), *self.special.items()]}
        letters = _byte_letters()
        self.inner = [vocabulary[c] for c in letters]
        self.final = [vocabulary[c + WORD_END] for c in letters]
        #: Of two adjacent tokens: the rank of their merge and the token that it makes.
        self.merges = {
            vocabulary[a] * PAIR_BASE + vocabulary[b]: (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(model["merges"])
        }
        self._prepare()

    def _prepare(self) -> None:
        self.pieces = regex.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
        )
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def __reduce__(self):
        return _restored, ({k: v for k, v in self.__dict__.items() if k not in ("pieces", "specials")},)

    def encode(self, text: str) -> bytes:
        """The ids of a text: special tokens as they are written, the rest in lower case word by word."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        parts = self.specials.split(text) if self.specials else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(array("i", [self.special[part]]).tobytes())
            elif part:
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                # No word spans a blank. Python also splits at four control characters, which are none.
                chunks = self.pieces.findall(plain) if _SEPARATORS.search(plain) else plain.split()
                out += map(self.__getitem__, chunks)
        return b"".join(out)

    def __missing__(self, chunk: str) -> bytes:
        words = self.pieces.findall(chunk)
        if len(words) == 1:
            data = chunk.encode("utf-8")
            ids = [self.inner[b] for b in data[:-1]]
            ids.append(self.final[data[-1]])
            encoded = array("i", merge_pairs(ids, self.merges)).tobytes()
        else:
            encoded = b"".join(map(self.__getitem__, words))
        if len(chunk) < 64:
            self[chunk] = encoded
        return encoded


def _restored(state: dict) -> WordEncoder:
    encoder = WordEncoder.__new__(WordEncoder)
    encoder.__dict__.update(state)
    encoder._prepare()
    return encoder


def merge_pairs(ids: list[int], merges: dict[int, tuple[int, int]]) -> list[int]:
    """Merge the leftmost adjacent pair of the lowest rank until no pair can be merged.

    `merges` has the rank and the result of merging tokens a and b under a * PAIR_BASE + b.
    Leaf i of the tree stands for the pair of token i and the next one still there, as
    rank * n + i, so that the smallest value at the root names the pair to merge.
    """
    n = len(ids)
    if n < 2:
        return ids
    known = merges.get
    leaves = 1 << (n - 2).bit_length()
    tree = [_NO_PAIR] * (2 * leaves)
    at = leaves
    for a, b in zip(ids, ids[1:]):
        if merge := known(a * PAIR_BASE + b):
            tree[at] = merge[0] * n + at - leaves
        at += 1
    for i in range(leaves - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    while (best := tree[1]) != _NO_PAIR:
        i = best % n
        gone = after[i]
        ids[i] = token = known(ids[i] * PAIR_BASE + ids[gone])[1]
        ids[gone] = -1
        following = after[i] = after[gone]
        tree[leaves + i] = _NO_PAIR
        changed = [leaves + i]
        if following < n:
            before[following] = i
            tree[leaves + gone] = _NO_PAIR
            changed.append(leaves + gone)
            if merge := known(token * PAIR_BASE + ids[following]):
                tree[leaves + i] = merge[0] * n + i
        if (previous := before[i]) >= 0:
            merge = known(ids[previous] * PAIR_BASE + token)
            value = merge[0] * n + previous if merge else _NO_PAIR
            if tree[leaves + previous] != value:
                tree[leaves + previous] = value
                changed.append(leaves + previous)
        for at in changed:
            while at > 1:
                a, b = tree[at], tree[at ^ 1]
                at >>= 1
                least = a if a < b else b
                if tree[at] == least:
                    break
                tree[at] = least
    return [t for t in ids if t >= 0]
