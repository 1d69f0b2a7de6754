"""Finding and removing passages of benchmark items in training text.

The windows of all benchmark items are hashed into one sorted set that every task gets. Tasks
hash the word windows of their documents with array operations and compare the words of those
that hit. Benchmarks beyond a fixed size are scanned for in several passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from shopcast.llm.words import (
    FOLD_CASE,
    LETTERS_AND_DIGITS,
    Words,
    hash_words,
    mix,
    multipliers,
    text_buffer,
    text_slices,
)
from shopcast.runtime import materialize

WINDOW_WORDS = 10

#: Benchmark text that tasks hold at a time.
PASS_BYTES = 16 << 20

_COLUMNS = ("n_words", "hit_words", "hit_items")


def with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """`docs` with its words that lie in a passage of a benchmark item (item_id, text).

    Words are runs of ASCII letters, digits and all non-ASCII characters, with A-Z read as a-z.
    A passage is window_words words in a row; an item with fewer words is one passage. New
    columns: n_words; hit_words, sorted ranges (first, end) of word numbers; and hit_items, the
    distinct ids of the items found, without those that have none. NULL and empty texts on either side have no words.
    """
    docs = docs.drop(*_COLUMNS)
    ranges = T.ArrayType(T.StructType().add("first", "integer").add("end", "integer"))
    item_type = benchmark.schema["item_id"].dataType
    plain = docs.schema.fields
    schema = T.StructType([*plain]).add("n_words", "long").add("hit_words", ranges).add("hit_items", T.ArrayType(item_type))

    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / pass_bytes))
    items = benchmark.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)).alias("turn"))
    found = docs
    for turn in range(passes):
        rows = items.where(F.col("turn") == turn).collect()
        windows = BenchmarkWindows([(r.item_id, r.text) for r in rows], window_words, to_arrow_type(item_type))
        shared = docs.sparkSession.sparkContext.broadcast(windows)
        found = (materialize(found) if turn else found).mapInArrow(_scanner(shared, len(plain), schema.names), schema)
    return found


def without_hit_words(found: DataFrame) -> DataFrame:
    """The result of with_benchmark_hits with hit passages cut out of `text`, and without its columns.

    A passage is cut from the start of its first to the end of its last word.
    """
    kept = found.drop(*_COLUMNS)
    names = kept.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = text_buffer(part.column("text"))
                words = hash_words(data, offsets, LETTERS_AND_DIGITS)
                texts = part.column("text").to_pylist()
                for i, hits in enumerate(part.column("hit_words").to_pylist()):
                    if hits:
                        at, pieces = offsets[i], []
                        for hit in hits:
                            pieces.append(data[at : words.starts[words.offsets[i] + hit["first"]]])
                            at = words.ends[words.offsets[i] + hit["end"] - 1]
                        texts[i] = np.concatenate([*pieces, data[at : offsets[i + 1]]]).tobytes().decode("utf-8")
                columns = [pa.array(texts, pa.string()) if c == "text" else part.column(c) for c in names]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return found.mapInArrow(cut, kept.schema)


def _scanner(shared, n_plain: int, names: list[str]):
    """Add the hits of one pass to those that earlier passes found."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            for part in text_slices(batch):
                data, offsets = text_buffer(part.column("text"))
                words = hash_words(data, offsets, LETTERS_AND_DIGITS)
                n_words = np.diff(words.offsets)
                found = windows.find(data, words)
                hits: list[list[dict]] = []
                items: list[list] = []
                before = [part.column(c).to_pylist() for c in names[n_plain + 1 :] if part.num_columns > n_plain]
                for i in range(part.num_rows):
                    ranges, ids = found.get(i, ([], set()))
                    if before:
                        ranges = [*ranges, *((x["first"], x["end"]) for x in before[0][i])]
                        ids = ids.union(before[1][i])
                    hits.append([{"first": a, "end": b} for a, b in _merged(ranges)])
                    items.append(list(ids))
                new = [pa.array(n_words, pa.int64()), hits, items]
                types = [None, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])), pa.list_(windows.id_type)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:n_plain], new[0], *(pa.array(x, t) for x, t in zip(new[1:], types[1:]))], names=names
                )

    return scan


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


class BenchmarkWindows:
    """The hashed word windows of benchmark items, by their length."""

    def __init__(self, items: list[tuple], window_words: int, id_type: pa.DataType):
        self.ids, self.id_type = [i for i, _ in items], id_type
        self.data, offsets = text_buffer(pa.array([t for _, t in items], pa.string()))
        self.words = hash_words(self.data, offsets, LETTERS_AND_DIGITS)
        sizes = np.minimum(np.diff(self.words.offsets), window_words)
        owner = np.repeat(np.arange(len(items)), np.diff(self.words.offsets))
        #: For each length: sorted hashes, with the first word and the item of each.
        self.by_length = {}
        for length in np.unique(sizes[sizes > 0]).tolist():
            hashes, place = _windows(self.words, length)
            mine = sizes[owner[place]] == length
            hashes, place = hashes[mine], place[mine]
            order = np.argsort(hashes, kind="stable")
            seen = np.zeros(1 << 20, dtype=bool)
            seen[hashes >> np.uint64(44)] = True
            self.by_length[length] = (hashes[order], place[order], owner[place][order], seen)

    def find(self, data: np.ndarray, words: Words) -> dict[int, tuple[list[tuple[int, int]], set]]:
        """Of each text with hits: the ranges of its words in windows, and the ids of the items."""
        found: dict[int, tuple[list[tuple[int, int]], set]] = {}
        for length, (known, starts, items, seen) in self.by_length.items():
            hashes, place = _windows(words, length)
            maybe = np.flatnonzero(seen[hashes >> np.uint64(44)])
            low = np.searchsorted(known, hashes[maybe], side="left")
            high = np.searchsorted(known, hashes[maybe], side="right")
            hit = high > low
            texts = np.searchsorted(words.offsets, place[maybe[hit]], side="right") - 1
            for at, a, b, i in zip(place[maybe[hit]].tolist(), low[hit].tolist(), high[hit].tolist(), texts.tolist()):
                mine = _spelled(data, words, at, length)
                for k in range(a, b):
                    if mine == _spelled(self.data, self.words, int(starts[k]), length):
                        ranges, ids = found.setdefault(i, ([], set()))
                        first = at - int(words.offsets[i])
                        ranges.append((first, first + length))
                        if self.ids[items[k]] is not None:
                            ids.add(self.ids[items[k]])
        return found


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all `length` words in a row within one text, and the first word of each."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for j, factor in enumerate(multipliers(length, seed=4)):
        total += words.hashes[j : j + n] * factor
    fits = np.ones(len(words.hashes) + length, dtype=bool)
    ends = words.offsets[1:]
    for j in range(1, length):
        fits[ends[ends >= j] - j] = False
    place = np.flatnonzero(fits[:n])
    return mix(total[place]), place


def _spelled(data: np.ndarray, words: Words, first: int, length: int) -> list[bytes]:
    return [FOLD_CASE[data[words.starts[w] : words.ends[w]]].tobytes() for w in range(first, first + length)]
