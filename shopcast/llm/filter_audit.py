"""Auditing how the filters of a corpus interact, in every order in which they could run.

Spark reduces the documents to counts per part and per set of failed filters. From these few
counts a decision diagram is built for each part, with one filter tested at each level. Swapping
neighbouring levels leads through all orders of the filters, and the path on which every filter
is passed shows what each step removes and keeps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.words import EVERY_BYTE, NOT_BLANK, hash_words, shingle_sets, text_buffer, text_slices
from shopcast.runtime import stored_copy

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
MARKUP = b"#$%&*|"

#: The filters of `filter_failures`: too few words, too repetitive, too many capitals, markup, a copy.
FILTERS = "ABCDE"

#: Counts of an audit: all documents, good ones and toxic ones.
COUNTS = ("documents", "good", "toxic")

_STEPS = [
    ("filter_order", pa.string()),
    ("step", pa.int32()),
    *((name, pa.int64()) for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")),
]


def filter_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every row of `docs` (doc_id, text, source) whether it fails each of the FILTERS.

    Columns: doc_id; part, the source or an empty string; a boolean for each filter; and good
    and toxic, 1 or 0, from `labels` (doc_id, quality, toxic). Words are what blanks part, a NULL
    text is an empty one. A copy has the text of a document with a smaller doc_id; a row without
    a doc_id is no copy and makes none. Labels that repeat a doc_id count if any of them does.
    """
    plain = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source"), F.lit("")).alias("part"),
        F.col("text").cast("string").alias("text"),
    )
    checked = stored_copy(
        plain.mapInArrow(_text_failures, "doc_id long, part string, digest binary, A boolean, B boolean, C boolean, D boolean"),
        "filter_failures",
    )
    originals = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *[F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    return (
        checked.join(originals.withColumn("original", F.lit(True)), ["doc_id", "digest"], "left")
        .join(marks, "doc_id", "left")
        .select(
            *["doc_id", "part", "A", "B", "C", "D"],
            (F.col("original").isNull() & F.col("doc_id").isNotNull()).alias("E"),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")],
        )
    )


def _text_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters that look at one text alone, and a digest by which copies are known."""
    for part in (part for batch in batches for part in text_slices(batch)):
        data, offsets = text_buffer(part.column("text"))
        words = hash_words(data, offsets, NOT_BLANK, fold=EVERY_BYTE)
        n_words, n_distinct = np.diff(words.offsets), np.diff(shingle_sets(words, 1)[1])

        def count(wanted: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(wanted)])[offsets])

        characters, capitals = count((data & 0xC0) != 0x80), count((data >= ord("A")) & (data <= ord("Z")))
        checks = (
            n_words < MIN_WORDS,
            100 * n_distinct < MIN_DISTINCT_PERCENT * n_words,
            100 * capitals > MAX_CAPITALS_PERCENT * characters,
            count(np.isin(data, list(MARKUP))) > 0,
        )
        digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("part"), pa.array(digests, pa.binary()), *map(pa.array, checks)],
            names=["doc_id", "part", "digest", *FILTERS[:4]],
        )


def audit_filters(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter removes at each step of every order, for each part.

    `failures` has the columns of `filter_failures`, with a boolean column for each letter of
    `filters`; NULL counts as passed. Per part, order and step: documents kept after the step and
    removed in it; redundant, those that fail its filter but were gone before; unique_fails, those
    that fail no other filter; good_lost and toxic_lost among the removed; and shapley, what its
    filter removes in all orders together. Orders grow with the factorial of the filters, so
    there should be eight of them at most. Without rows there are no parts.
    """
    mask = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    counts = failures.groupBy("part", mask.alias("failed")).agg(
        F.count("*").alias("documents"), *[F.sum(F.col(c).cast("long")).alias(c) for c in ("good", "toxic")]
    )

    def audit(key: tuple, rows: pa.Table) -> pa.Table:
        values = zip(*(rows.column(c).to_pylist() for c in COUNTS))
        steps = list(audit_steps(filters, dict(zip(rows.column("failed").to_pylist(), values))))
        columns = [pa.array(x, kind) for x, (_, kind) in zip(zip(*steps), _STEPS)]
        part = pa.array([key[0].as_py()] * len(steps), pa.string())
        return pa.Table.from_arrays([part, *columns], names=["part", *(name for name, _ in _STEPS)])

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name, _ in _STEPS[2:])
    return counts.groupBy("part").applyInArrow(audit, schema)


class CountDiagram:
    """A decision diagram of failed filters whose leaves are counts.

    Each level tests one filter and has a branch for those who pass and one for those who fail it.
    Equal subdiagrams are stored once, so a node stands for all sets of earlier failures after
    which the counts are the same.
    """

    def __init__(self, filters: str, counts: dict[int, tuple[int, ...]]):
        self.order = list(filters)
        self.totals: list[tuple[int, ...]] = []
        self.branches: list[tuple[int, int]] = []
        self._known: dict[tuple, int] = {}
        none = (0,) * len(next(iter(counts.values())))
        level = [self._leaf(counts.get(mask, none)) for mask in range(1 << len(filters))]
        while len(level) > 1:  # the last filter, tested at the lowest level, has the highest bit
            half = len(level) // 2
            level = [self._node(a, b) for a, b in zip(level[:half], level[half:])]
        self.root = level[0]

    def _leaf(self, total: tuple[int, ...]) -> int:
        return self._stored(("leaf", total), (-1, -1), total)

    def _node(self, passed: int, failed: int) -> int:
        total = tuple(map(sum, zip(self.totals[passed], self.totals[failed])))
        return self._stored((passed, failed), (passed, failed), total)

    def _stored(self, key: tuple, branches: tuple[int, int], total: tuple[int, ...]) -> int:
        if key not in self._known:
            self._known[key] = len(self.totals)
            self.branches.append(branches)
            self.totals.append(total)
        return self._known[key]

    def swap(self, level: int) -> None:
        """Test the filters of this level and the next in the other order."""
        self.order[level : level + 2] = reversed(self.order[level : level + 2])
        swapped: dict[int, int] = {}

        def rebuilt(node: int, above: int) -> int:
            if node not in swapped:
                passed, failed = self.branches[node]
                if above:
                    swapped[node] = self._node(rebuilt(passed, above - 1), rebuilt(failed, above - 1))
                else:
                    pairs = zip(self.branches[passed], self.branches[failed])
                    swapped[node] = self._node(*(self._node(a, b) for a, b in pairs))
            return swapped[node]

        self.root = rebuilt(self.root, level)

    def passing_path(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Each filter in order, with the counts of those kept and removed when all before were passed."""
        node = self.root
        for name in self.order:
            node, failed = self.branches[node]
            yield name, self.totals[node], self.totals[failed]


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places whose swaps with the next place lead, one after another, through all orders of n things."""
    if n < 2:
        return
    for i, other in enumerate([*adjacent_swaps(n - 1), None]):
        down = i % 2 == 0  # the last thing wanders to the front and back
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if other is not None:
            yield other + 1 if down else other


def audit_steps(filters: str, counts: dict[int, tuple[int, ...]]) -> Iterator[tuple]:
    """Rows of `audit_filters` for one part, from the counts of each set of failed filters."""
    diagram = CountDiagram(filters, counts)
    paths = {"".join(diagram.order): list(diagram.passing_path())}
    for level in adjacent_swaps(len(filters)):
        diagram.swap(level)
        paths["".join(diagram.order)] = list(diagram.passing_path())

    fails, alone, shares = {}, {}, dict.fromkeys(filters, 0)
    for path in paths.values():
        fails[path[0][0]] = path[0][2][0]
        alone[path[-1][0]] = path[-1][2][0]
        for name, _, removed in path:
            shares[name] += removed[0]
    for order, path in sorted(paths.items()):
        for step, (name, kept, removed) in enumerate(path, start=1):
            redundant = fails[name] - removed[0]
            yield order, step, kept[0], removed[0], redundant, alone[name], removed[1], removed[2], shares[name]
