"""Cutting out passages that stand in an earlier document, found by sorting suffixes.

1. Of texts that are equal as a whole, only the one with the smallest doc_id goes on.
2. Each window of match_bytes bytes has a seed: the short string in it with the lowest hash. Equal
   windows have equal seeds, so only windows around a seed of several documents can repeat.
3. The surroundings of these seeds are brought together by seed. There the suffixes that begin with
   a window are sorted by merging. Prefix hashes and a binary search find how far two suffixes
   agree, and the order is then verified byte by byte. Equal neighbours are repeats.

Windows overlap, but a text is sent on only around shared seeds, and each distinct surrounding once
per batch of documents, however many copies a passage has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shopcast.llm.words import mix, multipliers, text_buffer, text_slices

MATCH_BYTES = 50
SEED_BYTES = 20

#: Bytes whose seeds are searched at a time, a million at most.
BLOCK_BYTES = 1 << 20

#: Suffixes that are sorted at a time, or all those around one seed.
SORTED_SUFFIXES = 500_000

_VALUES = multipliers(256, seed=5)
_PLACES = multipliers(1100, seed=6)


def cut_repeated_passages(
    docs: DataFrame, match_bytes: int = MATCH_BYTES, seed_bytes: int = SEED_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """For each row of `docs` (doc_id, text): doc_id, n_bytes, `cut` (ranges of bytes) and `kept` (the other bytes).

    A byte is cut if it lies in a string of match_bytes bytes that also stands in a document with
    a smaller doc_id. Texts are compared as UTF-8 bytes as they were before any cut, so `kept` may
    begin or end within a character. NULL texts are empty. Rows without a doc_id are neither cut
    nor compared, and rows that repeat a doc_id don't make each other repeats. match_bytes is at
    most 63 more than seed_bytes. Other columns are ignored.
    """
    finder = PassageFinder(match_bytes, seed_bytes, block_bytes)
    # Without needless aliases Spark sees that all joins below read the same texts, and shuffles them once.
    is_long = docs.schema["doc_id"].dataType == LongType()
    docs = docs.select("doc_id" if is_long else F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where("doc_id IS NOT NULL")
    text_id = F.xxhash64("text").alias("text_id")  # tells apart the texts of a doc_id that is repeated

    originals = (
        known.where(F.octet_length("text") >= match_bytes)
        .select("doc_id", text_id, F.unhex(F.sha2("text", 256)).alias("digest"))
        .groupBy("digest", "text_id")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_set("text_id").alias("originals"))
    )
    is_original = F.array_contains("originals", F.xxhash64("text"))
    seeds = known.join(originals, "doc_id").where(is_original).select("doc_id", "text").mapInArrow(finder.seeds, _SEEDS)
    surroundings = known.join(_shared_seeds(seeds), "doc_id").select("doc_id", "text", "seeds")
    found = (
        surroundings.mapInArrow(finder.surroundings, _SURROUNDINGS)
        .repartition("place")
        .sortWithinPartitions("place", "surrounding", "doc_id")
        .mapInArrow(finder.repeats, _FOUND)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("name", "windows")).alias("found"))
    )
    copied = F.coalesce(F.octet_length("text") >= match_bytes, F.lit(False)) & ~F.coalesce(is_original, F.lit(False))
    marked = known.join(originals, "doc_id", "left").join(found, "doc_id", "left")
    marked = marked.select("doc_id", "text", copied.alias("copied"), "found").union(
        docs.where("doc_id IS NULL").select("doc_id", "text", F.lit(False), F.lit(None))
    )
    return marked.mapInArrow(finder.cut, "doc_id long, n_bytes long, cut array<struct<first: int, end: int>>, kept binary")


_SEEDS = "place long, seed long, doc_id long"
_SURROUNDINGS = "place long, name long, doc_id long, before int, surrounding binary"
_FOUND = "doc_id long, name long, windows long"


def _shared_seeds(seeds: DataFrame) -> DataFrame:
    """Per document the seeds that other documents have, too."""
    same = Window.partitionBy("place", F.col("seed").isNull())
    return (
        seeds.select("*", F.min("doc_id").over(same).alias("least"), F.max("doc_id").over(same).alias("most"))
        .where("seed IS NOT NULL OR least < most")
        .groupBy("doc_id")
        .agg(F.collect_list(F.coalesce("seed", "place")).alias("seeds"))
    )


class PassageFinder:
    """The steps of the search that look at texts, each over a stream of Arrow batches."""

    def __init__(self, match_bytes: int, seed_bytes: int, block_bytes: int):
        if not 0 <= match_bytes - seed_bytes < 64 or match_bytes > 1000:
            raise ValueError("match_bytes must be 1,000 at most and 0 to 63 more than seed_bytes")
        self.match_bytes, self.seed_bytes, self.block_bytes = match_bytes, seed_bytes, block_bytes

    def seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct seeds of each document.

        A seed that several documents of a part have is known to be shared. It goes on for each of
        them under a place of its own, and only once under the seed, to be met by other parts.
        """
        for part in (part for batch in batches for part in text_slices(batch)):
            runs = self._runs(*text_buffer(part.column("text")))
            docs, seeds = part.column("doc_id").to_numpy()[runs.text], runs.seed.view(np.int64)
            order = np.lexsort((docs, seeds))
            docs, seeds = docs[order], seeds[order]
            new_seed = _changes(seeds)
            distinct = new_seed | _changes(docs)
            docs, seeds, new_seed = docs[distinct], seeds[distinct], new_seed[distinct]
            shared = ~(new_seed & np.append(new_seed[1:], True))
            yield _batch(_SEEDS, docs[shared], seeds[shared], docs[shared])
            # In the order of documents these many rows compress better.
            sent = np.flatnonzero(new_seed)
            sent = sent[np.argsort(docs[sent], kind="stable")]
            yield _batch(_SEEDS, seeds[sent], pa.nulls(len(sent), pa.int64()), docs[sent])

    def surroundings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of all windows around each shared seed.

        Of equal surroundings in one part, only that of the smallest doc_id goes on. The others are
        known to repeat it. They keep a name, by which `cut` knows them, instead of their bytes.
        """
        for part in (part for batch in batches for part in text_slices(batch)):
            data, offsets = text_buffer(part.column("text"))
            runs = self._runs(data, offsets)
            lists = part.column("seeds")
            owner = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            shared = _with_row(lists.flatten().to_numpy().view(np.uint64), owner)
            runs = runs.where(np.isin(_with_row(runs.seed, runs.text), shared))
            names, content, sizes = self._named(data, runs)
            docs = part.column("doc_id").to_numpy()[runs.text]
            order = np.lexsort((docs, names))
            new_name = _changes(names[order])
            sent, known = np.sort(order[new_name]), order[~new_name & _changes(docs[order])]
            values = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(sizes), [None, pa.py_buffer(np.append(0, np.cumsum(sizes))), pa.py_buffer(content)]
            )
            before = (runs.place - runs.first).astype(np.int32)
            no_names, no_bytes = pa.nulls(len(sent), pa.int64()), pa.nulls(len(known), pa.binary())
            content = values.take(pa.array(sent)).cast(pa.binary())
            yield _batch(_SURROUNDINGS, runs.seed.view(np.int64)[sent], no_names, docs[sent], before[sent], content)
            yield _batch(_SURROUNDINGS, docs[known], names.view(np.int64)[known], docs[known], before[known], no_bytes)

    def repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of surroundings sorted by place, bytes and doc_id, the windows that earlier documents have.

        The distinct surroundings of one seed are held until the next seed begins.
        """
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            named = rows.column("surrounding").is_null()
            known = rows.filter(named)
            yield _batch(_FOUND, *(known.column(c).to_numpy() for c in ("doc_id", "name")), _every_window(known.num_rows))
            rows = rows.filter(pc.invert(named))
            rows = pa.concat_tables([held, rows]).combine_chunks() if held else rows.combine_chunks()
            if not rows.num_rows:
                continue
            place, docs, content = (rows.column(c) for c in ("place", "doc_id", "surrounding"))
            place, docs = place.to_numpy(), docs.to_numpy()
            new = _changes(place)
            new[1:] |= pc.not_equal(content.slice(1), content.slice(0, len(docs) - 1)).to_numpy()
            copy = docs > _first_of_run(docs, new)
            yield self._found(rows.filter(pa.array(copy)), _every_window(int(copy.sum())))
            rows = rows.filter(pa.array(~copy))
            complete = int(np.searchsorted(place[~copy], place[-1]))
            yield self._sorted_repeats(rows.slice(0, complete))
            held = rows.slice(complete)
        if held:
            yield self._sorted_repeats(held)

    def _sorted_repeats(self, rows: pa.Table) -> pa.RecordBatch:
        if rows.num_rows < 2:
            return self._found(rows.slice(0, 0), _every_window(0))
        data, offsets = _bytes(rows.column("surrounding").combine_chunks())
        n_windows = np.diff(offsets) - self.match_bytes + 1
        row = np.repeat(np.arange(rows.num_rows), n_windows)
        number = _counted(n_windows)
        # Equal windows have their seed in the same place, so only such windows are compared.
        seed = np.cumsum(_changes(rows.column("place").to_numpy())) - 1
        group = seed[row] * 64 + rows.column("before").to_numpy()[row] - number
        several = np.flatnonzero(np.bincount(group)[group] > 1)
        docs = rows.column("doc_id").to_numpy()
        order = several[np.lexsort((docs[row[several]], group[several]))]
        windows = np.zeros(rows.num_rows, dtype=np.int64)
        bounds = np.append(np.flatnonzero(_changes(group[order])), len(order))
        while len(bounds) > 1:
            n = max(1, int(np.searchsorted(bounds, bounds[0] + SORTED_SUFFIXES, side="right")) - 1)
            mine = order[bounds[0] : bounds[n]]
            place, new = sort_suffixes(data, offsets[row[mine]] + number[mine], group[mine], self.match_bytes)
            mine = mine[place]
            mine = mine[docs[row[mine]] > _first_of_run(docs[row[mine]], new)]
            np.bitwise_or.at(windows, row[mine], np.int64(1) << number[mine])
            bounds = bounds[n:]
        found = np.flatnonzero(windows)
        return self._found(rows.take(pa.array(found)), windows[found])

    def _found(self, rows: pa.Table, windows: np.ndarray) -> pa.RecordBatch:
        data, offsets = _bytes(rows.column("surrounding").combine_chunks())
        names = _names(data, np.diff(offsets), rows.column("before").to_numpy())
        return _batch(_FOUND, rows.column("doc_id").to_numpy(), names.view(np.int64), windows)

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Take the windows that were found out of the texts, and all of a text that is a copy."""
        for part in (part for batch in batches for part in text_slices(batch)):
            data, offsets = text_buffer(part.column("text"))
            gone = np.repeat(part.column("copied").to_numpy(zero_copy_only=False), np.diff(offsets))
            lists = part.column("found")
            if len(lists.flatten()):
                gone |= self._covered(data, offsets, lists)
            starts = np.flatnonzero(gone & (~np.append(False, gone[:-1]) | _marks(offsets[:-1], len(gone))))
            ends = np.flatnonzero(gone & (~np.append(gone[1:], False) | _marks(offsets[1:] - 1, len(gone)))) + 1
            text = np.searchsorted(offsets, starts, side="right") - 1
            ranges = pa.StructArray.from_arrays(
                [pa.array((x - offsets[text]).astype(np.int32)) for x in (starts, ends)], names=["first", "end"]
            )
            places = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            n_kept = np.append(0, np.cumsum(~gone))[offsets]
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), part.num_rows, [None, pa.py_buffer(n_kept), pa.py_buffer(data[~gone])]
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(places, ranges), kept.cast(pa.binary())],
                names=["doc_id", "n_bytes", "cut", "kept"],
            )

    def _covered(self, data: np.ndarray, offsets: np.ndarray, lists: pa.ListArray) -> np.ndarray:
        owner = np.repeat(np.arange(len(lists)), pc.fill_null(lists.value_lengths(), 0).to_numpy())
        name, windows = (c.to_numpy() for c in lists.flatten().flatten())
        names = _with_row(name.view(np.uint64), owner)
        order = np.argsort(names)
        runs = self._runs(data, offsets)
        runs = runs.where(np.isin(runs.text, owner))
        mine = _with_row(self._named(data, runs)[0], runs.text)
        at = np.minimum(np.searchsorted(names[order], mine), len(order) - 1)
        hit = names[order[at]] == mine
        runs, windows = runs.where(hit), windows[order[at[hit]]]
        starts = [runs.first[(windows >> i & 1 == 1) & (runs.first + i <= runs.last)] + i for i in range(64)]
        starts = np.concatenate(starts)
        n = len(data) + 1
        return np.cumsum(np.bincount(starts, minlength=n) - np.bincount(starts + self.match_bytes, minlength=n))[:-1] > 0

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> Runs:
        """Runs of neighbouring windows that have one seed in common."""
        outside = np.zeros(len(data) + 1, dtype=np.int32)
        np.add.at(outside, np.maximum(offsets[1:] - self.match_bytes + 1, offsets[:-1]), 1)
        np.add.at(outside, offsets[1:], -1)
        inside = np.cumsum(outside)[:-1] == 0
        place_bits = np.uint64((1 << 21) - 1)
        found = [(np.empty(0, dtype=np.int64),) * 3 + (np.empty(0, dtype=np.uint64),)]
        a = 0
        while a < len(data):
            starts = np.flatnonzero(inside[a : a + self.block_bytes])
            if not len(starts):
                a += self.block_bytes
                continue
            hashes = mix(_string_hashes(_VALUES[data[a : a + self.block_bytes + self.match_bytes - 1]], self.seed_bytes))
            # The seed is the string with the lowest hash, and the first of equal ones.
            lowest = (hashes & ~place_bits) | np.arange(len(hashes), dtype=np.uint64)
            lowest = _sliding_minimum(lowest, self.match_bytes - self.seed_bytes + 1)
            place = (lowest[starts] & place_bits).astype(np.int64)
            first = np.flatnonzero(_changes(place))
            last = np.append(first[1:], len(starts)) - 1
            # The last run may go on in the next block, which therefore begins with it.
            again = int(starts[first[-1]])
            whole = slice(None, -1) if again and a + self.block_bytes < len(data) else slice(None)
            # 48 bits tell seeds apart well enough, and take less room.
            seed = hashes[place[first[whole]]] >> np.uint64(16)
            found.append((starts[first[whole]] + a, starts[last[whole]] + a, place[first[whole]] + a, seed))
            a += again if whole.stop else self.block_bytes
        first, last, place, seed = (np.concatenate(c) for c in zip(*found))
        return Runs(first, last, place, seed, np.searchsorted(offsets, first, side="right") - 1)

    def _named(self, data: np.ndarray, runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The names of the surroundings of some runs, the bytes of all of them, and their sizes."""
        sizes = runs.last - runs.first + self.match_bytes
        content = data[np.repeat(runs.first, sizes) + _counted(sizes)]
        return _names(content, sizes, runs.place - runs.first), content, sizes


def _counted(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... up to each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _names(content: np.ndarray, sizes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Hashes of surroundings, whose bytes stand one after another, and of their seeds' places."""
    if not len(sizes):
        return np.empty(0, dtype=np.uint64)
    totals = np.add.reduceat(_VALUES[content] * _PLACES[_counted(sizes)], np.cumsum(sizes) - sizes)
    return mix(totals + (sizes * 64 + before).astype(np.uint64))


def _every_window(n: int) -> np.ndarray:
    """The bits of all windows, for n surroundings that earlier documents have as a whole."""
    return np.full(n, -1, dtype=np.int64)


class Runs(NamedTuple):
    """First and last window, place and hash of the seed, and number of the text."""

    first: np.ndarray
    last: np.ndarray
    place: np.ndarray
    seed: np.ndarray
    text: np.ndarray

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(*(x[chosen] for x in self))


def sort_suffixes(data: np.ndarray, begins: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of `data` within their groups by their first `length` bytes.

    Returns the order, in which equal suffixes stay as they were, and whether each suffix differs
    from the one before. Groups stand one after another. Should two different strings have had the
    same hash, the order shows it, and the suffixes are sorted again with other hashes.
    """
    first = np.flatnonzero(_changes(group))
    sizes = np.diff(np.append(first, len(group)))
    low, high = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    seed = 7
    while True:
        order = _merge_sort(PrefixHashes(data, length, seed), begins, low, high)
        differs = strings[begins[order[1:]]] != strings[begins[order[:-1]]]
        place = np.argmax(differs, axis=1)
        new = differs[np.arange(len(place)), place]
        falls = data[begins[order[1:]] + place] < data[begins[order[:-1]] + place]
        same_group = low[1:] == low[:-1]
        if not np.any(new & falls & same_group):
            return order, np.append(True, new | ~same_group)
        seed += 1


class PrefixHashes:
    """Polynomial hashes of all prefixes, from which that of any substring follows."""

    def __init__(self, data: np.ndarray, length: int, seed: int):
        base = int(multipliers(1, seed)[0])
        self.data, self.length = data, length
        self.totals = np.append(np.uint64(0), np.cumsum(multipliers(256, seed + 100)[data] * _powers(base, len(data))))
        self.inverse = _powers(pow(base, -1, 1 << 64), len(data))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes, up to `length`, the suffixes at a and at b have in common."""
        agreed = np.zeros(len(a), dtype=np.int64)
        from_a, from_b, to_a, to_b = self.totals[a], self.totals[b], self.inverse[a], self.inverse[b]
        step = 1 << (self.length.bit_length() - 1)
        while step:
            longer = np.minimum(agreed + step, self.length)
            same = (self.totals[a + longer] - from_a) * to_a == (self.totals[b + longer] - from_b) * to_b
            agreed = np.where(same, longer, agreed)
            step //= 2
        return agreed

    def compared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Negative where the suffix at a comes before that at b, 0 where they agree."""
        agreed = self.common(a, b)
        last = np.minimum(agreed, self.length - 1)
        return np.where(agreed < self.length, self.data[a + last].astype(np.int16) - self.data[b + last], 0)


def _merge_sort(hashes: PrefixHashes, begins: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The sorted order of suffixes within low to high, by merging runs of doubled length.

    All runs are merged at once: each suffix finds its place in the neighbouring run by bisection.
    """
    order, run = np.arange(len(begins)), 1
    while len(mine := np.flatnonzero(high - low > run)):
        number = (mine - low[mine]) // run
        other = low[mine] + (number ^ 1) * run
        a, b = np.zeros(len(mine), dtype=np.int64), np.clip(high[mine] - other, 0, run)
        is_later = number & 1  # of equal suffixes, that of the earlier run stays in front
        while len(searched := np.flatnonzero(a < b)):
            middle = (a[searched] + b[searched]) // 2
            theirs = begins[order[other[searched] + middle]]
            before = hashes.compared(theirs, begins[order[mine[searched]]]) < is_later[searched]
            a[searched] = np.where(before, middle + 1, a[searched])
            b[searched] = np.where(before, b[searched], middle)
        order[mine - is_later * run + a] = order[mine].copy()
        run *= 2
    return order


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2 ** 64."""
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _string_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hashes of all strings of this length, put together from those of doubled lengths."""
    base = int(_PLACES[0])
    total, done, size = np.zeros(len(values), dtype=np.uint64), 0, 1
    while size <= length:
        factor = np.uint64(pow(base, size, 1 << 64))
        if length & size:
            n = len(values) - done
            total = total[:n] * factor + values[done : done + n]
            done += size
        values, size = values[:-size] * factor + values[size:], size * 2
    return total


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    left = width - size
    return np.minimum(values[: len(values) - left], values[left:])


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before."""
    changes = np.ones(len(values), dtype=bool)
    changes[1:] = values[1:] != values[:-1]
    return changes


def _first_of_run(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each value the first of its run; `begins` is true where a run begins."""
    return values[np.flatnonzero(begins)[np.cumsum(begins) - 1]]


def _marks(places: np.ndarray, n: int) -> np.ndarray:
    marks = np.zeros(n + 1, dtype=bool)
    marks[places] = True
    return marks[:n]


def _with_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal for equal values of the same row."""
    return mix(values + mix(rows.astype(np.uint64) + np.uint64(1)))


def _bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[: len(values) + 1]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _batch(schema: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in schema.split(", ")])

