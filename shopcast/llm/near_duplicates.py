"""Joining documents whose sets of word n-grams have a high Jaccard similarity.

1. Documents with equal sets form one class, and only its smallest doc_id goes on.
2. Of each set only its smallest n-grams by hash are compared at first, just so many that two similar
   sets have several of them in common. Documents that share fewer with others are done.
3. In a large table most n-grams occur in several documents by chance. So the rest are compared by whole
   parts of their sets, cut so small that similar sets have some parts that are exactly the same.
4. Of those that share parts, the ones go on that have enough n-grams in common with any others. They are
   gathered into families by their rarest common n-grams, so a passage that many documents quote does not
   bring these together.
5. Within a family an index of n-grams finds, for one set at a time, the documents that occur
   often enough on the inverted lists of its n-grams. Only these are compared exactly.

Every pair at or above the similarity meets in a family, so no link is lost. Work grows with
the number of documents and links, not with the square of a group of copies.
"""

from __future__ import annotations

import bisect
import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.llm.components import connected_components
from shopcast.llm.tables import broadcast_if_small
from shopcast.llm.words import NOT_BLANK, hash_words, mix, shingle_sets, text_buffer, text_slices
from shopcast.runtime import materialize, stored_copy

#: Similar sets share a key, and another one for each so many elements that they have in common. With a
#: smaller number there are more keys, but fewer documents that share enough of them by chance.
ELEMENTS_PER_SHARED_KEY = 32

#: Similar sets have two parts in common, and another one for each so many elements that may differ. With a
#: smaller number there are more parts, but fewer sets with so many empty parts that they can't be judged.
DIFFERENCES_PER_SPARE_PART = 8

#: Text that one search task holds; larger families are searched in several parts.
FAMILY_PART_BYTES = 8 << 20

#: Cost of looking a set up on a long list, next to that of an entry of a merged list. The lower it
#: is, the more lists are put aside.
LONG_LIST_COST = 0.01


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 3,
    similarity: float = 0.9,
    part_bytes: int = FAMILY_PART_BYTES,
) -> DataFrame:
    """Columns doc_id, n_shingles and component_id for every row of `docs` (doc_id, text).

    Texts are lower-cased (A-Z) and cut at blanks. Two documents link when their sets of
    distinct word n-grams have at least this Jaccard similarity; component_id is the smallest
    doc_id reachable by links. A text of fewer words than an n-gram is one n-gram; NULL, empty
    and blank texts have none and link with nothing. Rows that repeat a doc_id are taken as
    one document, and rows without a doc_id keep a NULL component_id. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    per_mille = round(similarity * 1000)

    sketches = stored_copy(docs.mapInArrow(_sketcher(shingle_words), _SKETCH), "shingle_sketches")
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = filled.groupBy(same_set).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    classes = broadcast_if_small(stored_copy(classes, "equal_sets"))
    copies = materialize(filled.join(classes, same_set).where("doc_id <> first_id").select("doc_id", "first_id"))
    candidates = _candidates(docs.where("doc_id IS NOT NULL"), copies, shingle_words, per_mille)
    texts = stored_copy(docs.join(broadcast_if_small(candidates), "doc_id"), "candidate_texts", compression="zstd")
    sizes = filled.select("doc_id", F.ceil(F.col("n_shingles") * per_mille / 1000).alias("needed"))
    stars = connected_components(_shared_keys(_rarest_common(texts, sizes, shingle_words)))
    families = stars.toDF("doc_id", "family")
    members = materialize(families.union(families.select("family", "family")).distinct())
    texts = stored_copy(texts.join(broadcast_if_small(members), "doc_id"), "family_texts", compression="zstd")
    links = _links_in_families(texts, shingle_words, per_mille, part_bytes)

    components = connected_components(links.union(copies)).toDF("doc_id", "component_id")
    return sketches.select("doc_id", "n_shingles").join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long"


def _sketcher(shingle_words: int):
    """Per document: the size and a 128-bit digest of its n-gram set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets, offsets = _text_sets(part, shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.diff(offsets)),
                        pa.array(_sums(mix(sets ^ np.uint64(1)), offsets).view(np.int64)),
                        pa.array(_sums(mix(sets ^ np.uint64(2)), offsets).view(np.int64)),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b"],
                )

    return sketch


def _candidates(docs: DataFrame, copies: DataFrame, shingle_words: int, per_mille: int) -> DataFrame:
    """The doc_id of each document but `copies` that may have a similar one among the others."""
    keyed = "doc_id long, keys array<long>, needed int"
    keys = docs.mapInArrow(_keys_of(bucket_keys, shingle_words, per_mille), keyed)
    originals = keys.join(broadcast_if_small(copies.select("doc_id")), "doc_id", "left_anti")
    sharing = broadcast_if_small(materialize(_with_enough_shared_keys(originals)))
    parts = docs.join(sharing, "doc_id").mapInArrow(_keys_of(part_keys, shingle_words, per_mille), keyed)
    return materialize(_with_enough_shared_keys(parts))


def _keys_of(keys_of_sets: Callable, shingle_words: int, per_mille: int):
    """Per document its keys, and how many of them it shares with a similar document at least.

    The keys are many, so they are worked out when needed and not stored.
    """

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            keys, offsets, needed = keys_of_sets(*_text_sets(part, shingle_words), per_mille)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.view(np.int64)))
            needed = pa.array(needed, pa.int32())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, needed], names=["doc_id", "keys", "needed"])

    return keys_of


def _text_sets(part: pa.RecordBatch, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(hash_words(*text_buffer(part.column("text")), NOT_BLANK), shingle_words)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    totals = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
    return totals[offsets[1:]] - totals[offsets[:-1]]


def bucket_keys(sets: np.ndarray, offsets: np.ndarray, per_mille: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of which two sets share several if their similarity reaches per_mille / 1000.

    Returns the keys of all sets, where those of each begin, and how many keys each set shares at
    least with any that is so similar.

    The keys are a set's smallest elements. Of n elements, similar sets have at least `common` on both
    sides, so the first k of these are among the n - common + k smallest. A larger set looks for more,
    so each relies only on what its smallest possible partner looks for. Sets so small that only
    their copies are similar get no keys.
    """

    def least_common(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * per_mille // 1000)

    sizes = np.diff(offsets)
    common = least_common(sizes)
    n_keys = sizes - common + 1 + common // ELEMENTS_PER_SHARED_KEY
    n_keys[sizes * 1000 < (sizes + 1) * per_mille] = 0
    key_offsets = np.concatenate([[0], np.cumsum(n_keys)])
    place = np.repeat(offsets[:-1] - key_offsets[:-1], n_keys) + np.arange(key_offsets[-1])
    # A partner has at least `common` elements.
    return sets[place], key_offsets, 1 + least_common(common) // ELEMENTS_PER_SHARED_KEY


def part_keys(sets: np.ndarray, offsets: np.ndarray, per_mille: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `bucket_keys`, but each key stands for all elements of a set in one part of the range of hashes.

    An element that only one of two sets has spoils one part. So with more parts than elements that may
    differ, similar sets have some parts that are the same, while others hardly ever do. Parts without
    elements get no key and aren't counted on.

    The number of parts depends on the class of the larger set's size. Similar sets are of one class or of
    neighbouring ones, so a set that may have a partner in the next class is cut for that one as well.
    """
    sizes = np.diff(offsets)
    begins = [1]
    while begins[-1] * per_mille <= sizes.max(initial=1) * 1000:
        begins.append(max(begins[-1] + 1, -(-begins[-1] * 1_000_000 // per_mille**2)))
    begins = np.array(begins)
    own = np.searchsorted(begins, sizes, side="right")
    largest = np.searchsorted(begins, sizes * 1000 // per_mille, side="right")

    cuts = 1 + (largest > own)
    of_set = np.repeat(np.arange(len(sizes)), cuts)
    size_class = np.where(np.append(False, of_set[1:] == of_set[:-1])[: len(of_set)], largest[of_set], own[of_set])
    differing = 2 * (begins[size_class] - 1) * (1000 - per_mille) // (1000 + per_mille)
    same = 2 + differing // DIFFERENCES_PER_SPARE_PART
    n_parts = differing + same

    n = sizes[of_set]
    cut = np.repeat(np.arange(len(of_set)), n)
    elements = sets[np.repeat(offsets[of_set] - (np.cumsum(n) - n), n) + np.arange(len(cut))]
    part = (elements >> np.uint64(32)) * n_parts[cut].astype(np.uint64) >> np.uint64(32)
    first = np.ones(len(cut), dtype=bool)
    first[1:] = (part[1:] != part[:-1]) | (cut[1:] != cut[:-1])
    first = np.flatnonzero(first)
    content = np.add.reduceat(mix(elements), first) if len(first) else elements
    keys = mix(content + mix(part[first] + (size_class[cut[first]].astype(np.uint64) << np.uint64(32))))

    filled = np.bincount(cut[first], minlength=len(of_set))
    needed = np.full(len(sizes), np.iinfo(np.int32).max)
    np.minimum.at(needed, of_set, same - (n_parts - filled))
    key_offsets = np.append(0, np.cumsum(np.bincount(of_set[cut[first]], minlength=len(sizes))))
    return keys, key_offsets, needed


def _with_enough_shared_keys(originals: DataFrame) -> DataFrame:
    """The doc_id of each document that has as many keys in common with others as it `needed`.

    Keys that several documents of a batch have are counted there. They go on only once, without a
    document, to be met by other batches, so a very common key doesn't gather in one task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _COMBINED_ROWS) for b in batches for i in range(0, b.num_rows, _COMBINED_ROWS)):
            lists, docs = batch.column("keys"), batch.column("doc_id")
            keys = lists.flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            order = np.argsort(keys, kind="stable")
            keys, owner = keys[order], owner[order]
            first = np.ones(len(keys), dtype=bool)
            first[1:] = keys[1:] != keys[:-1]
            shared = ~(first & np.append(first[1:], True))
            n_shared = np.bincount(owner[shared], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [docs, docs, pa.array(n_shared, pa.int32()), batch.column("needed")], names=_COUNTED
            )
            sent = np.flatnonzero(first)
            met = pa.array(docs.to_numpy()[owner[sent]], mask=shared[sent])
            none = pa.nulls(len(sent), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(keys[sent]), met, none, none], names=_COUNTED)

    counted = originals.mapInArrow(count, "key long, doc_id long, n_shared int, needed int")
    n_batches = F.count("*").over(Window.partitionBy("key", F.col("n_shared").isNull()))
    return (
        counted.withColumn("n_batches", n_batches)
        .where("doc_id IS NOT NULL AND (n_shared IS NOT NULL OR n_batches > 1)")
        .groupBy("doc_id")
        .agg(F.sum(F.coalesce("n_shared", F.lit(1))).alias("n_shared"), F.min("needed").alias("needed"))
        .where("n_shared >= needed")
        .select("doc_id")
    )


def _rarest_common(texts: DataFrame, sizes: DataFrame, shingle_words: int) -> DataFrame:
    """Per document (doc_id, keys) the rarest n-grams of which similar documents share at least one.

    `sizes` gives the number of elements `needed` in common with any similar set. So a document with fewer elements
    that occur elsewhere has no partner, and of the others all but the needed - 1 most frequent
    ones of these elements are enough to meet every partner.
    """

    def elements_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch)):
            sets, offsets = _text_sets(part, shingle_words)
            owners = np.repeat(part.column("doc_id").to_numpy(), np.diff(offsets))
            yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(sets.view(np.int64))], names=["doc_id", "element"])

    elements = texts.mapInArrow(elements_of, "doc_id long, element long")
    common = elements.withColumn("count", F.count("*").over(Window.partitionBy("element"))).where("count > 1")
    by_rarity = F.sort_array(F.collect_list(F.struct("count", "element")))
    documents = common.groupBy("doc_id").agg(by_rarity.alias("common")).join(sizes, "doc_id")
    return documents.where("size(common) >= needed").select(
        "doc_id", F.expr("slice(common.element, 1, CAST(size(common) - needed + 1 AS INT))").alias("keys")
    )


def _shared_keys(originals: DataFrame) -> DataFrame:
    """Links that join all documents with a common key, one fewer than there are documents.

    Each batch first links its documents with a key to the smallest of them and sends on only
    that one, so a key that very many documents have does not gather them in one task.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, _COMBINED_ROWS) for b in batches for i in range(0, b.num_rows, _COMBINED_ROWS)):
            lists = batch.column("keys")
            keys = lists.flatten().to_numpy(zero_copy_only=False)
            docs = np.repeat(batch.column("doc_id").to_numpy(), lists.value_lengths().to_numpy())
            order = np.lexsort((docs, keys))
            keys, docs = keys[order], docs[order]
            first = np.ones(len(keys), dtype=bool)
            first[1:] = keys[1:] != keys[:-1]
            least = docs[first][np.cumsum(first) - 1]
            pairs = np.stack([docs, least])[:, docs != least]
            pairs = pairs[:, np.lexsort(pairs)]
            pairs = pairs[:, np.append(True, np.any(np.diff(pairs), axis=0))[: pairs.shape[1]]]
            none = pa.nulls(int(first.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(docs[first]), none], names=_KEYED)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pairs[0], pairs[0], pairs[1])], names=_KEYED)

    combined = originals.mapInArrow(combine, "key long, doc_id long, linked long")
    # Rows that are links already sort under a key of their own, their doc_id, and keep their link.
    smallest = F.expr("first(doc_id) OVER (PARTITION BY key, linked ORDER BY doc_id ROWS UNBOUNDED PRECEDING)")
    return combined.select("doc_id", F.coalesce("linked", smallest).alias("linked")).where("doc_id <> linked")


#: Documents whose keys are combined at a time.
_COMBINED_ROWS = 2_000

_KEYED = ["key", "doc_id", "linked"]
_COUNTED = ["key", "doc_id", "n_shared", "needed"]


def _links_in_families(texts: DataFrame, shingle_words: int, per_mille: int, part_bytes: int) -> DataFrame:
    """Links (doc_id, linked) that join exactly the documents of each component.

    A family beyond part_bytes is split by hash, with some of its documents in every part so
    that components of different parts meet. Then what lies outside the family's largest
    component is searched for in all parts, one block of such documents at a time; two documents
    of which neither does are linked.
    """
    sizes = texts.groupBy("family").agg(
        F.count("*").alias("n"), F.ceil(F.sum(F.octet_length("text")) / part_bytes).cast("int").alias("parts")
    )
    texts = texts.join(broadcast_if_small(materialize(sizes)), "family")
    every_part = F.expr("sequence(0, parts - 1)")
    own_part = F.array(F.expr(_OWN_PART))
    in_all = F.expr("pmod(xxhash64(doc_id, family), ceil(n / 64)) = 0")

    def search(rows: DataFrame) -> DataFrame:
        return rows.select(*_SEARCHED).groupBy("family", "part", "block").applyInArrow(
            _family_search(shingle_words, per_mille), "doc_id long, linked long"
        )

    near = search(
        texts.withColumn("part", F.explode(F.when(in_all, every_part).otherwise(own_part)))
        .withColumn("block", F.lit(0))
        .withColumn("only_query", F.lit(False))
    )
    split = texts.where("parts > 1")
    near = materialize(near)
    if split.isEmpty():
        return near

    known = connected_components(near).toDF("doc_id", "component")
    split = split.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    largest = (
        split.groupBy("family", "component").count().groupBy("family").agg(F.max_by("component", "count").alias("largest"))
    )
    outside = split.join(largest, "family").where("component <> largest")
    return near.union(materialize(search(_blocks_by_part(split, outside, part_bytes))))


_SEARCHED = ["doc_id", "text", "family", "part", "block", "only_query"]

_OWN_PART = "CAST(pmod(xxhash64(doc_id), parts) AS INT)"


def _blocks_by_part(split: DataFrame, outside: DataFrame, part_bytes: int) -> DataFrame:
    """Every part of a family with every block of its documents `outside`, which are `only_query`.

    A part and a block hold about part_bytes of text each, however many documents are outside.
    """
    size = F.ceil(F.sum(F.octet_length("text")) / part_bytes).cast("int")
    blocks = broadcast_if_small(materialize(outside.groupBy("family").agg(size.alias("blocks"))))
    parts = split.join(blocks, "family").select(
        "*", F.expr(_OWN_PART).alias("part"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), F.lit(False).alias("only_query")
    )
    queries = outside.join(blocks, "family").select(
        "*",
        F.explode(F.expr("sequence(0, parts - 1)")).alias("part"),
        F.expr("CAST(pmod(xxhash64(doc_id, 'block'), blocks) AS INT)").alias("block"),
        F.lit(True).alias("only_query"),
    )
    return parts.select(*_SEARCHED).union(queries.select(*_SEARCHED))


def _family_search(shingle_words: int, per_mille: int):
    def search(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids, sets = [], []
        for batch in rows.to_batches():
            for part in text_slices(batch):
                elements, offsets = _text_sets(part, shingle_words)
                sets += [elements[a:b] for a, b in zip(offsets, offsets[1:])]
        ids = rows.column("doc_id").to_pylist()
        queries = np.flatnonzero(rows.column("only_query").to_numpy())
        roots = link_sets(sets, per_mille, queries.tolist())
        least: dict[int, int] = {}
        for i, root in zip(ids, roots):
            least[root] = min(i, least.get(root, i))
        return pa.table({"doc_id": ids, "linked": [least[root] for root in roots]})

    return search


def link_sets(sets: list[np.ndarray], per_mille: int, queries: list[int] | None = None) -> list[int]:
    """A label for each set, equal for sets that are joined by links of similar sets.

    With `queries`, only these are searched for, among the others. Otherwise every set is
    searched for but those of one component, whose links to the rest are found from the rest.
    """
    parent = list(range(len(sets)))
    members = [1] * len(sets)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    index = OverlapIndex(sets, per_mille)
    largest = 0

    def search(i: int) -> None:
        nonlocal largest
        for j in index.similar(i, lambda j: root(j) != root(i)):
            a, b = root(i), root(j)
            if a != b:
                parent[b] = a
                members[a] += members[b]
                largest = max(a, root(largest), key=members.__getitem__)

    if queries:
        for i in queries:
            search(i)
    else:
        waiting = list(range(len(sets)))
        while outside := [i for i in waiting if root(i) != root(largest)]:
            done = set()
            for i in outside:
                if root(i) != root(largest):
                    search(i)
                    done.add(i)
            waiting = [i for i in waiting if i not in done]
    return [root(i) for i in range(len(sets))]


class OverlapIndex:
    """Inverted lists from elements to sets, searched for sets that occur on enough lists."""

    def __init__(self, sets: list[np.ndarray], per_mille: int):
        self.sets, self.per_mille = sets, per_mille
        self.sizes = np.array([len(s) for s in sets])
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        self.postings = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.elements, starts = np.unique(elements[order], return_index=True)
        self.starts = np.append(starts, len(elements))

    def similar(self, query: int, wanted) -> Iterator[int]:
        """Sets similar to the query among those for which wanted(set) holds.

        A similar set is on at least `needed` of the query's lists. Some of the longest lists are
        put aside, so it must be on the others `needed` times less their number. These are merged
        through a heap, which skips what can't reach that. The sets found are looked up on the
        long lists by bisection for as long as they can still reach `needed`.
        """
        mine = self.sets[query]
        if not len(mine):
            return
        needed = -(-len(mine) * self.per_mille // 1000)
        at = np.searchsorted(self.elements, mine)
        lengths = self.starts[at + 1] - self.starts[at]
        n_long = min(needed - 1, int(needed / (LONG_LIST_COST * math.log2(lengths.max()) + 1)))
        by_length = np.argsort(lengths, kind="stable")
        short, long = at[by_length[: len(mine) - n_long]], at[by_length[len(mine) - n_long :]]
        lists = [self.postings[self.starts[i] : self.starts[i + 1]].tolist() for i in short]
        counts = {
            other: n
            for other, n in on_enough_lists([x for x in lists if len(x) > 1], needed - n_long).items()
            if other != query and wanted(other)
        }
        others = np.array(list(counts), dtype=np.int64)
        overlap = np.array(list(counts.values()), dtype=np.int64)
        for n_left, i in zip(range(n_long, 0, -1), long):
            if not len(others):
                return
            listed = self.postings[self.starts[i] : self.starts[i + 1]]
            place = np.searchsorted(listed, others)
            overlap += listed[np.minimum(place, len(listed) - 1)] == others
            if n_left % 16 == 1:
                can_reach = overlap + n_left - 1 >= needed
                others, overlap = others[can_reach], overlap[can_reach]
        similar = 1000 * overlap >= self.per_mille * (len(mine) + self.sizes[others] - overlap)
        yield from others[similar].tolist()


def on_enough_lists(lists: list[list[int]], threshold: int) -> dict[int, int]:
    """The values that are on at least `threshold` of some sorted lists, with the number of lists.

    A heap holds the next value of each list. If the smallest is on too few lists, the heap gives up
    threshold - 1 of its lists. No value before the one that is then the smallest can be on enough
    lists, so these lists are skipped up to it by bisection.
    """
    heap = [(values[0], i, 0) for i, values in enumerate(lists)]
    heapq.heapify(heap)
    found = {}
    while len(heap) >= threshold:
        value, taken = heap[0][0], []
        while heap and heap[0][0] == value:
            taken.append(heapq.heappop(heap))
        if len(taken) >= threshold:
            found[value], following = len(taken), value + 1
        else:
            while heap and len(taken) < threshold - 1:
                taken.append(heapq.heappop(heap))
            if not heap:
                break
            following = heap[0][0]
        for _, i, at in taken:
            at = bisect.bisect_left(lists[i], following, at)
            if at < len(lists[i]):
                heapq.heappush(heap, (lists[i][at], i, at))
    return found
