"""A Merkle tree over a corpus: one digest for all of it, and a proof for every document.

The documents of a source are the leaves of a tree whose nodes hash up to three nodes below them,
and the roots of all sources are the leaves of the tree above. Trees are worked through in blocks
of a few levels. Within a block, a priority queue ordered by the labels of the nodes delivers the
digests of children to their parents; what leaves a block waits in a stored table, from which Spark
deals it to the blocks above. A sweep in reverse order then hands every leaf the siblings on its
way to the root. So no task holds more than one block, however large a source is.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcast.llm.tables import broadcast_if_small
from shopcast.runtime import stored_copy

#: Nodes that are hashed into one.
FAN = 3

#: Levels of a tree that one task works through at a time, with 6,561 leaves at most.
BLOCK_LEVELS = 8

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_WAYS = pa.schema(
    [("tree", pa.string()), ("block", pa.int64()), ("subroot", pa.string()), ("root", pa.string()), ("way", pa.list_(pa.string()))]
)
_PROOFS = pa.schema(
    [("doc_id", pa.int64())] + [(c, pa.string()) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]
)


def record_digest(**changed: Column) -> Column:
    """The hex sha256 of a document's FIELDS: a minus for NULL, else UTF-8 length, colon and value."""
    values = [changed.get(c, F.col(c)).cast("string") for c in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def document_proofs(docs: DataFrame, presented: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Each row of `docs` (FIELDS) as a leaf of the manifest, with its proof.

    Within a source, leaves stand by doc_id, a missing one first, then by digest; sources stand by
    their UTF-8 bytes, a missing one first. Columns: doc_id, leaf, subroot (of the source), root,
    proof_sha256 (over the digests of all siblings up to the root) and folded_root: the root that
    follows from these siblings and the digest `presented`, by default the leaf. Repeated rows are
    leaves of their own. Without rows there is no tree, and the result is empty.
    """
    leaf = record_digest()
    leaves = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        leaf.alias("digest"),
        (leaf if presented is None else presented).alias("presented"),
    )
    sources = _climb(_placed(stored_copy(leaves, "manifest_leaves"), ["doc_id", "digest"]), block_levels)
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    corpus = _climb(_placed(subroots, ["source"]), block_levels)

    root = corpus[-1].select(
        "tree", F.col("place").alias("block"), F.lit("").alias("subroot"), F.col("digest").alias("root"), F.expr("array()").alias("way")
    )
    ways = _descend(corpus[:-1], root, _source_ways, _WAYS, block_levels)
    return _descend(sources[:-1], ways, _leaf_proofs, _PROOFS, block_levels)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """`nodes` with `place`, 0, 1, 2, ... within each `tree` in this order, and `size`, the tree's nodes.

    Spark sorts all nodes over its partitions. A node's place is its place in the partition behind
    all nodes of its tree in the partitions before.
    """
    ordered = stored_copy(
        nodes.orderBy("tree", *order).select(
            "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")
        ),
        "ordered_nodes",
    )
    parts = ordered.groupBy("tree", "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("tree")
    starts = parts.select(
        "tree",
        "_part",
        (F.sum("_n").over(tree.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.sum("_n").over(tree).alias("size"),
    )
    placed = ordered.join(broadcast_if_small(stored_copy(starts, "node_places")), ["tree", "_part"])
    return placed.select(*nodes.columns, (F.col("_row") + F.col("_shift")).alias("place"), "size")


def _climb(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """`nodes`, the roots of their blocks, the roots of the blocks of these, and so on up to the trees' roots."""
    width = FAN**block_levels

    def climb(key: tuple, rows: pa.Table) -> pa.Table:
        size = rows.column("size")[0].as_py()
        top = block_digests(*_in_order(rows), block_levels)[-1]
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size // width)], "digest": top})

    rows = [nodes]
    while len(rows) == 1 or (rows[-1].agg(F.max("size")).first()[0] or 0) > 1:
        blocks = _in_blocks(rows[-1], block_levels).select("tree", "block", "place", "size", "digest").groupBy("tree", "block")
        above = blocks.applyInArrow(climb, "tree string, place long, size long, digest string")
        rows.append(stored_copy(above, "block_roots"))
    return rows


def _in_blocks(nodes: DataFrame, block_levels: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place DIV {FAN**block_levels}"))


def _in_order(rows: pa.Table) -> tuple[list[str], int]:
    """The digests of a block by place, and the number of nodes of the whole tree in their row."""
    return rows.select(["place", "digest"]).sort_by("place").column("digest").to_pylist(), rows.column("size")[0].as_py()


def _descend(rows: list[DataFrame], ways: DataFrame, finish: Callable, schema: pa.Schema, block_levels: int) -> DataFrame:
    """Hand the siblings on the way to the root down from the roots in `ways` to the lowest nodes.

    A way lists, level by level, the joined digests left and right of a node. finish(nodes, above,
    ways) makes the rows of the lowest nodes of a block.
    """

    def sweep(make: Callable, kind: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def descend(nodes: pa.Table, above: pa.Table) -> pa.Table:
            [top] = above.to_pylist()
            nodes = nodes.sort_by("place")
            inner = sibling_ways(block_digests(*_in_order(nodes), block_levels))
            return pa.Table.from_pylist(list(make(nodes.to_pylist(), top, ([*way, *top["way"]] for way in inner))), schema=kind)

        return descend

    for level, nodes in reversed(list(enumerate(rows))):
        make, kind = (_inner_ways, _WAYS) if level else (finish, schema)
        blocks = _in_blocks(nodes, block_levels).groupBy("tree", "block")
        ways = blocks.cogroup(ways.groupBy("tree", "block")).applyInArrow(sweep(make, kind), _ddl(kind))
        ways = stored_copy(ways, "block_ways") if kind is _WAYS else ways
    return ways


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.string(): "string", pa.list_(pa.string()): "array<string>"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def _inner_ways(nodes: list[dict], above: dict, ways: Iterable[list[str]]) -> Iterator[dict]:
    for node, way in zip(nodes, ways):
        yield above | {"block": node["place"], "way": way}


def _source_ways(nodes: list[dict], above: dict, ways: Iterable[list[str]]) -> Iterator[dict]:
    for node, way in zip(nodes, ways):
        yield {"tree": node["source"], "block": 0, "subroot": node["digest"], "root": above["root"], "way": way}


def _leaf_proofs(nodes: list[dict], above: dict, ways: Iterable[list[str]]) -> Iterator[dict]:
    for node, way in zip(nodes, ways):
        yield {
            "doc_id": node["doc_id"],
            "leaf": node["digest"],
            "subroot": above["subroot"],
            "root": above["root"],
            "proof_sha256": _digest("".join(way)),
            "folded_root": fold(node["presented"], way),
        }


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(digest: str, way: list[str]) -> str:
    """The root that follows from a leaf and the digests left and right of its way up."""
    for left, right in zip(way[::2], way[1::2]):
        digest = _digest(left + digest + right)
    return digest


def block_digests(digests: list[str], size: int, most_levels: int) -> list[list[str]]:
    """The digests of a block's nodes, level by level, above those of its lowest nodes.

    Nodes are labelled by level and place and worked off in this order. A priority queue holds the
    digests on their way to nodes that are still to come. `size` is the number of nodes beside and
    among the lowest ones in the whole tree: a tree ends where one node is left.
    """
    levels = next(n for n in range(most_levels + 1) if FAN**n >= size or n == most_levels)
    rows = [digests, *([] for _ in range(levels))]
    queue = [((1, i // FAN), i, digest) for i, digest in enumerate(digests)] if levels else []
    while queue:
        label = level, place = queue[0][0]
        children = []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        rows[level].append(_digest("".join(children)))
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // FAN), place, rows[level][-1]))
    return rows


def sibling_ways(rows: list[list[str]]) -> list[tuple[str, ...]]:
    """For each of the lowest nodes the digests left and right of its way up the block.

    Nodes are worked off in the reverse order, from the top. Each sends its children its own way
    with their siblings put before it.
    """
    ways: list[tuple[str, ...]] = [()] * len(rows[0])
    queue: list[tuple[tuple[int, int], tuple[str, ...]]] = [((1 - len(rows), 0), ())]
    while queue:
        (level, place), way = heapq.heappop(queue)
        if level == 0:
            ways[place] = way
            continue
        first = place * FAN
        run = rows[-level - 1][first : first + FAN]
        for i in range(len(run)):
            heapq.heappush(queue, ((level + 1, first + i), ("".join(run[:i]), "".join(run[i + 1 :]), *way)))
    return ways
