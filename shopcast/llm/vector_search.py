"""Exact search for the rows with the largest inner products, pruned by segment statistics.

A vector is cut into segments of which the mean and the deviation are known. The distance of
two vectors is at least that of these statistics, so the inner product is at most the sum of
the products of means and of deviations. Few long segments rule out most rows, more and shorter
ones most of the rest, and exact products are computed for what is left.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcast.runtime import stored_copy

#: Segments of a vector at each resolution, from coarse to fine.
RESOLUTIONS = (4, 16)

QUERIES_PER_BLOCK = 2_000
ROWS_PER_BLOCK = 20_000


def top_inner_products(
    vectors: DataFrame,
    is_query: str,
    k: int = 5,
    scale: int = 256,
    queries_per_block: int = QUERIES_PER_BLOCK,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """For each row of `vectors` (vec_id, embedding) that is a query, the k other rows of the highest score.

    Components become floor(scale * x), and the score is the inner product. Columns: query_id,
    rank from 1, vec_id and score; equal scores rank by the smaller vec_id. NULL vectors and
    those with a NULL or non-finite component take no part, and only vectors of one length are
    compared. Rows that repeat a query's vec_id are taken as the query itself, and rows with the
    same vec_id and score as one.

    Queries and rows are dealt into blocks of a fixed size, and every block of queries meets
    every block of rows in a task of its own, which sends on k rows for each query at most.
    """
    usable = "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    rows = stored_copy(
        vectors.where(usable).select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("embedding").cast("array<double>").alias("embedding"),
            F.size("embedding").alias("length"),
            F.expr(is_query).alias("is_query"),
        ).distinct(),
        "vectors",
    )
    queries = rows.where("is_query")
    query_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    row_blocks = max(1, math.ceil(rows.count() / rows_per_block))

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return side.select(
            "vec_id",
            "embedding",
            "length",
            F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other),
        ).groupBy("length", "query_block", "row_block")

    pairs = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).cogroup(
        dealt(rows, "row_block", row_blocks, "query_block", query_blocks)
    )

    def search(asked: pa.Table, against: pa.Table) -> pa.Table:
        found = [np.empty((0, 3), dtype=np.int64)]
        if asked.num_rows and against.num_rows:
            ids = against.column("vec_id").to_numpy()
            index = SegmentIndex(_matrix(against, scale))
            for query_id, vector in zip(asked.column("vec_id").to_pylist(), _matrix(asked, scale)):
                place, score = index.best(vector, k, ids, query_id)
                found.append(np.stack([np.full(len(place), query_id), ids[place], score], axis=1))
        rows = np.concatenate(found)
        return pa.table({"query_id": rows[:, 0], "vec_id": rows[:, 1], "score": rows[:, 2]})

    best = pairs.applyInArrow(search, "query_id long, vec_id long, score long").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(rows: pa.Table, scale: int) -> np.ndarray:
    values = rows.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * values).astype(np.int64).reshape(rows.num_rows, -1)


class SegmentIndex:
    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.statistics = [self._statistics(vectors, n) for n in RESOLUTIONS]

    @staticmethod
    def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
        """Means and deviations of all segments, each times the root of the segment's length."""
        parts = [p for p in np.array_split(vectors.astype(np.float64), segments, axis=1) if p.shape[1]]
        if not parts:
            return np.zeros((len(vectors), 1))
        roots = [math.sqrt(p.shape[1]) for p in parts]
        return np.stack(
            [r * p.mean(axis=1) for r, p in zip(roots, parts)] + [r * p.std(axis=1) for r, p in zip(roots, parts)], axis=1
        )

    def best(self, query: np.ndarray, k: int, ids: np.ndarray, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the k best rows with other ids than own_id; ties to smaller ids.

        Rows with the same id and score take one of the k places.
        """
        left = np.flatnonzero(ids != own_id)
        least = None
        for known in self.statistics:
            segments = known.shape[1] // 2 or 1
            most = known[left] @ self._statistics(query[None, :], segments)[0]
            if len(left) > 4 * k:
                promising = left[np.argpartition(-most, k)[: 2 * k]]
                scores = sorted(set(zip((self.vectors[promising] @ query).tolist(), ids[promising].tolist())))
                if len(scores) >= k:
                    least = scores[-k][0] if least is None else max(least, scores[-k][0])
            if least is not None:
                # The bounds are rounded, so rows a little below the limit stay.
                left = left[most >= least - 1e-6 * (1 + np.abs(most))]
        score = self.vectors[left] @ query
        order = np.lexsort((ids[left], -score))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(ids[left][order]) != 0) | (np.diff(score[order]) != 0)
        order = order[new][:k]
        return left[order], score[order]
