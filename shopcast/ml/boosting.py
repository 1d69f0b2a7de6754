"""Boosted decision trees for a yes/no label, grown from distributed histograms.

Every feature is cut into a few bins once, so a training row takes a byte for each. To grow a tree
by a level, each partition adds up its rows by node, feature and bin, and the driver picks the best
splits from the sums. So the driver sees no rows, and a level takes one short pass.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BINS = 32
#: Rows from which the bounds of the bins are taken.
SAMPLE_ROWS = 10_000
#: Training rows per partition, beyond one partition for each core.
ROWS_PER_PARTITION = 500_000
#: After so many trees the rows' scores are stored; until then they are worked out from the newest trees.
TREES_PER_STORE = 10
#: The last bin of a node's left side if the node isn't split.
UNSPLIT = MAX_BINS


@dataclass(frozen=True)
class Tree:
    """Per level the (feature, last bin on the left) of each node, the value of each leaf, and what
    each split takes off the squared error, as (feature, gain)."""

    levels: list[list[tuple[int, int]]]
    leaves: list[float]
    gains: list[tuple[int, float]]

    def add_to(self, margin: np.ndarray, bins: np.ndarray) -> None:
        margin += np.array(self.leaves)[node_of(bins, self.levels)]


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted classifier: the upper bounds of each feature's bins but the last, and the trees."""

    bounds: list[list[float]]
    trees: list[Tree]

    def probability(self, *features: Column) -> Column:
        """The probability of the label being 1, given the features in the order of the fit."""

        def probability(*values: pd.Series) -> pd.Series:
            bins = binned([v.to_numpy() for v in values], self.bounds)
            margin = np.zeros(bins.shape[1])
            for tree in self.trees:
                tree.add_to(margin, bins)
            return pd.Series((1 + np.tanh(margin)) / 2)

        return F.pandas_udf(probability, "double")(*features)

    def importances(self) -> list[float]:
        """Each feature's share of what all splits take off the squared error."""
        total = np.zeros(len(self.bounds))
        for feature, gain in (g for tree in self.trees for g in tree.gains):
            total[feature] += gain
        return (total / (total.sum() or 1)).tolist()

    def save(self, path: str) -> None:
        """Store the model as one line of JSON, replacing what is at `path`."""
        line = SparkSession.active().createDataFrame([(json.dumps(asdict(self)),)], "value string")
        line.coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, path: str) -> BoostedTrees:
        model = json.loads(SparkSession.active().read.text(path).first()[0])
        return cls(model["bounds"], [Tree(**tree) for tree in model["trees"]])


def binned(values: list[np.ndarray], bounds: list[list[float]]) -> np.ndarray:
    """The bin of each value, a row for each feature. A bound belongs to the bin below it."""
    return np.array([np.searchsorted(b, v) for v, b in zip(values, bounds)], dtype=np.uint8)


def node_of(bins: np.ndarray, levels: list[list[tuple[int, int]]]) -> np.ndarray:
    """The node of each row below the given levels, counted from the left."""
    node = np.zeros(bins.shape[1], dtype=np.uint16)
    for level in levels:
        right = np.zeros(len(node), dtype=bool)
        for i, (feature, last) in enumerate(level):
            if last != UNSPLIT:
                right |= (node == i) & (bins[feature] > last)
        node = 2 * node + right
    return node


def bin_bounds(values: np.ndarray, most: int) -> list[float]:
    """Bounds between at most `most` bins, halfway between neighbouring values.

    With more values than bins, the bins hold about equally many.
    """
    distinct, counts = np.unique(values, return_counts=True)
    between = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= most:
        return between.tolist()
    bounds, share, below = [], len(values) / most, np.cumsum(counts)
    target = share
    for bound, before, after in zip(between, below, below[1:]):
        if abs(before - target) < abs(after - target):
            bounds.append(float(bound))
            target += share
    return bounds


def boosted_trees(
    rows: DataFrame, features: list[str], label: str, n_trees: int, depth: int, rate: float, seed: int
) -> BoostedTrees:
    """Fit trees by gradient boosting of the logistic loss.

    `rows` has no NULLs and labels 0 and 1. The first tree is fitted to the labels as -1 and 1, and
    each later one to what the trees so far leave, multiplied by `rate`. `seed` draws the rows from
    which the bounds of the bins are taken, if there are more than SAMPLE_ROWS.
    """
    n = rows.count()
    sample = rows.select(*features)
    if n > SAMPLE_ROWS:
        sample = sample.sample(SAMPLE_ROWS / n, seed)
    values = sample.toPandas()
    bounds = [bin_bounds(values[f].to_numpy(), max(1, min(MAX_BINS, n))) for f in features]

    stored = _training_blocks(rows, features, label, bounds, n)
    trees, recent = [], []
    for t in range(n_trees):
        if len(recent) == TREES_PER_STORE:
            before, stored = stored, stored.map(_with_scores(recent)).persist(StorageLevel.MEMORY_AND_DISK)
            stored.count()
            before.unpersist()
            recent = []
        tree = _grown(stored, recent, bounds, depth, rate if t else 1.0, first=not t)
        trees.append(tree)
        recent.append(tree)
    stored.unpersist()
    return BoostedTrees(bounds, trees)


def _training_blocks(rows: DataFrame, features: list[str], label: str, bounds: list[list[float]], n: int) -> RDD:
    """For each partition the bins, the labels as -1 and 1, and scores of 0."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = binned([batch.column(f).to_numpy() for f in features], bounds)
            signs = (2 * batch.column(label).to_numpy() - 1).astype(np.int8)
            yield pa.record_batch({"bins": [bins.tobytes()], "signs": [signs.tobytes()]})

    def joined(parts: Iterator) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        parts = list(parts)
        if parts:
            signs = np.concatenate([np.frombuffer(p.signs, np.int8) for p in parts])
            bins = [np.frombuffer(p.bins, np.uint8).reshape(len(features), -1) for p in parts]
            yield np.concatenate(bins, axis=1), signs, np.zeros(len(signs))

    partitions = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n // ROWS_PER_PARTITION))
    cut_rows = rows.select(*features, label).repartition(partitions).mapInArrow(cut, "bins binary, signs binary")
    return cut_rows.rdd.mapPartitions(joined).persist(StorageLevel.MEMORY_AND_DISK)


def _with_scores(trees: list[Tree]):
    def scored(block: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bins, signs, margin = block
        margin = margin.copy()
        for tree in trees:
            tree.add_to(margin, bins)
        return bins, signs, margin

    return scored


def _grown(stored: RDD, recent: list[Tree], bounds: list[list[float]], depth: int, rate: float, first: bool) -> Tree:
    """The tree that comes closest to the slope of the loss at the rows' scores."""
    scored, levels, gains = _with_scores(recent), [], []

    def sums_of(block: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        bins, signs, margin = scored(block)
        wanted = signs.astype(float) if first else 4 * signs / (1 + np.exp(2 * signs * margin))
        place, size = node_of(bins, levels).astype(np.int64) * MAX_BINS, MAX_BINS << len(levels)
        sums = [(np.bincount(at, minlength=size), np.bincount(at, wanted, size)) for at in (place + b for b in bins)]
        return np.array(sums).reshape(len(bins), 2, -1, MAX_BINS)

    may_split = np.arange(MAX_BINS) < np.array([len(b) for b in bounds])[:, None]
    for _ in range(depth):
        # A few thousand numbers for each partition, added up in the same order every time.
        counts, totals = np.moveaxis(sum(stored.map(sums_of).collect(), np.zeros((len(bounds), 2, 1, MAX_BINS))), 1, 0)
        n_left, left = counts.cumsum(axis=2), totals.cumsum(axis=2)
        n, total = n_left[:, :, -1:], left[:, :, -1:]
        gain = _squares(left, n_left) + _squares(total - left, n - n_left) - _squares(total, n)
        gain[~(may_split[:, None] & (n_left > 0) & (n_left < n))] = 0
        level, leaves = [], []
        for node in range(gain.shape[1]):
            feature, last = map(int, np.unravel_index(gain[:, node].argmax(), gain[:, node].shape))
            here = (total[feature, node, 0], n[feature, node, 0])
            if gain[feature, node, last] > 0:
                gains.append((feature, float(gain[feature, node, last])))
                one = (left[feature, node, last], n_left[feature, node, last])
                leaves += [one, (here[0] - one[0], here[1] - one[1])]
            else:
                last = UNSPLIT
                leaves += [here, here]
            level.append((feature, last))
        levels = [*levels, level]
    return Tree(levels, [float(rate * s / max(n, 1)) for s, n in leaves], gains)


def _squares(total: np.ndarray, n: np.ndarray) -> np.ndarray:
    return total**2 / np.maximum(n, 1)
