"""Penalised logistic regression, solved to rounding by Newton steps.

Each step needs the log-loss, its gradient and its curvature at one point. Every partition adds up
its own, so that the driver sees O(p^2) numbers from each for p features. The rows are read once and kept
as arrays, since reading them takes much longer than a step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.ml.linear import LinearFit

#: Newton steps end once no coefficient moves by more than this share of its size.
TOLERANCE = 1e-13
MAX_STEPS = 200


class LogisticFit(LinearFit):
    """A fitted model whose linear prediction is the log-odds of the label being 1."""

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.prediction()))


def logistic(rows: DataFrame, features: list[str], label: str, penalty: float) -> LogisticFit:
    """Minimise the summed log-loss plus penalty / 2 times the squared norm of the coefficients.

    The intercept isn't penalised, features aren't scaled, and `rows` has no NULLs. Without rows all is 0.
    """
    blocks = _training_blocks(rows, features, label)
    point, best = np.zeros(len(features) + 1), None
    ridge = np.append(np.full(len(features), penalty), 0.0)
    step = np.zeros_like(point)
    for _ in range(MAX_STEPS):
        loss, slope, curvature = _loss_at(blocks, point + step)
        loss += ridge @ (point + step) ** 2 / 2
        if best is not None and loss > best + 1e-12 * abs(best):
            step = step / 2  # too far: the loss rose
            continue
        point, best = point + step, loss
        slope, curvature = slope + ridge * point, curvature + np.diag(ridge)
        # Features differ by many orders of magnitude, so the equations are solved at one scale.
        scale = 1 / np.sqrt(np.where(np.diag(curvature) > 0, np.diag(curvature), 1.0))
        step = -scale * np.linalg.lstsq(curvature * np.outer(scale, scale), slope * scale, rcond=None)[0]
        if np.all(np.abs(step) <= TOLERANCE * np.abs(point)):
            break
    blocks.unpersist()
    return LogisticFit(tuple(features), tuple(point[:-1].tolist()), float(point[-1]))


def _training_blocks(rows: DataFrame, features: list[str], label: str) -> RDD:
    """For each batch of rows the features with a last column of ones, and the labels."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([*(batch.column(f).to_numpy() for f in features), np.ones(batch.num_rows)])
            yield pa.record_batch({"x": [x.tobytes()], "y": [batch.column(label).to_numpy().tobytes()]})

    def arrays(block) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(block.x).reshape(-1, len(features) + 1), np.frombuffer(block.y)

    cut_rows = rows.select(*features, label).mapInArrow(cut, "x binary, y binary")
    return cut_rows.rdd.map(arrays).persist(StorageLevel.MEMORY_AND_DISK)


def _loss_at(blocks: RDD, point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The summed log-loss of all rows, its gradient and its matrix of second derivatives."""

    def partial(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        total = np.zeros(1 + len(point) + len(point) ** 2)
        for x, y in parts:
            odds = x @ point
            p = (1 + np.tanh(odds / 2)) / 2
            weighted = x * (p * (1 - p))[:, None]
            total += np.concatenate([[np.sum(np.logaddexp(0, odds) - y * odds)], x.T @ (p - y), (weighted.T @ x).ravel()])
        yield total

    total = sum(blocks.mapPartitions(partial).collect(), np.zeros(1 + len(point) + len(point) ** 2))
    return total[0], total[1 : 1 + len(point)], total[1 + len(point) :].reshape(len(point), len(point))
