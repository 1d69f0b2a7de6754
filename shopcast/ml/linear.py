"""Exact penalised least squares from distributed sufficient statistics.

One pass finds the range of the values, a second sums the products of all pairs of columns as
whole numbers, without rounding. Ridge solves its equations in fractions; lasso follows the
regularisation path to find which features take part, and solves theirs in fractions. Memory on
the driver is O(p^2) for p features, whatever the number of rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

#: Values are summed in digits of so many bits, for so many rows at a time, that floating-point
#: sums of products of two digits stay exact.
DIGIT_BITS = 20
EXACT_ROWS = 4096
DIGITS = 3

#: Leading bits that are kept of each column's values.
VALUE_BITS = 57


@dataclass(frozen=True)
class Moments:
    n: int
    means: list[Fraction]
    label_mean: Fraction
    gram: list[list[Fraction]]  # centred X'X
    cross: list[Fraction]  # centred X'y


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: intercept + sum of coefficient * feature (NULL read as 0)."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def prediction(self) -> Column:
        terms = [F.lit(c) * F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f, c in zip(self.features, self.coefficients)]
        total = F.lit(self.intercept)
        for term in terms:
            total = total + term
        return total

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """(term, coefficient): one row per feature, then 'intercept'."""
        rows = list(zip(self.features, self.coefficients)) + [("intercept", self.intercept)]
        schema = StructType([StructField("term", StringType(), False), StructField("coefficient", DoubleType(), False)])
        return spark.createDataFrame([(t, float(c)) for t, c in rows], schema)


def _value(name: str) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def _digit_products(scale: np.ndarray):
    """mapInPandas function: sums of products of all pairs of columns, by pair of digits."""

    def run(batches):
        import pandas as pd

        total = 0
        for batch in batches:
            whole = np.rint(batch.to_numpy(dtype=float) * scale).astype(np.int64)
            for at in range(0, len(whole), EXACT_ROWS):
                rest, digits = whole[at : at + EXACT_ROWS], []
                for _ in range(DIGITS - 1):
                    digits.append(rest & ((1 << DIGIT_BITS) - 1))
                    rest = rest >> DIGIT_BITS
                columns = np.concatenate([*digits, rest], axis=1).astype(float)
                total = total + (columns.T @ columns).astype(np.int64).astype(object)
        if isinstance(total, np.ndarray):
            flat = total.ravel()
            yield pd.DataFrame({"pos": np.arange(len(flat)), "v": [str(v) for v in flat]})

    return run


def moments(df: DataFrame, features: list[str], label: str) -> Moments:
    """Centred second moments of features and label, as exact fractions.

    Each partition multiplies its rows with NumPy digit by digit, and Spark sums the partial
    matrices position by position, so only O(p^2) numbers reach the driver. Whole numbers below
    2^57 enter unrounded; other columns keep VALUE_BITS bits, counted from their largest value.
    """
    values = df.select(F.lit(1.0).alias("one"), *[_value(f).alias(f"x{i}") for i, f in enumerate([*features, label])])
    names = values.columns
    seen = values.agg(
        F.array(*[F.max(F.abs(c)) for c in names]).alias("largest"),
        F.array(*[F.bool_and(F.col(c) == F.floor(c)) for c in names]).alias("whole"),
    ).first()
    if seen["largest"][0] is None:
        raise ValueError("cannot fit a regression on no rows")
    room = [VALUE_BITS - math.frexp(largest)[1] for largest in seen["largest"]]
    bits = [min(0, left) if whole else left for left, whole in zip(room, seen["whole"])]
    summed = (
        values.mapInPandas(_digit_products(np.exp2(bits)), "pos long, v string")
        .groupBy("pos")
        .agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v"))
        .collect()
    )
    k = len(names)
    products = [[0] * k for _ in names]
    for row in summed:
        (digit_i, i), (digit_j, j) = (divmod(x, k) for x in divmod(row["pos"], k * DIGITS))
        products[i][j] += int(row["v"]) << (DIGIT_BITS * (digit_i + digit_j))
    exact = [[Fraction(v) / Fraction(2) ** (a + b) for v, b in zip(row, bits)] for row, a in zip(products, bits)]
    n, sums = exact[0][0], exact[0]
    centred = [[v - a * b / n for v, b in zip(row, sums)] for row, a in zip(exact, sums)]
    return Moments(
        n=int(n),
        means=[s / n for s in sums[1:-1]],
        label_mean=sums[-1] / n,
        gram=[row[1:-1] for row in centred[1:-1]],
        cross=[row[-1] for row in centred[1:-1]],
    )


def solve_exactly(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """Solve a positive definite system by elimination in fractions."""
    rows = [[*row, r] for row, r in zip(matrix, right)]
    for i, pivot in enumerate(rows):
        for row in rows[i + 1 :]:
            if row[i]:
                factor = row[i] / pivot[i]
                row[i:] = [a - factor * b for a, b in zip(row[i:], pivot[i:])]
    solution: list[Fraction] = []
    for i, row in reversed(list(enumerate(rows))):
        known = sum((a * x for a, x in zip(row[i + 1 : -1], solution)), Fraction(0))
        solution.insert(0, (row[-1] - known) / row[i])
    return solution


def _fit(m: Moments, features: list[str], beta: list[Fraction]) -> LinearFit:
    intercept = m.label_mean - sum(mean * b for mean, b in zip(m.means, beta))
    return LinearFit(tuple(features), tuple(float(b) for b in beta), float(intercept))


def ridge(df: DataFrame, features: list[str], label: str, penalty: float) -> LinearFit:
    """Minimise sum((y - b - x.beta)^2) + penalty * sum(beta^2), intercept unpenalised."""
    m = moments(df, features, label)
    penalised = [[v + Fraction(penalty) * (i == j) for j, v in enumerate(row)] for i, row in enumerate(m.gram)]
    return _fit(m, features, solve_exactly(penalised, m.cross))


def _solve_scaled(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve gram @ x = rhs after scaling rows and columns to a unit diagonal, which keeps
    the solve accurate when features differ in scale by many orders of magnitude."""
    d = np.sqrt(np.diag(gram))
    scaled = gram / np.outer(d, d)
    return np.linalg.solve(scaled, rhs / d) / d


def lasso_from_moments(gram: np.ndarray, cross: np.ndarray, level: float) -> np.ndarray:
    """Exact minimiser of 0.5 * |y_c - X_c beta|^2 + level * |beta|_1 given X_c'X_c and X_c'y_c.

    Follows the piecewise-linear solution path from the penalty at which every coefficient
    is zero down to `level`, adding a feature when its correlation with the residual reaches
    the current penalty and dropping one when its coefficient crosses zero. The final
    coefficients solve the optimality equations of the last active set directly.
    """
    p = len(cross)
    beta = np.zeros(p)
    usable = np.diag(gram) > 0
    if p == 0 or not usable.any():
        return beta
    corr = cross - gram @ beta
    lam = float(np.max(np.abs(corr[usable])))
    if lam <= level:
        return beta
    active = [int(np.argmax(np.where(usable, np.abs(corr), -1.0)))]
    signs = np.zeros(p)
    for _ in range(50 * p + 50):
        signs[:] = 0.0
        signs[active] = np.sign(corr[active])
        direction = np.zeros(p)
        direction[active] = _solve_scaled(gram[np.ix_(active, active)], signs[active])
        along = gram @ direction
        step, event = lam - level, None
        for j in range(p):
            if j in active or not usable[j]:
                continue
            for num, den in ((lam - corr[j], 1.0 - along[j]), (lam + corr[j], 1.0 + along[j])):
                if den > 1e-12:
                    gamma = num / den
                    if 0.0 < gamma < step:
                        step, event = gamma, ("add", j)
        for j in active:
            if direction[j] != 0.0:
                gamma = -beta[j] / direction[j]
                if 0.0 < gamma < step:
                    step, event = gamma, ("drop", j)
        beta = beta + step * direction
        lam -= step
        if event is None:
            break
        kind, j = event
        if kind == "add":
            active.append(j)
        else:
            active.remove(j)
            beta[j] = 0.0
        corr = cross - gram @ beta
    # Solve the optimality equations of the final active set and signs exactly.
    final = np.zeros(p)
    if active:
        final[active] = _solve_scaled(gram[np.ix_(active, active)], cross[active] - level * signs[active])
        if np.all(np.sign(final[active]) == signs[active]):
            return final
    return beta


def lasso(df: DataFrame, features: list[str], label: str, penalty: float) -> LinearFit:
    """Minimise sum((y - b - x.beta)^2) / (2n) + penalty * sum(|beta|), intercept unpenalised."""
    m = moments(df, features, label)
    level = Fraction(penalty) * m.n
    path = lasso_from_moments(np.array(m.gram, dtype=float), np.array(m.cross, dtype=float), float(level))
    active = [j for j, b in enumerate(path) if b]
    beta = [Fraction(0)] * len(features)
    solved = solve_exactly(
        [[m.gram[i][j] for j in active] for i in active], [m.cross[i] - level * int(np.sign(path[i])) for i in active]
    )
    for j, b in zip(active, solved):
        beta[j] = b
    return _fit(m, features, beta)
