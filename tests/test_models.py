"""Model fits against brute-force solutions and planted signal."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from shopcast.ml import linear
from shopcast.ml.boosting import UNSPLIT, boosted_trees
from shopcast.ml.logistic import logistic
from shopcast.ml.models import buy_probability, fit_boosted_classifier, fit_logistic, load_model, save_model

FEATURES = ["a", "b", "c", "d", "e"]


@pytest.fixture(scope="module")
def regression_rows(spark):
    """Made-up rows: columns on very different scales, a near-copy pair, a constant column,
    NULLs, and one extreme row."""
    rng = np.random.default_rng(7)
    n = 300
    a = rng.normal(size=n)
    b = a + 0.01 * rng.normal(size=n)
    c = rng.normal(scale=1e5, size=n)
    d = np.zeros(n)
    e = rng.integers(0, 2, size=n).astype(float)
    c[0] = 5e7
    y = 3 * a - 2 * e + 1e-5 * c + rng.normal(size=n)
    rows = [tuple(float(v) for v in r) for r in zip(a, b, c, d, e, y)]
    rows[1] = (None, *rows[1][1:])
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double, y double")
    x = np.nan_to_num(np.array([r[:5] for r in rows], dtype=float))
    return df.repartition(3), x, np.array([r[5] for r in rows])


def test_ridge_equals_closed_form(regression_rows):
    df, x, y = regression_rows
    fit = linear.ridge(df, FEATURES, "y", 1.0)
    xc, yc = x - x.mean(0), y - y.mean()
    beta = np.linalg.solve(xc.T @ xc + np.eye(5), xc.T @ yc)
    assert np.allclose(fit.coefficients, beta, rtol=1e-7, atol=1e-10)
    assert fit.intercept == pytest.approx(y.mean() - x.mean(0) @ beta, rel=1e-9)


def test_ridge_is_exact_on_ill_conditioned_whole_numbers(spark):
    """Made-up counts of very different sizes, two of them almost equal, solved in fractions."""
    rng = np.random.default_rng(1)
    a = rng.integers(0, 40_000_000, 500)
    rows = [(int(v), int(v) + int(d), int(b), int(y)) for v, d, b, y in zip(a, a % 2, a % 3, rng.integers(0, 31, 500))]
    fit = linear.ridge(spark.createDataFrame(rows, "a long, b long, c long, y long"), ["a", "b", "c"], "y", 1.0)
    n = len(rows)
    sums = [sum(r[i] for r in rows) for i in range(4)]
    centred = [[Fraction(sum(r[i] * r[j] for r in rows)) - Fraction(sums[i] * sums[j], n) for j in range(4)] for i in range(3)]
    beta = [Fraction(b) for b in fit.coefficients]
    # Cramer's rule, independent of the elimination under test.
    m = [[centred[i][j] + (i == j) for j in range(3)] for i in range(3)]

    def det(t):
        return (
            t[0][0] * (t[1][1] * t[2][2] - t[1][2] * t[2][1])
            - t[0][1] * (t[1][0] * t[2][2] - t[1][2] * t[2][0])
            + t[0][2] * (t[1][0] * t[2][1] - t[1][1] * t[2][0])
        )

    for j, b in enumerate(beta):
        swapped = [[centred[i][3] if k == j else m[i][k] for k in range(3)] for i in range(3)]
        assert float(b) == pytest.approx(float(det(swapped) / det(m)), rel=1e-12)


@pytest.mark.parametrize("penalty", [0.01, 0.1, 0.5])
def test_lasso_meets_optimality_conditions(regression_rows, penalty):
    df, x, y = regression_rows
    fit = linear.lasso(df, FEATURES, "y", penalty)
    beta = np.array(fit.coefficients)
    residual = y - fit.intercept - x @ beta
    grad = -(x.T @ residual) / len(y)
    assert abs(residual.mean()) < 1e-9
    for j, b in enumerate(beta):
        # Rounding in the gradient itself grows with the column's magnitude.
        slack = 1e-5 * penalty + 1e-12 * np.abs(x[:, j]) @ np.abs(residual) / len(y)
        if b != 0:
            assert abs(grad[j] + penalty * np.sign(b)) <= slack
        else:
            assert abs(grad[j]) <= penalty + slack
    assert beta[3] == 0.0


def test_lasso_zero_above_max_penalty(regression_rows):
    df, _, y = regression_rows
    fit = linear.lasso(df, FEATURES, "y", 1e9)
    assert all(b == 0.0 for b in fit.coefficients)
    assert fit.intercept == pytest.approx(y.mean())


def test_logistic_reaches_penalised_minimum(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3)) * np.array([1.0, 10.0, 0.1])
    p = 1 / (1 + np.exp(-(0.8 * x[:, 0] - 0.1 * x[:, 1] + 0.3)))
    y = (rng.random(400) < p).astype(float)
    rows = [(*map(float, r), float(t)) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, "f0 double, f1 double, f2 double, bought double")
    fit = fit_logistic(df.repartition(3), ["f0", "f1", "f2"])
    x, exact = np.column_stack([x, np.ones(400)]).astype(np.longdouble), np.zeros(4, dtype=np.longdouble)
    ridge = np.array([1, 1, 1, 0], dtype=np.longdouble)
    for _ in range(30):  # the same fit in extended precision
        q = 1 / (1 + np.exp(-(x @ exact)))
        slope = x.T @ (q - y) + ridge * exact
        exact -= np.linalg.solve(((x.T * (q * (1 - q))) @ x + np.diag(ridge)).astype(float), slope.astype(float))
    assert np.array([*fit.coefficients, fit.intercept]) == pytest.approx(exact.astype(float), rel=1e-10)


def test_logistic_reads_its_rows_once(spark):
    n_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    rows = spark.range(900).selectExpr("CAST(id % 7 AS DOUBLE) AS f0", "CAST(id % 7 + id % 5 > 6 AS DOUBLE) AS bought")
    fit = logistic(rows.mapInArrow(counted, rows.schema), ["f0"], "bought", penalty=1.0)
    assert fit.coefficients[0] > 0
    assert n_read.value == 900


def test_boosted_classifier_planted_signal_and_reload(spark, tmp_path):
    rows = [(float(i % 10), float((i * 7) % 3), 1 if i % 10 >= 6 else 0) for i in range(200)]
    df = spark.createDataFrame(rows, "signal double, noise double, bought int")
    model = fit_boosted_classifier(df, ["signal", "noise"])
    scored = buy_probability(model, df, ["signal", "noise"], ["signal"], flag="predicted")
    wrong = scored.where(F.col("predicted") != (F.col("signal") >= 6).cast("int")).count()
    assert wrong == 0
    assert scored.where((F.col("prob") < 0) | (F.col("prob") > 1)).count() == 0
    path = str(tmp_path / "model")
    save_model(model, path)
    again = buy_probability(load_model(path), df, ["signal", "noise"], ["signal"], flag="predicted")
    before = sorted(tuple(r) for r in scored.collect())
    after = sorted(tuple(r) for r in again.collect())
    assert before == after


def test_boosted_trees_equal_those_of_mllib(spark):
    """Made-up rows with more values than bins, few values, and a constant."""
    rng = np.random.default_rng(11)
    x = np.column_stack([rng.normal(size=1500), rng.integers(0, 5, 1500), np.ones(1500)])
    bought = (rng.random(1500) < 1 / (1 + np.exp(1 - x[:, 0] * x[:, 1]))).astype(float)
    names = ["many", "few", "constant"]
    rows = spark.createDataFrame(np.column_stack([x, bought]).tolist(), [*names, "bought"]).repartition(3).localCheckpoint()
    model = boosted_trees(rows, names, "bought", n_trees=25, depth=3, rate=0.1, seed=1)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    mllib = GBTClassifier(labelCol="bought", maxIter=25, maxDepth=3, stepSize=0.1, seed=1).fit(vectors)
    both = mllib.transform(vectors).select(vector_to_array("probability")[1], model.probability(*names)).collect()
    assert [r[1] for r in both] == pytest.approx([r[0] for r in both], abs=1e-9)
    assert model.importances()[2] == 0


def test_boosted_trees_of_equal_labels_have_no_splits(spark):
    rows = spark.createDataFrame([(float(i), 0.0) for i in range(9)], "a double, bought double")
    model = boosted_trees(rows, ["a"], "bought", n_trees=2, depth=2, rate=0.1, seed=1)
    assert {last for level in model.trees[0].levels for _, last in level} == {UNSPLIT}
    assert rows.select(model.probability("a").alias("p")).where("p > 0.2").count() == 0
