import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vellum.operators.features import one_hot_append, standardize
from vellum.operators.linear import LinearSpec, margin, train_linear, train_with_category


def numpy_descent(x, y, spec):
    w = np.zeros(x.shape[1])
    for t in range(1, spec.iterations + 1):
        m = x @ w
        if spec.loss == "logistic":
            with np.errstate(over="ignore"):
                c = 1.0 / (1.0 + np.exp(-m)) - y
        else:
            z = 2 * y - 1
            c = np.where(z * m < 1, -z, 0.0)
        g = (c[:, None] * x).mean(axis=0)
        eta = spec.step / np.sqrt(t)
        if spec.penalty == "none":
            new = w - eta * g
        elif spec.penalty == "l2":
            new = (1 - eta * spec.reg) * w - eta * g
        else:
            u = w - eta * g
            new = np.sign(u) * np.maximum(0.0, np.abs(u) - eta * spec.reg)
        stop = t >= 2 and np.linalg.norm(new - w) < spec.tol * max(np.linalg.norm(new), 1.0)
        w = new
        if stop:
            break
    return w


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 5)) * [1, 10, 0.1, 3, 1]
    y = ((x @ [1, -0.2, 4, 0.5, 0] + rng.normal(size=300)) > 0).astype(float)
    df = spark.createDataFrame([(x[i].tolist(), float(y[i])) for i in range(300)], "features array<double>, label double")
    return df, x, y


SPECS = [
    LinearSpec("logistic"),
    LinearSpec("hinge", penalty="l2", reg=0.01),
    LinearSpec("logistic", step=0.1, penalty="l1", reg=0.05),
    LinearSpec("logistic", step=10.0, penalty="l2", reg=1.0),
    LinearSpec("logistic", step=0.001, iterations=50),
]


@pytest.mark.parametrize("spec", SPECS)
def test_matches_brute_force(data, spec):
    df, x, y = data
    (w,) = train_linear(df, [spec])
    np.testing.assert_allclose(w, numpy_descent(x, y, spec), rtol=1e-10, atol=1e-12)


def test_lockstep_grid_equals_separate_runs(data):
    df, x, y = data
    grid = [LinearSpec("logistic", 1.0, it) for it in (1, 5, 10, 50)] + SPECS
    together = train_linear(df, grid)
    for spec, w in zip(grid, together):
        np.testing.assert_allclose(w, numpy_descent(x, y, spec), rtol=1e-10, atol=1e-12)


def test_empty_input_gives_zero_weights(spark):
    df = spark.createDataFrame([], "features array<double>, label double")
    assert train_linear(df, [LinearSpec()]) == [[]]


@pytest.mark.parametrize("penalty", ["none", "l2", "l1"])
def test_category_training_equals_dense_rows(spark, penalty):
    rng = random.Random(3)
    rows = [([rng.random(), rng.gauss(2, 3)], rng.choice([0, 0, 0, 1, 2, None]), float(rng.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "features array<double>, category_index int, label double")
    spec = LinearSpec("logistic", 1.0, 10, penalty, 0.01)
    model = train_with_category(df, spec, 4)
    dense = standardize(df.withColumn("features", one_hot_append(F.col("features"), F.col("category_index"), 4)))
    (w,) = train_linear(dense, [spec])
    want = sorted(r[0] for r in dense.select(margin(F.col("features"), w)).collect())
    got = sorted(r["margin"] for r in model.with_margin(df).collect())
    assert got == pytest.approx(want, abs=1e-9)


def test_a_million_categories_train(spark):
    """Made-up records whose label follows from their category alone."""
    df = spark.range(1_000_000).selectExpr("array(1.0D * (id % 7)) AS features", "CAST(id AS int) AS category_index", "1.0D * (id % 2) AS label")
    model = train_with_category(df, LinearSpec("logistic", 1000.0, 2), 1_000_000)
    right = model.with_margin(df).where((F.col("margin") > 0) == (F.col("label") > 0)).count()
    assert right > 990_000
