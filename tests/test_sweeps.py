"""The values that the training and sweep jobs return, against the same recurrence in NumPy."""

import numpy as np
import pytest

from test_linear import numpy_descent
from vellum.operators.linear import LinearSpec
from vellum.plans import classification as C


@pytest.fixture(scope="module")
def table(spark, sf0001):
    recs = C.records(spark, sf0001).toPandas().sort_values(["source_file", "line_no"])
    return np.stack(recs["features"]), recs["label"].to_numpy(), recs["category"].to_numpy()


def scaled(x):
    std = x.std(axis=0, ddof=1)
    # A constant column has a deviation of rounding errors at most.
    live = np.ptp(x, axis=0) > 0
    return np.where(live, (x - x.mean(axis=0)) / np.where(live, std, 1.0), 0.0)


def class_areas(x, y, w):
    predicted = x @ w > 0
    tpr, tnr, base = predicted[y == 1].mean(), (~predicted)[y == 0].mean(), y.mean()
    precision = y[predicted].mean() if predicted.any() else base
    return tpr * precision + (1 - tpr) * (precision + base) / 2, (tpr + tnr) / 2


def check(rows, key, x, y, specs):
    got = {r[key]: (r["area_under_pr"], r["area_under_roc"]) for r in rows}
    assert set(got) == set(specs)
    for k, spec in specs.items():
        assert got[k] == pytest.approx(class_areas(x, y, numpy_descent(x, y, spec)), rel=1e-9), k


def test_weights(spark, sf0001, table):
    x, y, _ = table
    for job, spec in ((C.logistic_sgd, C.LOGISTIC), (C.linear_svm_sgd, C.SVM)):
        got = [r["weight"] for r in job(spark, sf0001).orderBy("dim").collect()]
        assert got == pytest.approx(numpy_descent(x, y, spec), rel=1e-8, abs=1e-10)


def test_predictions(spark, sf0001, table):
    x, y, _ = table
    rows = C.predict_labels(spark, sf0001).orderBy("source_file", "line_no").collect()
    margins = x @ numpy_descent(x, y, C.LOGISTIC)
    assert [r["margin"] for r in rows] == pytest.approx(margins, rel=1e-8, abs=1e-8)
    assert [r["prediction"] for r in rows] == list((margins > 0).astype(float))


def test_regularized_weights(spark, sf0001, table):
    x, y, _ = table
    got = {}
    for r in C.regularized_logistic(spark, sf0001).orderBy("dim").collect():
        got.setdefault((r["penalty"], r["reg_param"]), []).append(r["weight"])
    assert len(got) == 2 * len(C.REG_PARAMS)
    for (penalty, reg), w in got.items():
        assert w == pytest.approx(numpy_descent(scaled(x), y, LinearSpec("logistic", 1.0, 10, penalty, reg)), rel=1e-8, abs=1e-10)


def test_sweeps(spark, sf0001, table):
    x, y, _ = table
    z = scaled(x)
    check(C.sweep_iterations(spark, sf0001).collect(), "iterations", z, y, {n: LinearSpec("logistic", 1.0, n) for n in C.ITERATION_COUNTS})
    check(C.sweep_step_size(spark, sf0001).collect(), "step_size", z, y, {s: LinearSpec("logistic", s, 10) for s in C.STEP_SIZES})
    for job, penalty in ((C.sweep_l1, "l1"), (C.sweep_l2, "l2")):
        check(job(spark, sf0001).collect(), "reg_param", z, y, {g: LinearSpec("logistic", 1.0, 10, penalty, g) for g in C.REG_PARAMS})


def test_effects_of_scaling_and_categories(spark, sf0001, table):
    x, y, category = table
    hot = np.hstack([x, category[:, None] == np.array(sorted(set(category), key=lambda c: c.encode()))])
    scaling = {r["name"]: r for r in C.scaling_effect(spark, sf0001).collect()}
    categories = {r["name"]: r for r in C.category_feature_effect(spark, sf0001).collect()}
    for row, features in (
        (scaling["raw"], x), (scaling["standardized"], scaled(x)),
        (categories["standardized"], scaled(x)), (categories["with_category"], scaled(hot)),
    ):
        expected = class_areas(features, y, numpy_descent(features, y, C.LOGISTIC))
        assert (row["area_under_pr"], row["area_under_roc"]) == pytest.approx(expected, rel=1e-9)
