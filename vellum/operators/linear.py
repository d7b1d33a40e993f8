"""Linear classifiers trained by full-batch gradient descent.

Each iteration is one distributed aggregation: every record contributes
``coef(w . x, y) * x`` and the per-dimension sums (combined map-side, then merged) come
back to the driver as one model-sized vector.  Several models (a parameter grid) train in
lockstep, so a whole sweep costs one pass over the data per iteration instead of one per
model and iteration.

Recurrence, for ``t = 1, 2, ...`` with ``eta = step / sqrt(t)`` and ``g`` the mean gradient:

* no penalty: ``w = w - eta g``
* L2: ``w = (1 - eta lambda) w - eta g``
* L1: ``u = w - eta g``; ``w = sign(u) max(0, |u| - eta lambda)``

From ``t = 2`` on the run stops after an update that moved ``w`` by less than
``tol * max(|w|, 1)`` (Euclidean norms).  Weights start at zero; there is no intercept.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions.vectors import dot, dot_const
from vellum.operators.features import BROADCAST_CATEGORIES, fit_scaler

LOSSES = ("logistic", "hinge")
PENALTIES = ("none", "l2", "l1")
#: Cutting planes: allowed distance from the minimum, points tried in each pass, and most passes.
HINGE_GAP, BETWEEN, MOST_PASSES = 3e-4, (1.0, 0.6, 0.3, 0.1, 0.03), 200


@dataclass(frozen=True)
class LinearSpec:
    """One gradient-descent configuration."""

    loss: str = "logistic"
    step: float = 1.0
    iterations: int = 10
    penalty: str = "none"
    reg: float = 0.0
    tol: float = 0.001

    def __post_init__(self):
        if self.loss not in LOSSES:
            raise ValueError(f"loss must be one of {LOSSES}")
        if self.penalty not in PENALTIES:
            raise ValueError(f"penalty must be one of {PENALTIES}")

    @property
    def trajectory(self) -> tuple:
        """Configurations that differ only in their iteration limit share one trajectory."""
        return (self.loss, self.step, self.penalty, self.reg, self.tol)


@dataclass
class _Run:
    spec: LinearSpec
    limit: int
    w: np.ndarray
    done: bool = False
    snapshots: dict[int, list[float]] = field(default_factory=dict)


def _coef(loss: str, margin: Column, label: Column) -> Column:
    """Per-record gradient multiplier: the gradient is ``coef * x``."""
    if loss == "logistic":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)) - label
    z = label * 2.0 - 1.0
    return F.when(z * margin < 1.0, -z).otherwise(F.lit(0.0))


def _update(w: np.ndarray, grad: np.ndarray, t: int, spec: LinearSpec) -> np.ndarray:
    """Weights after step ``t``."""
    eta = spec.step / math.sqrt(t)
    if spec.penalty == "l2":
        w = (1.0 - eta * spec.reg) * w
    w = w - eta * grad
    return np.copysign(np.maximum(0.0, np.abs(w) - eta * spec.reg), w) if spec.penalty == "l1" else w


def _settled(new: np.ndarray, old: np.ndarray, t: int, spec: LinearSpec) -> bool:
    return t >= 2 and float(np.linalg.norm(new - old)) < spec.tol * max(float(np.linalg.norm(new)), 1.0)


def feature_width(df: DataFrame, col: str = "features") -> int:
    """Width of a vector column; all rows must agree."""
    row = df.agg(F.min(F.size(col)).alias("lo"), F.max(F.size(col)).alias("hi")).first()
    if row["lo"] is None:
        return 0
    if row["lo"] != row["hi"]:
        raise ValueError(f"ragged feature vectors: widths {row['lo']} to {row['hi']}")
    return int(row["hi"])


def train_linear(
    df: DataFrame, specs: list[LinearSpec], features: str = "features", label: str = "label"
) -> list[list[float]]:
    """Train every spec in lockstep; returns the final weights of each spec, in order."""
    data = df.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        d = feature_width(data, "x")
        n = data.count()
        runs: dict[tuple, _Run] = {}
        for s in specs:
            r = runs.get(s.trajectory)
            if r is None:
                r = _Run(s, s.iterations, np.zeros(d))
                runs[s.trajectory] = r
            r.limit = max(r.limit, s.iterations)
            r.snapshots[0] = [0.0] * d
        if n == 0 or d == 0:
            return [[0.0] * d for _ in specs]
        limit = max(r.limit for r in runs.values())
        for t in range(1, limit + 1):
            active = [r for r in runs.values() if not r.done and t <= r.limit]
            if not active:
                break
            coefs = [
                _coef(r.spec.loss, dot(F.col("x"), F.lit(r.w.tolist())), F.col("y")).alias(f"c{k}")
                for k, r in enumerate(active)
            ]
            proj = data.select("x", *coefs)
            # One vector holds the gradients of all models, so a pass has one sum at any width.
            scaled = [_scaled_by(F.col("x"), F.col(f"c{k}")) for k in range(len(active))]
            totals = proj.select(Summarizer.sum(array_to_vector(F.concat(*scaled))).alias("s")).first()["s"].toArray()
            for r, total in zip(active, totals.reshape(len(active), d)):
                new = _update(r.w, total / n, t, r.spec)
                r.done = _settled(new, r.w, t, r.spec)
                r.w = new
                r.snapshots[t] = new.tolist()
        out = []
        for s in specs:
            r = runs[s.trajectory]
            last = max(t for t in r.snapshots if t <= s.iterations)
            out.append(list(r.snapshots[last]))
        return out
    finally:
        data.unpersist()


def _scaled_by(x: Column, c: Column) -> Column:
    return F.transform(x, lambda v: v * c)


def margin(features: Column, weights: list[float]) -> Column:
    return dot_const(features, weights)


def predict_class(features: Column, weights: list[float]) -> Column:
    """1.0 when ``w . x > 0``, else 0.0 (a zero margin gives 0.0)."""
    return F.when(margin(features, weights) > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def score(features: Column, weights: list[float]) -> Column:
    """Logistic score ``1 / (1 + exp(-w . x))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin(features, weights)))


def mean_objective(m: Column, y: Column, spec: LinearSpec, weights: list[float]) -> Column:
    """Aggregate: mean loss of margins ``m`` on 0/1 labels ``y``, with the penalty of the weights."""
    if spec.loss == "logistic":
        loss = F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m))) - y * m
    else:
        loss = F.greatest(F.lit(0.0), 1.0 - (2.0 * y - 1.0) * m)
    sizes = {"none": 0.0, "l2": sum(w * w for w in weights) / 2, "l1": sum(map(abs, weights))}
    return F.avg(loss) + spec.reg * sizes[spec.penalty]


def train_converged(df: DataFrame, spec: LinearSpec, features: str = "features", label: str = "label") -> list[float]:
    """Weights that minimise the objective of ``spec``; its step and iterations do not count.

    Spark's quasi-Newton learner solves logistic regression.  It stops early at the corners
    of the hinge loss, for which :func:`_train_hinge` is made.  Without rows all weights are 0.
    """
    data = df.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if data.isEmpty():
            return [0.0] * feature_width(data, "x")
        if spec.loss == "hinge":
            return _train_hinge(data, spec).tolist()
        learner = LogisticRegression(
            featuresCol="v", labelCol="y", fitIntercept=False, standardization=False, regParam=spec.reg,
            elasticNetParam=float(spec.penalty == "l1"), maxIter=500, tol=1e-9, family="binomial",
        )
        return learner.fit(data.select(array_to_vector("x").alias("v"), "y")).coefficients.toArray().tolist()
    finally:
        data.unpersist()


def _train_hinge(data: DataFrame, spec: LinearSpec) -> np.ndarray:
    """Minimise the hinge loss with an L2 penalty by cutting planes.

    The loss lies above each of its tangent planes.  The lowest point over all known planes
    bounds the minimum from below, and the next pass looks for lower losses between the best
    weights so far and that point.  The search ends when both meet within ``HINGE_GAP``.
    """
    if spec.penalty != "l2" or spec.reg <= 0:
        raise ValueError("the hinge loss needs an L2 penalty")
    signed = data.select(F.transform("x", lambda v: v * (2.0 * F.col("y") - 1.0)).alias("x"))
    d, n = feature_width(data, "x"), data.count()
    best = lowest = np.zeros(d)
    objective, planes, offsets, shares = math.inf, np.zeros((0, d)), np.zeros(0), np.zeros(0)
    for _ in range(MOST_PASSES):
        points = [best + t * (lowest - best) for t in (BETWEEN if len(planes) else BETWEEN[:1])]
        short = [(1.0 - dot(F.col("x"), F.lit(v.tolist()))).alias(f"g{k}") for k, v in enumerate(points)]
        slopes = F.concat(*(_scaled_by(F.col("x"), F.when(F.col(f"g{k}") > 0, -1.0).otherwise(0.0)) for k in range(len(points))))
        row = signed.select("x", *short).agg(
            Summarizer.sum(array_to_vector(slopes)).alias("s"), *(F.avg(F.greatest(f"g{k}", F.lit(0.0))) for k in range(len(points)))
        ).first()
        tangents = row["s"].toArray().reshape(len(points), d) / n
        for v, tangent, loss in zip(points, tangents, row[1:]):
            planes, offsets = np.vstack([planes, tangent]), np.append(offsets, loss - tangent @ v)
            if loss + spec.reg / 2 * v @ v < objective:
                objective, best = loss + spec.reg / 2 * v @ v, v
        shares = _mix_planes(planes @ planes.T / spec.reg, offsets, np.append(shares, np.zeros(len(points))))
        lowest = -shares @ planes / spec.reg
        if objective - (offsets @ shares - spec.reg / 2 * lowest @ lowest) <= HINGE_GAP * objective:
            break
    return best


def _mix_planes(products: np.ndarray, offsets: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Shares of the planes (summing to 1) whose mix has the highest lowest point, by moving share between two at a time."""
    if not shares.any():
        shares[0] = 1.0
    slope = products @ shares - offsets
    for _ in range(5000):
        held = np.flatnonzero(shares)
        to, source = int(np.argmin(slope)), int(held[np.argmax(slope[held])])
        gain = slope[source] - slope[to]
        if gain < 1e-6:
            break
        bend = products[to, to] + products[source, source] - 2 * products[to, source]
        moved = min(shares[source], gain / max(bend, 1e-300))
        shares[to] += moved
        shares[source] -= moved
        slope += moved * (products[:, to] - products[:, source])
    return shares


@dataclass(frozen=True)
class CategoryModel:
    """A linear model of numeric features and one category, as weights of their raw values."""

    numeric: np.ndarray
    category: np.ndarray
    offset: float

    def with_margin(self, df: DataFrame, features: str = "features", index: str = "category_index") -> DataFrame:
        """``df`` plus its ``margin``; a null category adds nothing."""
        table = pa.table({index: pa.array(np.arange(len(self.category)), pa.int32()), "_w": self.category})
        weights = df.sparkSession.createDataFrame(table)
        joined = df.join(F.broadcast(weights) if len(self.category) <= BROADCAST_CATEGORIES else weights, index, "left")
        margin = dot(F.col(features), F.lit(self.numeric.tolist())) + F.coalesce("_w", F.lit(0.0)) + self.offset
        return joined.withColumn("margin", margin).drop("_w")


def train_with_category(df: DataFrame, spec: LinearSpec, n_categories: int) -> CategoryModel:
    """Train on standardized ``features`` followed by the standardized 1-of-k block of ``category_index``.

    The result equals :func:`train_linear` on such rows, but no row ever has the width of the
    block.  Standardizing is linear, so it is applied to the weights and to the summed
    gradient; a record adds to the sum of its own category only.
    """
    data = df.select("features", "category_index", F.col("label").cast("double").alias("y")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaler, n = fit_scaler(data), data.count()
        d = len(scaler.mean)
        share = _by_category(data, F.count(F.lit(1)).cast("double"), n_categories)[:-1] / max(n, 1)
        mean = np.concatenate([scaler.mean, share])
        std = np.concatenate([scaler.std, np.sqrt(share * (1 - share) * n / max(n - 1, 1))])
        factor = np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)
        w = np.zeros(len(mean))

        def model() -> CategoryModel:
            raw = w * factor
            return CategoryModel(raw[:d], raw[d:], -float(raw @ mean))

        for t in range(1, spec.iterations + 1):
            scored = model().with_margin(data).withColumn("c", _coef(spec.loss, F.col("margin"), F.col("y")))
            numeric = scored.select(Summarizer.sum(array_to_vector(_scaled_by(F.col("features"), F.col("c")))).alias("s")).first()["s"].toArray()
            groups = _by_category(scored, F.sum("c"), n_categories)
            grad = (np.concatenate([numeric, groups[:-1]]) - mean * groups.sum()) * factor / n
            old, w = w, _update(w, grad, t, spec)
            if _settled(w, old, t, spec):
                break
        return model()
    finally:
        data.unpersist()


def _by_category(df: DataFrame, value: Column, n_categories: int) -> np.ndarray:
    """An aggregate of every category, with that of rows without one at the end."""
    rows = df.groupBy("category_index").agg(value.alias("value")).toArrow()
    out = np.zeros(n_categories + 1)
    out[rows["category_index"].fill_null(n_categories).to_numpy()] = rows["value"].to_numpy()
    return out


def weights_table(spark, weights: list[float]) -> DataFrame:
    """``dim, weight`` rows of one model."""
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], "dim int, weight double")
