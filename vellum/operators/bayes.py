"""Multinomial naive Bayes for two classes with add-one smoothing.

Fitting is one aggregation of per-class counts and feature sums (map-side combined);
the model is ``2 x d`` numbers.  With ``N`` records, ``n_c`` of class ``c``, ``S_cj`` the
sum of feature ``j`` over class ``c`` and ``S_c`` its total:
``prior_c = (n_c + 1) / (N + 2)`` and ``theta_cj = (S_cj + 1) / (S_c + d)``.
Features must be non-negative (clamp them first).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators.linear import feature_width

CLASSES = (0, 1)


@dataclass(frozen=True)
class NaiveBayesModel:
    prior: list[float]  # per class
    theta: list[list[float]]  # per class, per dimension

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(c, j, self.prior[c], self.theta[c][j]) for c in CLASSES for j in range(len(self.theta[c]))]
        return spark.createDataFrame(rows, "label int, dim int, prior double, theta double")

    def predict(self, features: Column) -> Column:
        """The class maximising ``log prior + sum_j x_j log theta_cj``; a tie gives class 0."""
        scores = []
        for c in CLASSES:
            s = F.lit(math.log(self.prior[c]))
            for j, th in enumerate(self.theta[c]):
                s = s + features[j] * F.lit(math.log(th))
            scores.append(s)
        return F.when(scores[1] > scores[0], F.lit(1.0)).otherwise(F.lit(0.0))


def fit_naive_bayes(df: DataFrame, features: str = "features", label: str = "label") -> NaiveBayesModel:
    d = feature_width(df, features)
    x, y = F.col(features), F.col(label)
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in CLASSES:
        is_c = y == float(c)
        aggs.append(F.count(F.when(is_c, 1)).alias(f"n{c}"))
        aggs.extend(F.coalesce(F.sum(F.when(is_c, x[j])), F.lit(0.0)).alias(f"s{c}_{j}") for j in range(d))
    neg = df.where(F.exists(x, lambda v: v < 0)).limit(1).count()
    if neg:
        raise ValueError("naive Bayes needs non-negative features")
    row = df.agg(*aggs).first()
    n = row["n"]
    prior, theta = [], []
    for c in CLASSES:
        prior.append((row[f"n{c}"] + 1.0) / (n + len(CLASSES)))
        sums = [row[f"s{c}_{j}"] for j in range(d)]
        total = sum(sums)
        theta.append([(s + 1.0) / (total + d) for s in sums])
    return NaiveBayesModel(prior, theta)
